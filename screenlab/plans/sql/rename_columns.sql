SELECT TCGA_TISSUE_CLASSIFICATION AS TCGA_DESC, UNNAMED_1 AS TCGA_FULL_NAME FROM tissue_decode
