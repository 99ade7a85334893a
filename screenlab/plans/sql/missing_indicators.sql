SELECT "COSMIC_ID" IS NULL AS "COSMIC_ID", "CELL_LINE_NAME" IS NULL AS "CELL_LINE_NAME", "TCGA_DESC" IS NULL AS "TCGA_DESC", "DRUG_ID" IS NULL AS "DRUG_ID", "DRUG_NAME" IS NULL AS "DRUG_NAME", ("LN_IC50" IS NULL OR isnan("LN_IC50")) AS "LN_IC50", ("AUC" IS NULL OR isnan("AUC")) AS "AUC", ("Z_SCORE" IS NULL OR isnan("Z_SCORE")) AS "Z_SCORE", "TISSUE_DESCRIPTOR_1" IS NULL AS "TISSUE_DESCRIPTOR_1", "TISSUE_DESCRIPTOR_2" IS NULL AS "TISSUE_DESCRIPTOR_2", "CANCER_TYPE" IS NULL AS "CANCER_TYPE", "MSI_STATUS" IS NULL AS "MSI_STATUS", "SCREEN_MEDIUM" IS NULL AS "SCREEN_MEDIUM", "GROWTH_PROPERTIES" IS NULL AS "GROWTH_PROPERTIES", "CNA" IS NULL AS "CNA", "GENE_EXPRESSION" IS NULL AS "GENE_EXPRESSION", "METHYLATION" IS NULL AS "METHYLATION", "TARGET" IS NULL AS "TARGET", "TARGET_PATHWAY" IS NULL AS "TARGET_PATHWAY" FROM screen_wide
