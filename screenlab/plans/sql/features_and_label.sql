SELECT COSMIC_ID, CELL_LINE_NAME, TCGA_DESC, DRUG_ID, DRUG_NAME, AUC, Z_SCORE, TISSUE_DESCRIPTOR_1, TISSUE_DESCRIPTOR_2, CANCER_TYPE, MSI_STATUS, SCREEN_MEDIUM, GROWTH_PROPERTIES, CNA, GENE_EXPRESSION, METHYLATION, TARGET, TARGET_PATHWAY, LN_IC50 FROM screen_wide
