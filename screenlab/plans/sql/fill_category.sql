SELECT COSMIC_ID, CELL_LINE_NAME, TCGA_DESC, DRUG_ID, DRUG_NAME, LN_IC50, AUC, Z_SCORE, TISSUE_DESCRIPTOR_1, TISSUE_DESCRIPTOR_2, CANCER_TYPE, MSI_STATUS, SCREEN_MEDIUM, coalesce(CAST(GROWTH_PROPERTIES AS VARCHAR), 'MISSING') AS GROWTH_PROPERTIES, CNA, GENE_EXPRESSION, METHYLATION, coalesce(CAST(TARGET AS VARCHAR), 'MISSING') AS TARGET, TARGET_PATHWAY FROM screen_wide
