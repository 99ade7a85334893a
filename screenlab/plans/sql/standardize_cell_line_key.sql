SELECT "SAMPLE_NAME", CAST(CASE WHEN isnan(COSMIC_IDENTIFIER) THEN NULL ELSE COSMIC_IDENTIFIER END AS BIGINT) AS COSMIC_IDENTIFIER, "WHOLE_EXOME_SEQUENCING_WES", "COPY_NUMBER_ALTERATIONS_CNA", "GENE_EXPRESSION", "METHYLATION", "DRUG_RESPONSE", "TISSUE_DESCRIPTOR_1", "TISSUE_DESCRIPTOR_2", "CANCER_TYPE", "MSI_STATUS", "SCREEN_MEDIUM", "GROWTH_PROPERTIES" FROM cell_lines
