SELECT * FROM cell_lines WHERE "SAMPLE_NAME" IS NOT NULL AND ("COSMIC_IDENTIFIER" IS NOT NULL AND NOT isnan("COSMIC_IDENTIFIER")) AND "WHOLE_EXOME_SEQUENCING_WES" IS NOT NULL AND "COPY_NUMBER_ALTERATIONS_CNA" IS NOT NULL AND "GENE_EXPRESSION" IS NOT NULL AND "METHYLATION" IS NOT NULL AND "DRUG_RESPONSE" IS NOT NULL AND "TISSUE_DESCRIPTOR_1" IS NOT NULL AND "TISSUE_DESCRIPTOR_2" IS NOT NULL AND "CANCER_TYPE" IS NOT NULL AND "MSI_STATUS" IS NOT NULL AND "SCREEN_MEDIUM" IS NOT NULL AND "GROWTH_PROPERTIES" IS NOT NULL
