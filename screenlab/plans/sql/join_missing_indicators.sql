SELECT l."CELL_LINE_NAME" IS NULL AS "CELL_LINE_NAME", l."TCGA_DESC" IS NULL AS "TCGA_DESC", l."DRUG_ID" IS NULL AS "DRUG_ID", l."DRUG_NAME" IS NULL AS "DRUG_NAME", (l."LN_IC50" IS NULL OR isnan(l."LN_IC50")) AS "LN_IC50", (l."AUC" IS NULL OR isnan(l."AUC")) AS "AUC", (l."Z_SCORE" IS NULL OR isnan(l."Z_SCORE")) AS "Z_SCORE", l."TISSUE_DESCRIPTOR_1" IS NULL AS "TISSUE_DESCRIPTOR_1_rd1", l."TISSUE_DESCRIPTOR_2" IS NULL AS "TISSUE_DESCRIPTOR_2_rd1", l."CANCER_TYPE" IS NULL AS "CANCER_TYPE_rd1", l."MSI_STATUS" IS NULL AS "MSI_STATUS_rd1", l."SCREEN_MEDIUM" IS NULL AS "SCREEN_MEDIUM_rd1", l."GROWTH_PROPERTIES" IS NULL AS "GROWTH_PROPERTIES_rd1", l."CNA" IS NULL AS "CNA", l."GENE_EXPRESSION" IS NULL AS "GENE_EXPRESSION_rd1", l."METHYLATION" IS NULL AS "METHYLATION_rd1", l."TARGET" IS NULL AS "TARGET", l."TARGET_PATHWAY" IS NULL AS "TARGET_PATHWAY", r."SAMPLE_NAME" IS NULL AS "SAMPLE_NAME", r."WHOLE_EXOME_SEQUENCING_WES" IS NULL AS "WHOLE_EXOME_SEQUENCING_WES", r."COPY_NUMBER_ALTERATIONS_CNA" IS NULL AS "COPY_NUMBER_ALTERATIONS_CNA", r."GENE_EXPRESSION" IS NULL AS "GENE_EXPRESSION_rd4", r."METHYLATION" IS NULL AS "METHYLATION_rd4", r."DRUG_RESPONSE" IS NULL AS "DRUG_RESPONSE", r."TISSUE_DESCRIPTOR_1" IS NULL AS "TISSUE_DESCRIPTOR_1_rd4", r."TISSUE_DESCRIPTOR_2" IS NULL AS "TISSUE_DESCRIPTOR_2_rd4", r."CANCER_TYPE" IS NULL AS "CANCER_TYPE_rd4", r."MSI_STATUS" IS NULL AS "MSI_STATUS_rd4", r."SCREEN_MEDIUM" IS NULL AS "SCREEN_MEDIUM_rd4", r."GROWTH_PROPERTIES" IS NULL AS "GROWTH_PROPERTIES_rd4"
FROM screen_wide l JOIN cell_lines r ON l.COSMIC_ID = CAST(r.COSMIC_IDENTIFIER AS BIGINT)
WHERE l.COSMIC_ID IS NOT NULL AND r.COSMIC_IDENTIFIER IS NOT NULL AND NOT isnan(r.COSMIC_IDENTIFIER)
