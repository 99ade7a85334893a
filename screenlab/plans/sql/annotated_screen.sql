WITH present AS (SELECT * FROM screen_raw WHERE LN_IC50 IS NOT NULL AND NOT isnan(LN_IC50)),
latest AS (SELECT DISTINCT * FROM present p WHERE NLME_RESULT_ID = (SELECT max(q.NLME_RESULT_ID) FROM present q WHERE q.NLME_CURVE_ID = p.NLME_CURVE_ID)),
lines AS (SELECT DISTINCT * FROM cell_lines WHERE COSMIC_IDENTIFIER IS NOT NULL AND NOT isnan(COSMIC_IDENTIFIER))
SELECT r.COSMIC_ID, r.CELL_LINE_NAME, r.TCGA_DESC, r.DRUG_ID, r.DRUG_NAME, r.LN_IC50, r.AUC, r.Z_SCORE,
       CASE WHEN c.COSMIC_IDENTIFIER IS NULL THEN 'UNKNOWN' ELSE c.TISSUE_DESCRIPTOR_1 END AS TISSUE_DESCRIPTOR_1,
       CASE WHEN c.COSMIC_IDENTIFIER IS NULL THEN 'UNKNOWN' ELSE c.TISSUE_DESCRIPTOR_2 END AS TISSUE_DESCRIPTOR_2,
       c.CANCER_TYPE,
       CASE WHEN c.COSMIC_IDENTIFIER IS NULL THEN 'UNKNOWN' ELSE c.MSI_STATUS END AS MSI_STATUS,
       CASE WHEN c.COSMIC_IDENTIFIER IS NULL THEN 'UNKNOWN' ELSE c.SCREEN_MEDIUM END AS SCREEN_MEDIUM,
       CASE WHEN c.COSMIC_IDENTIFIER IS NULL THEN 'UNKNOWN' ELSE c.GROWTH_PROPERTIES END AS GROWTH_PROPERTIES,
       CASE WHEN c.COSMIC_IDENTIFIER IS NULL THEN 'UNKNOWN' ELSE c.COPY_NUMBER_ALTERATIONS_CNA END AS CNA,
       CASE WHEN c.COSMIC_IDENTIFIER IS NULL THEN 'UNKNOWN' ELSE c.GENE_EXPRESSION END AS GENE_EXPRESSION,
       CASE WHEN c.COSMIC_IDENTIFIER IS NULL THEN 'UNKNOWN' ELSE c.METHYLATION END AS METHYLATION,
       d.TARGET, d.TARGET_PATHWAY
FROM latest r LEFT JOIN lines c ON c.COSMIC_IDENTIFIER = r.COSMIC_ID LEFT JOIN compounds d ON d.DRUG_ID = r.DRUG_ID
