WITH s AS (SELECT count(*) AS n, count(*) FILTER (WHERE "COSMIC_ID" IS NULL) AS m0, count(*) FILTER (WHERE "CELL_LINE_NAME" IS NULL) AS m1, count(*) FILTER (WHERE "TCGA_DESC" IS NULL) AS m2, count(*) FILTER (WHERE "DRUG_ID" IS NULL) AS m3, count(*) FILTER (WHERE "DRUG_NAME" IS NULL) AS m4, count(*) FILTER (WHERE ("LN_IC50" IS NULL OR isnan("LN_IC50"))) AS m5, count(*) FILTER (WHERE ("AUC" IS NULL OR isnan("AUC"))) AS m6, count(*) FILTER (WHERE ("Z_SCORE" IS NULL OR isnan("Z_SCORE"))) AS m7, count(*) FILTER (WHERE "TISSUE_DESCRIPTOR_1" IS NULL) AS m8, count(*) FILTER (WHERE "TISSUE_DESCRIPTOR_2" IS NULL) AS m9, count(*) FILTER (WHERE "CANCER_TYPE" IS NULL) AS m10, count(*) FILTER (WHERE "MSI_STATUS" IS NULL) AS m11, count(*) FILTER (WHERE "SCREEN_MEDIUM" IS NULL) AS m12, count(*) FILTER (WHERE "GROWTH_PROPERTIES" IS NULL) AS m13, count(*) FILTER (WHERE "CNA" IS NULL) AS m14, count(*) FILTER (WHERE "GENE_EXPRESSION" IS NULL) AS m15, count(*) FILTER (WHERE "METHYLATION" IS NULL) AS m16, count(*) FILTER (WHERE "TARGET" IS NULL) AS m17, count(*) FILTER (WHERE "TARGET_PATHWAY" IS NULL) AS m18 FROM screen_wide),
u AS (
SELECT 'COSMIC_ID' AS "column", m0 AS missing, n FROM s
UNION ALL SELECT 'CELL_LINE_NAME' AS "column", m1 AS missing, n FROM s
UNION ALL SELECT 'TCGA_DESC' AS "column", m2 AS missing, n FROM s
UNION ALL SELECT 'DRUG_ID' AS "column", m3 AS missing, n FROM s
UNION ALL SELECT 'DRUG_NAME' AS "column", m4 AS missing, n FROM s
UNION ALL SELECT 'LN_IC50' AS "column", m5 AS missing, n FROM s
UNION ALL SELECT 'AUC' AS "column", m6 AS missing, n FROM s
UNION ALL SELECT 'Z_SCORE' AS "column", m7 AS missing, n FROM s
UNION ALL SELECT 'TISSUE_DESCRIPTOR_1' AS "column", m8 AS missing, n FROM s
UNION ALL SELECT 'TISSUE_DESCRIPTOR_2' AS "column", m9 AS missing, n FROM s
UNION ALL SELECT 'CANCER_TYPE' AS "column", m10 AS missing, n FROM s
UNION ALL SELECT 'MSI_STATUS' AS "column", m11 AS missing, n FROM s
UNION ALL SELECT 'SCREEN_MEDIUM' AS "column", m12 AS missing, n FROM s
UNION ALL SELECT 'GROWTH_PROPERTIES' AS "column", m13 AS missing, n FROM s
UNION ALL SELECT 'CNA' AS "column", m14 AS missing, n FROM s
UNION ALL SELECT 'GENE_EXPRESSION' AS "column", m15 AS missing, n FROM s
UNION ALL SELECT 'METHYLATION' AS "column", m16 AS missing, n FROM s
UNION ALL SELECT 'TARGET' AS "column", m17 AS missing, n FROM s
UNION ALL SELECT 'TARGET_PATHWAY' AS "column", m18 AS missing, n FROM s
), p AS (SELECT "column", missing, round_even(10000.0::DOUBLE * missing / n, 0) / 100.0::DOUBLE AS pct FROM u WHERE missing > 0)
SELECT "column", CAST(missing AS BIGINT) AS missing, pct, CAST(row_number() OVER (ORDER BY pct DESC, missing DESC, "column") AS INTEGER) AS rank FROM p
