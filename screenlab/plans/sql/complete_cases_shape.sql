WITH s AS (SELECT count(*) AS n, count(*) FILTER (WHERE "COSMIC_ID" IS NOT NULL AND "CELL_LINE_NAME" IS NOT NULL AND "TCGA_DESC" IS NOT NULL AND "DRUG_ID" IS NOT NULL AND "DRUG_NAME" IS NOT NULL AND ("LN_IC50" IS NOT NULL AND NOT isnan("LN_IC50")) AND ("AUC" IS NOT NULL AND NOT isnan("AUC")) AND ("Z_SCORE" IS NOT NULL AND NOT isnan("Z_SCORE")) AND "TISSUE_DESCRIPTOR_1" IS NOT NULL AND "TISSUE_DESCRIPTOR_2" IS NOT NULL AND "CANCER_TYPE" IS NOT NULL AND "MSI_STATUS" IS NOT NULL AND "SCREEN_MEDIUM" IS NOT NULL AND "GROWTH_PROPERTIES" IS NOT NULL AND "CNA" IS NOT NULL AND "GENE_EXPRESSION" IS NOT NULL AND "METHYLATION" IS NOT NULL AND "TARGET" IS NOT NULL AND "TARGET_PATHWAY" IS NOT NULL) AS nc,
  count(*) FILTER (WHERE "COSMIC_ID" IS NOT NULL) AS c0,
  count(*) FILTER (WHERE "CELL_LINE_NAME" IS NOT NULL) AS c1,
  count(*) FILTER (WHERE "TCGA_DESC" IS NOT NULL) AS c2,
  count(*) FILTER (WHERE "DRUG_ID" IS NOT NULL) AS c3,
  count(*) FILTER (WHERE "DRUG_NAME" IS NOT NULL) AS c4,
  count(*) FILTER (WHERE ("LN_IC50" IS NOT NULL AND NOT isnan("LN_IC50"))) AS c5,
  count(*) FILTER (WHERE ("AUC" IS NOT NULL AND NOT isnan("AUC"))) AS c6,
  count(*) FILTER (WHERE ("Z_SCORE" IS NOT NULL AND NOT isnan("Z_SCORE"))) AS c7,
  count(*) FILTER (WHERE "TISSUE_DESCRIPTOR_1" IS NOT NULL) AS c8,
  count(*) FILTER (WHERE "TISSUE_DESCRIPTOR_2" IS NOT NULL) AS c9,
  count(*) FILTER (WHERE "CANCER_TYPE" IS NOT NULL) AS c10,
  count(*) FILTER (WHERE "MSI_STATUS" IS NOT NULL) AS c11,
  count(*) FILTER (WHERE "SCREEN_MEDIUM" IS NOT NULL) AS c12,
  count(*) FILTER (WHERE "GROWTH_PROPERTIES" IS NOT NULL) AS c13,
  count(*) FILTER (WHERE "CNA" IS NOT NULL) AS c14,
  count(*) FILTER (WHERE "GENE_EXPRESSION" IS NOT NULL) AS c15,
  count(*) FILTER (WHERE "METHYLATION" IS NOT NULL) AS c16,
  count(*) FILTER (WHERE "TARGET" IS NOT NULL) AS c17,
  count(*) FILTER (WHERE "TARGET_PATHWAY" IS NOT NULL) AS c18
  FROM screen_wide)
SELECT stage, "column", CAST(position AS INTEGER) AS position, data_type, CAST("rows" AS BIGINT) AS "rows", CAST(non_null AS BIGINT) AS non_null FROM (
SELECT 'all' AS stage, 'COSMIC_ID' AS "column", 0 AS position, 'bigint' AS data_type, n AS "rows", c0 AS non_null FROM s
UNION ALL SELECT 'complete', 'COSMIC_ID', 0, 'bigint', nc, nc FROM s
UNION ALL SELECT 'all' AS stage, 'CELL_LINE_NAME' AS "column", 1 AS position, 'string' AS data_type, n AS "rows", c1 AS non_null FROM s
UNION ALL SELECT 'complete', 'CELL_LINE_NAME', 1, 'string', nc, nc FROM s
UNION ALL SELECT 'all' AS stage, 'TCGA_DESC' AS "column", 2 AS position, 'string' AS data_type, n AS "rows", c2 AS non_null FROM s
UNION ALL SELECT 'complete', 'TCGA_DESC', 2, 'string', nc, nc FROM s
UNION ALL SELECT 'all' AS stage, 'DRUG_ID' AS "column", 3 AS position, 'bigint' AS data_type, n AS "rows", c3 AS non_null FROM s
UNION ALL SELECT 'complete', 'DRUG_ID', 3, 'bigint', nc, nc FROM s
UNION ALL SELECT 'all' AS stage, 'DRUG_NAME' AS "column", 4 AS position, 'string' AS data_type, n AS "rows", c4 AS non_null FROM s
UNION ALL SELECT 'complete', 'DRUG_NAME', 4, 'string', nc, nc FROM s
UNION ALL SELECT 'all' AS stage, 'LN_IC50' AS "column", 5 AS position, 'double' AS data_type, n AS "rows", c5 AS non_null FROM s
UNION ALL SELECT 'complete', 'LN_IC50', 5, 'double', nc, nc FROM s
UNION ALL SELECT 'all' AS stage, 'AUC' AS "column", 6 AS position, 'double' AS data_type, n AS "rows", c6 AS non_null FROM s
UNION ALL SELECT 'complete', 'AUC', 6, 'double', nc, nc FROM s
UNION ALL SELECT 'all' AS stage, 'Z_SCORE' AS "column", 7 AS position, 'double' AS data_type, n AS "rows", c7 AS non_null FROM s
UNION ALL SELECT 'complete', 'Z_SCORE', 7, 'double', nc, nc FROM s
UNION ALL SELECT 'all' AS stage, 'TISSUE_DESCRIPTOR_1' AS "column", 8 AS position, 'string' AS data_type, n AS "rows", c8 AS non_null FROM s
UNION ALL SELECT 'complete', 'TISSUE_DESCRIPTOR_1', 8, 'string', nc, nc FROM s
UNION ALL SELECT 'all' AS stage, 'TISSUE_DESCRIPTOR_2' AS "column", 9 AS position, 'string' AS data_type, n AS "rows", c9 AS non_null FROM s
UNION ALL SELECT 'complete', 'TISSUE_DESCRIPTOR_2', 9, 'string', nc, nc FROM s
UNION ALL SELECT 'all' AS stage, 'CANCER_TYPE' AS "column", 10 AS position, 'string' AS data_type, n AS "rows", c10 AS non_null FROM s
UNION ALL SELECT 'complete', 'CANCER_TYPE', 10, 'string', nc, nc FROM s
UNION ALL SELECT 'all' AS stage, 'MSI_STATUS' AS "column", 11 AS position, 'string' AS data_type, n AS "rows", c11 AS non_null FROM s
UNION ALL SELECT 'complete', 'MSI_STATUS', 11, 'string', nc, nc FROM s
UNION ALL SELECT 'all' AS stage, 'SCREEN_MEDIUM' AS "column", 12 AS position, 'string' AS data_type, n AS "rows", c12 AS non_null FROM s
UNION ALL SELECT 'complete', 'SCREEN_MEDIUM', 12, 'string', nc, nc FROM s
UNION ALL SELECT 'all' AS stage, 'GROWTH_PROPERTIES' AS "column", 13 AS position, 'string' AS data_type, n AS "rows", c13 AS non_null FROM s
UNION ALL SELECT 'complete', 'GROWTH_PROPERTIES', 13, 'string', nc, nc FROM s
UNION ALL SELECT 'all' AS stage, 'CNA' AS "column", 14 AS position, 'string' AS data_type, n AS "rows", c14 AS non_null FROM s
UNION ALL SELECT 'complete', 'CNA', 14, 'string', nc, nc FROM s
UNION ALL SELECT 'all' AS stage, 'GENE_EXPRESSION' AS "column", 15 AS position, 'string' AS data_type, n AS "rows", c15 AS non_null FROM s
UNION ALL SELECT 'complete', 'GENE_EXPRESSION', 15, 'string', nc, nc FROM s
UNION ALL SELECT 'all' AS stage, 'METHYLATION' AS "column", 16 AS position, 'string' AS data_type, n AS "rows", c16 AS non_null FROM s
UNION ALL SELECT 'complete', 'METHYLATION', 16, 'string', nc, nc FROM s
UNION ALL SELECT 'all' AS stage, 'TARGET' AS "column", 17 AS position, 'string' AS data_type, n AS "rows", c17 AS non_null FROM s
UNION ALL SELECT 'complete', 'TARGET', 17, 'string', nc, nc FROM s
UNION ALL SELECT 'all' AS stage, 'TARGET_PATHWAY' AS "column", 18 AS position, 'string' AS data_type, n AS "rows", c18 AS non_null FROM s
UNION ALL SELECT 'complete', 'TARGET_PATHWAY', 18, 'string', nc, nc FROM s
)
