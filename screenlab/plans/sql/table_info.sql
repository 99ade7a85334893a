WITH s AS (SELECT count(*) AS n, count(*) FILTER (WHERE "DATASET" IS NOT NULL) AS c0, count(*) FILTER (WHERE "NLME_RESULT_ID" IS NOT NULL) AS c1, count(*) FILTER (WHERE "NLME_CURVE_ID" IS NOT NULL) AS c2, count(*) FILTER (WHERE "COSMIC_ID" IS NOT NULL) AS c3, count(*) FILTER (WHERE "CELL_LINE_NAME" IS NOT NULL) AS c4, count(*) FILTER (WHERE "SANGER_MODEL_ID" IS NOT NULL) AS c5, count(*) FILTER (WHERE "TCGA_DESC" IS NOT NULL) AS c6, count(*) FILTER (WHERE "DRUG_ID" IS NOT NULL) AS c7, count(*) FILTER (WHERE "DRUG_NAME" IS NOT NULL) AS c8, count(*) FILTER (WHERE "PUTATIVE_TARGET" IS NOT NULL) AS c9, count(*) FILTER (WHERE "PATHWAY_NAME" IS NOT NULL) AS c10, count(*) FILTER (WHERE "COMPANY_ID" IS NOT NULL) AS c11, count(*) FILTER (WHERE "WEBRELEASE" IS NOT NULL) AS c12, count(*) FILTER (WHERE ("MIN_CONC" IS NOT NULL AND NOT isnan("MIN_CONC"))) AS c13, count(*) FILTER (WHERE ("MAX_CONC" IS NOT NULL AND NOT isnan("MAX_CONC"))) AS c14, count(*) FILTER (WHERE ("LN_IC50" IS NOT NULL AND NOT isnan("LN_IC50"))) AS c15, count(*) FILTER (WHERE ("AUC" IS NOT NULL AND NOT isnan("AUC"))) AS c16, count(*) FILTER (WHERE ("RMSE" IS NOT NULL AND NOT isnan("RMSE"))) AS c17, count(*) FILTER (WHERE ("Z_SCORE" IS NOT NULL AND NOT isnan("Z_SCORE"))) AS c18 FROM screen_raw)
SELECT "column", CAST(position AS INTEGER) AS position, data_type, CAST(non_null AS BIGINT) AS non_null, CAST(n AS BIGINT) AS "rows", CAST(19 AS INTEGER) AS "columns" FROM (
SELECT 'DATASET' AS "column", 0 AS position, 'string' AS data_type, c0 AS non_null, n FROM s
UNION ALL SELECT 'NLME_RESULT_ID' AS "column", 1 AS position, 'bigint' AS data_type, c1 AS non_null, n FROM s
UNION ALL SELECT 'NLME_CURVE_ID' AS "column", 2 AS position, 'bigint' AS data_type, c2 AS non_null, n FROM s
UNION ALL SELECT 'COSMIC_ID' AS "column", 3 AS position, 'bigint' AS data_type, c3 AS non_null, n FROM s
UNION ALL SELECT 'CELL_LINE_NAME' AS "column", 4 AS position, 'string' AS data_type, c4 AS non_null, n FROM s
UNION ALL SELECT 'SANGER_MODEL_ID' AS "column", 5 AS position, 'string' AS data_type, c5 AS non_null, n FROM s
UNION ALL SELECT 'TCGA_DESC' AS "column", 6 AS position, 'string' AS data_type, c6 AS non_null, n FROM s
UNION ALL SELECT 'DRUG_ID' AS "column", 7 AS position, 'bigint' AS data_type, c7 AS non_null, n FROM s
UNION ALL SELECT 'DRUG_NAME' AS "column", 8 AS position, 'string' AS data_type, c8 AS non_null, n FROM s
UNION ALL SELECT 'PUTATIVE_TARGET' AS "column", 9 AS position, 'string' AS data_type, c9 AS non_null, n FROM s
UNION ALL SELECT 'PATHWAY_NAME' AS "column", 10 AS position, 'string' AS data_type, c10 AS non_null, n FROM s
UNION ALL SELECT 'COMPANY_ID' AS "column", 11 AS position, 'bigint' AS data_type, c11 AS non_null, n FROM s
UNION ALL SELECT 'WEBRELEASE' AS "column", 12 AS position, 'string' AS data_type, c12 AS non_null, n FROM s
UNION ALL SELECT 'MIN_CONC' AS "column", 13 AS position, 'double' AS data_type, c13 AS non_null, n FROM s
UNION ALL SELECT 'MAX_CONC' AS "column", 14 AS position, 'double' AS data_type, c14 AS non_null, n FROM s
UNION ALL SELECT 'LN_IC50' AS "column", 15 AS position, 'double' AS data_type, c15 AS non_null, n FROM s
UNION ALL SELECT 'AUC' AS "column", 16 AS position, 'double' AS data_type, c16 AS non_null, n FROM s
UNION ALL SELECT 'RMSE' AS "column", 17 AS position, 'double' AS data_type, c17 AS non_null, n FROM s
UNION ALL SELECT 'Z_SCORE' AS "column", 18 AS position, 'double' AS data_type, c18 AS non_null, n FROM s
)
