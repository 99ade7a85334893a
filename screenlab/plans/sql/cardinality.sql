SELECT 'CELL_LINE_NAME' AS "column", CAST(count(DISTINCT CELL_LINE_NAME) AS BIGINT) AS "distinct" FROM screen_wide
UNION ALL
SELECT 'TCGA_DESC' AS "column", CAST(count(DISTINCT TCGA_DESC) AS BIGINT) AS "distinct" FROM screen_wide
UNION ALL
SELECT 'DRUG_NAME' AS "column", CAST(count(DISTINCT DRUG_NAME) AS BIGINT) AS "distinct" FROM screen_wide
UNION ALL
SELECT 'TISSUE_DESCRIPTOR_1' AS "column", CAST(count(DISTINCT TISSUE_DESCRIPTOR_1) AS BIGINT) AS "distinct" FROM screen_wide
UNION ALL
SELECT 'TISSUE_DESCRIPTOR_2' AS "column", CAST(count(DISTINCT TISSUE_DESCRIPTOR_2) AS BIGINT) AS "distinct" FROM screen_wide
UNION ALL
SELECT 'CANCER_TYPE' AS "column", CAST(count(DISTINCT CANCER_TYPE) AS BIGINT) AS "distinct" FROM screen_wide
UNION ALL
SELECT 'MSI_STATUS' AS "column", CAST(count(DISTINCT MSI_STATUS) AS BIGINT) AS "distinct" FROM screen_wide
UNION ALL
SELECT 'SCREEN_MEDIUM' AS "column", CAST(count(DISTINCT SCREEN_MEDIUM) AS BIGINT) AS "distinct" FROM screen_wide
UNION ALL
SELECT 'GROWTH_PROPERTIES' AS "column", CAST(count(DISTINCT GROWTH_PROPERTIES) AS BIGINT) AS "distinct" FROM screen_wide
UNION ALL
SELECT 'CNA' AS "column", CAST(count(DISTINCT CNA) AS BIGINT) AS "distinct" FROM screen_wide
UNION ALL
SELECT 'GENE_EXPRESSION' AS "column", CAST(count(DISTINCT GENE_EXPRESSION) AS BIGINT) AS "distinct" FROM screen_wide
UNION ALL
SELECT 'METHYLATION' AS "column", CAST(count(DISTINCT METHYLATION) AS BIGINT) AS "distinct" FROM screen_wide
UNION ALL
SELECT 'TARGET' AS "column", CAST(count(DISTINCT TARGET) AS BIGINT) AS "distinct" FROM screen_wide
UNION ALL
SELECT 'TARGET_PATHWAY' AS "column", CAST(count(DISTINCT TARGET_PATHWAY) AS BIGINT) AS "distinct" FROM screen_wide
