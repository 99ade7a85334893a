WITH oh AS (
  SELECT "column", CAST(row_number() OVER (PARTITION BY "column" ORDER BY value) - 1 AS INTEGER) AS position, value AS category, "column" || '_' || value AS output_name FROM (
    SELECT 'CELL_LINE_NAME' AS "column", CELL_LINE_NAME AS value FROM screen_wide WHERE CELL_LINE_NAME IS NOT NULL
  UNION
    SELECT 'TCGA_DESC' AS "column", TCGA_DESC AS value FROM screen_wide WHERE TCGA_DESC IS NOT NULL
  UNION
    SELECT 'DRUG_NAME' AS "column", DRUG_NAME AS value FROM screen_wide WHERE DRUG_NAME IS NOT NULL
  UNION
    SELECT 'TISSUE_DESCRIPTOR_1' AS "column", TISSUE_DESCRIPTOR_1 AS value FROM screen_wide WHERE TISSUE_DESCRIPTOR_1 IS NOT NULL
  UNION
    SELECT 'TISSUE_DESCRIPTOR_2' AS "column", TISSUE_DESCRIPTOR_2 AS value FROM screen_wide WHERE TISSUE_DESCRIPTOR_2 IS NOT NULL
  UNION
    SELECT 'CANCER_TYPE' AS "column", CANCER_TYPE AS value FROM screen_wide WHERE CANCER_TYPE IS NOT NULL
  UNION
    SELECT 'MSI_STATUS' AS "column", MSI_STATUS AS value FROM screen_wide WHERE MSI_STATUS IS NOT NULL
  UNION
    SELECT 'SCREEN_MEDIUM' AS "column", SCREEN_MEDIUM AS value FROM screen_wide WHERE SCREEN_MEDIUM IS NOT NULL
  UNION
    SELECT 'GROWTH_PROPERTIES' AS "column", GROWTH_PROPERTIES AS value FROM screen_wide WHERE GROWTH_PROPERTIES IS NOT NULL
  UNION
    SELECT 'CNA' AS "column", CNA AS value FROM screen_wide WHERE CNA IS NOT NULL
  UNION
    SELECT 'GENE_EXPRESSION' AS "column", GENE_EXPRESSION AS value FROM screen_wide WHERE GENE_EXPRESSION IS NOT NULL
  UNION
    SELECT 'METHYLATION' AS "column", METHYLATION AS value FROM screen_wide WHERE METHYLATION IS NOT NULL
  UNION
    SELECT 'TARGET' AS "column", TARGET AS value FROM screen_wide WHERE TARGET IS NOT NULL
  UNION
    SELECT 'TARGET_PATHWAY' AS "column", TARGET_PATHWAY AS value FROM screen_wide WHERE TARGET_PATHWAY IS NOT NULL
  )
), widths AS (
  SELECT "column", count(*) AS w FROM oh GROUP BY "column"
), ord AS (
  SELECT * FROM (VALUES ('CELL_LINE_NAME', 0), ('TCGA_DESC', 1), ('DRUG_NAME', 2), ('TISSUE_DESCRIPTOR_1', 3), ('TISSUE_DESCRIPTOR_2', 4), ('CANCER_TYPE', 5), ('MSI_STATUS', 6), ('SCREEN_MEDIUM', 7), ('GROWTH_PROPERTIES', 8), ('CNA', 9), ('GENE_EXPRESSION', 10), ('METHYLATION', 11), ('TARGET', 12), ('TARGET_PATHWAY', 13)) v("column", k)
), offs AS (
  SELECT o."column", 2 + coalesce(sum(w.w) OVER (ORDER BY o.k ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS off
  FROM ord o JOIN widths w USING ("column")
)
SELECT CAST(p AS INTEGER) AS position, name FROM (
  SELECT 0 AS p, 'AUC' AS name UNION ALL SELECT 1, 'Z_SCORE'
  UNION ALL SELECT off + position, output_name FROM oh JOIN offs USING ("column")
)
