WITH counts AS (
  SELECT 'CELL_LINE_NAME' AS "column", CELL_LINE_NAME AS value, count(*) AS n FROM screen_wide WHERE CELL_LINE_NAME IS NOT NULL GROUP BY CELL_LINE_NAME
  UNION ALL
  SELECT 'TCGA_DESC' AS "column", TCGA_DESC AS value, count(*) AS n FROM screen_wide WHERE TCGA_DESC IS NOT NULL GROUP BY TCGA_DESC
  UNION ALL
  SELECT 'DRUG_NAME' AS "column", DRUG_NAME AS value, count(*) AS n FROM screen_wide WHERE DRUG_NAME IS NOT NULL GROUP BY DRUG_NAME
  UNION ALL
  SELECT 'TISSUE_DESCRIPTOR_1' AS "column", TISSUE_DESCRIPTOR_1 AS value, count(*) AS n FROM screen_wide WHERE TISSUE_DESCRIPTOR_1 IS NOT NULL GROUP BY TISSUE_DESCRIPTOR_1
  UNION ALL
  SELECT 'TISSUE_DESCRIPTOR_2' AS "column", TISSUE_DESCRIPTOR_2 AS value, count(*) AS n FROM screen_wide WHERE TISSUE_DESCRIPTOR_2 IS NOT NULL GROUP BY TISSUE_DESCRIPTOR_2
  UNION ALL
  SELECT 'CANCER_TYPE' AS "column", CANCER_TYPE AS value, count(*) AS n FROM screen_wide WHERE CANCER_TYPE IS NOT NULL GROUP BY CANCER_TYPE
  UNION ALL
  SELECT 'MSI_STATUS' AS "column", MSI_STATUS AS value, count(*) AS n FROM screen_wide WHERE MSI_STATUS IS NOT NULL GROUP BY MSI_STATUS
  UNION ALL
  SELECT 'SCREEN_MEDIUM' AS "column", SCREEN_MEDIUM AS value, count(*) AS n FROM screen_wide WHERE SCREEN_MEDIUM IS NOT NULL GROUP BY SCREEN_MEDIUM
  UNION ALL
  SELECT 'GROWTH_PROPERTIES' AS "column", GROWTH_PROPERTIES AS value, count(*) AS n FROM screen_wide WHERE GROWTH_PROPERTIES IS NOT NULL GROUP BY GROWTH_PROPERTIES
  UNION ALL
  SELECT 'CNA' AS "column", CNA AS value, count(*) AS n FROM screen_wide WHERE CNA IS NOT NULL GROUP BY CNA
  UNION ALL
  SELECT 'GENE_EXPRESSION' AS "column", GENE_EXPRESSION AS value, count(*) AS n FROM screen_wide WHERE GENE_EXPRESSION IS NOT NULL GROUP BY GENE_EXPRESSION
  UNION ALL
  SELECT 'METHYLATION' AS "column", METHYLATION AS value, count(*) AS n FROM screen_wide WHERE METHYLATION IS NOT NULL GROUP BY METHYLATION
  UNION ALL
  SELECT 'TARGET' AS "column", TARGET AS value, count(*) AS n FROM screen_wide WHERE TARGET IS NOT NULL GROUP BY TARGET
  UNION ALL
  SELECT 'TARGET_PATHWAY' AS "column", TARGET_PATHWAY AS value, count(*) AS n FROM screen_wide WHERE TARGET_PATHWAY IS NOT NULL GROUP BY TARGET_PATHWAY
)
SELECT "column", arg_min(value, (-n, value)) AS fill_value FROM counts GROUP BY "column"
