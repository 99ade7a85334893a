WITH vocab AS (
  SELECT "column", value, CAST(dense_rank() OVER (PARTITION BY "column" ORDER BY value) - 1 AS BIGINT) AS code FROM (
    SELECT 'TCGA_DESC' AS "column", coalesce(CAST(TCGA_DESC AS VARCHAR), 'UNKNOWN') AS value FROM screen_wide
  UNION
    SELECT 'MSI_STATUS' AS "column", coalesce(CAST(MSI_STATUS AS VARCHAR), 'UNKNOWN') AS value FROM screen_wide
  UNION
    SELECT 'TISSUE_DESCRIPTOR_1' AS "column", coalesce(CAST(TISSUE_DESCRIPTOR_1 AS VARCHAR), 'UNKNOWN') AS value FROM screen_wide
  UNION
    SELECT 'TISSUE_DESCRIPTOR_2' AS "column", coalesce(CAST(TISSUE_DESCRIPTOR_2 AS VARCHAR), 'UNKNOWN') AS value FROM screen_wide
  UNION
    SELECT 'GROWTH_PROPERTIES' AS "column", coalesce(CAST(GROWTH_PROPERTIES AS VARCHAR), 'UNKNOWN') AS value FROM screen_wide
  UNION
    SELECT 'SCREEN_MEDIUM' AS "column", coalesce(CAST(SCREEN_MEDIUM AS VARCHAR), 'UNKNOWN') AS value FROM screen_wide
  UNION
    SELECT 'TARGET' AS "column", coalesce(CAST(TARGET AS VARCHAR), 'UNKNOWN') AS value FROM screen_wide
  UNION
    SELECT 'TARGET_PATHWAY' AS "column", coalesce(CAST(TARGET_PATHWAY AS VARCHAR), 'UNKNOWN') AS value FROM screen_wide
  )
)
SELECT "column" AS feature, CAST(count(*) AS BIGINT) AS categories, "column" || '_enc' AS encoded_column,
       list(value ORDER BY code) FILTER (WHERE code < 5) AS first_values, count(*) > 5 AS has_more
FROM vocab GROUP BY "column"
