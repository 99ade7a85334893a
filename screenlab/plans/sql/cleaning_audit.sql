WITH s AS (
  SELECT count(*) AS s0,
         count(*) FILTER (WHERE TCGA_DESC IS NOT NULL) AS s1,
         count(*) FILTER (WHERE TCGA_DESC IS NOT NULL AND TCGA_DESC IS DISTINCT FROM 'UNCLASSIFIED') AS s2,
         count(*) FILTER (WHERE TCGA_DESC IS NOT NULL AND TCGA_DESC IS DISTINCT FROM 'UNCLASSIFIED' AND NOT (MSI_STATUS IS NOT DISTINCT FROM 'UNKNOWN' AND TISSUE_DESCRIPTOR_1 IS NOT DISTINCT FROM 'UNKNOWN' AND TISSUE_DESCRIPTOR_2 IS NOT DISTINCT FROM 'UNKNOWN' AND GROWTH_PROPERTIES IS NOT DISTINCT FROM 'UNKNOWN' AND SCREEN_MEDIUM IS NOT DISTINCT FROM 'UNKNOWN')) AS s3
  FROM screen_wide
), steps AS (
  SELECT 1 AS step, 'null TCGA_DESC' AS rule, s0 AS b, s1 AS r FROM s
  UNION ALL SELECT 2, 'TCGA_DESC is UNCLASSIFIED', s1, s2 FROM s
  UNION ALL SELECT 3, 'all five annotations UNKNOWN', s2, s3 FROM s
)
SELECT CAST(step AS INTEGER) AS step, rule, CAST(b AS BIGINT) AS rows_before, CAST(b - r AS BIGINT) AS rows_dropped,
       CAST(r AS BIGINT) AS rows_remaining, CASE WHEN b = 0 THEN NULL ELSE 100.0::DOUBLE * (b - r) / b END AS pct_dropped
FROM steps
