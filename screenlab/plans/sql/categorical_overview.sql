WITH c AS (
  SELECT 'TCGA_DESC' AS "column", coalesce(CAST(TCGA_DESC AS VARCHAR), 'MISSING') AS cat, count(*) AS n FROM screen_wide GROUP BY 2
  UNION ALL
  SELECT 'TISSUE_DESCRIPTOR_1' AS "column", coalesce(CAST(TISSUE_DESCRIPTOR_1 AS VARCHAR), 'MISSING') AS cat, count(*) AS n FROM screen_wide GROUP BY 2
  UNION ALL
  SELECT 'TISSUE_DESCRIPTOR_2' AS "column", coalesce(CAST(TISSUE_DESCRIPTOR_2 AS VARCHAR), 'MISSING') AS cat, count(*) AS n FROM screen_wide GROUP BY 2
  UNION ALL
  SELECT 'MSI_STATUS' AS "column", coalesce(CAST(MSI_STATUS AS VARCHAR), 'MISSING') AS cat, count(*) AS n FROM screen_wide GROUP BY 2
  UNION ALL
  SELECT 'GROWTH_PROPERTIES' AS "column", coalesce(CAST(GROWTH_PROPERTIES AS VARCHAR), 'MISSING') AS cat, count(*) AS n FROM screen_wide GROUP BY 2
  UNION ALL
  SELECT 'SCREEN_MEDIUM' AS "column", coalesce(CAST(SCREEN_MEDIUM AS VARCHAR), 'MISSING') AS cat, count(*) AS n FROM screen_wide GROUP BY 2
  UNION ALL
  SELECT 'TARGET' AS "column", coalesce(CAST(TARGET AS VARCHAR), 'MISSING') AS cat, count(*) AS n FROM screen_wide GROUP BY 2
  UNION ALL
  SELECT 'TARGET_PATHWAY' AS "column", coalesce(CAST(TARGET_PATHWAY AS VARCHAR), 'MISSING') AS cat, count(*) AS n FROM screen_wide GROUP BY 2
), t AS (SELECT count(*) AS total FROM screen_wide),
r AS (SELECT c.*, (c.n < 50 OR 100.0::DOUBLE * c.n / t.total < 0.5) AS rare, t.total FROM c, t),
agg AS (SELECT "column", count(*) AS u, count(*) FILTER (WHERE rare) AS rc, 100.0::DOUBLE * coalesce(sum(n) FILTER (WHERE rare), 0) / max(total) AS rp FROM r GROUP BY "column")
SELECT "column", CAST(u AS BIGINT) AS "unique", CAST(rc AS BIGINT) AS rare_categories, rp AS rare_rows_pct,
  CAST(row_number() OVER (ORDER BY u DESC, "column") AS INTEGER) AS rank FROM agg
