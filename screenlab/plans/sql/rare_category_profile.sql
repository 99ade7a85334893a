WITH c AS (SELECT coalesce(TARGET, 'MISSING') AS cat, count(*) AS n FROM screen_wide GROUP BY 1),
t AS (SELECT sum(n) AS total FROM c),
r AS (SELECT c.*, (c.n < 50 OR 100.0::DOUBLE * c.n / t.total < 0.5) AS rare FROM c, t)
SELECT 'TARGET' AS "column", CAST((SELECT total FROM t) AS BIGINT) AS "rows", CAST(count(*) AS BIGINT) AS categories,
  CAST(count(*) FILTER (WHERE rare) AS BIGINT) AS rare_categories, CAST(coalesce(sum(n) FILTER (WHERE rare), 0) AS BIGINT) AS rare_rows,
  100.0::DOUBLE * coalesce(sum(n) FILTER (WHERE rare), 0) / (SELECT total FROM t) AS rare_rows_pct
FROM r
