WITH c AS (SELECT coalesce(TARGET, 'MISSING') AS category, count(*) AS n FROM screen_wide GROUP BY 1),
t AS (SELECT count(*) AS total FROM screen_wide)
SELECT category, CAST(n AS BIGINT) AS "count", round_even(100000.0::DOUBLE * n / (SELECT total FROM t), 0) / 1000.0::DOUBLE AS pct,
  CAST(row_number() OVER (ORDER BY n, category) AS INTEGER) AS rank
FROM c ORDER BY n, category LIMIT 10
