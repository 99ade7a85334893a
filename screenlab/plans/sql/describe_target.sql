WITH v AS (SELECT CASE WHEN isnan(LN_IC50) THEN NULL ELSE LN_IC50 END AS x FROM screen_raw)
SELECT CAST(count(x) AS BIGINT) AS "count", avg(x) AS mean, stddev_samp(x) AS std, min(x) AS "min",
  quantile_cont(x, 0.01) AS p01, quantile_cont(x, 0.05) AS p05, quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, quantile_cont(x, 0.95) AS p95, quantile_cont(x, 0.99) AS p99, max(x) AS "max"
FROM v
