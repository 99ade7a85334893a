SELECT 'COSMIC_ID' AS "column", CAST(count(x) AS BIGINT) AS "count", avg(x) AS mean, stddev_samp(x) AS std, min(x) AS "min",
  quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75, max(x) AS "max"
FROM (SELECT CAST(COSMIC_ID AS DOUBLE) AS x FROM screen_wide)
UNION ALL
SELECT 'DRUG_ID' AS "column", CAST(count(x) AS BIGINT) AS "count", avg(x) AS mean, stddev_samp(x) AS std, min(x) AS "min",
  quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75, max(x) AS "max"
FROM (SELECT CAST(DRUG_ID AS DOUBLE) AS x FROM screen_wide)
UNION ALL
SELECT 'LN_IC50' AS "column", CAST(count(x) AS BIGINT) AS "count", avg(x) AS mean, stddev_samp(x) AS std, min(x) AS "min",
  quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75, max(x) AS "max"
FROM (SELECT CAST(CASE WHEN isnan("LN_IC50") THEN NULL ELSE "LN_IC50" END AS DOUBLE) AS x FROM screen_wide)
UNION ALL
SELECT 'AUC' AS "column", CAST(count(x) AS BIGINT) AS "count", avg(x) AS mean, stddev_samp(x) AS std, min(x) AS "min",
  quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75, max(x) AS "max"
FROM (SELECT CAST(CASE WHEN isnan("AUC") THEN NULL ELSE "AUC" END AS DOUBLE) AS x FROM screen_wide)
UNION ALL
SELECT 'Z_SCORE' AS "column", CAST(count(x) AS BIGINT) AS "count", avg(x) AS mean, stddev_samp(x) AS std, min(x) AS "min",
  quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75, max(x) AS "max"
FROM (SELECT CAST(CASE WHEN isnan("Z_SCORE") THEN NULL ELSE "Z_SCORE" END AS DOUBLE) AS x FROM screen_wide)
