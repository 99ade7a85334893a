WITH v AS (SELECT CASE WHEN isnan(LN_IC50) THEN NULL ELSE LN_IC50 END AS x FROM screen_raw)
SELECT CAST(count(x) AS BIGINT) AS n,
  CASE WHEN count(x) < 3 THEN NULL WHEN var_pop(x) = 0 THEN 0.0 ELSE skewness(x) END AS skewness,
  CASE WHEN count(x) < 4 THEN NULL WHEN var_pop(x) = 0 THEN 0.0 ELSE kurtosis(x) END AS kurtosis
FROM v
