WITH med AS (
  SELECT 'MIN_CONC' AS "column", quantile_cont(MIN_CONC, 0.5) FILTER (WHERE ("MIN_CONC" IS NOT NULL AND NOT isnan("MIN_CONC"))) AS fill_value FROM screen_raw
  UNION ALL
  SELECT 'MAX_CONC' AS "column", quantile_cont(MAX_CONC, 0.5) FILTER (WHERE ("MAX_CONC" IS NOT NULL AND NOT isnan("MAX_CONC"))) AS fill_value FROM screen_raw
  UNION ALL
  SELECT 'AUC' AS "column", quantile_cont(AUC, 0.5) FILTER (WHERE ("AUC" IS NOT NULL AND NOT isnan("AUC"))) AS fill_value FROM screen_raw
  UNION ALL
  SELECT 'RMSE' AS "column", quantile_cont(RMSE, 0.5) FILTER (WHERE ("RMSE" IS NOT NULL AND NOT isnan("RMSE"))) AS fill_value FROM screen_raw
  UNION ALL
  SELECT 'Z_SCORE' AS "column", quantile_cont(Z_SCORE, 0.5) FILTER (WHERE ("Z_SCORE" IS NOT NULL AND NOT isnan("Z_SCORE"))) AS fill_value FROM screen_raw
), filled AS (
  SELECT 'MIN_CONC' AS "column", coalesce(CASE WHEN isnan("MIN_CONC") THEN NULL ELSE "MIN_CONC" END, (SELECT fill_value FROM med WHERE "column" = 'MIN_CONC')) AS v FROM screen_raw
  UNION ALL
  SELECT 'MAX_CONC' AS "column", coalesce(CASE WHEN isnan("MAX_CONC") THEN NULL ELSE "MAX_CONC" END, (SELECT fill_value FROM med WHERE "column" = 'MAX_CONC')) AS v FROM screen_raw
  UNION ALL
  SELECT 'AUC' AS "column", coalesce(CASE WHEN isnan("AUC") THEN NULL ELSE "AUC" END, (SELECT fill_value FROM med WHERE "column" = 'AUC')) AS v FROM screen_raw
  UNION ALL
  SELECT 'RMSE' AS "column", coalesce(CASE WHEN isnan("RMSE") THEN NULL ELSE "RMSE" END, (SELECT fill_value FROM med WHERE "column" = 'RMSE')) AS v FROM screen_raw
  UNION ALL
  SELECT 'Z_SCORE' AS "column", coalesce(CASE WHEN isnan("Z_SCORE") THEN NULL ELSE "Z_SCORE" END, (SELECT fill_value FROM med WHERE "column" = 'Z_SCORE')) AS v FROM screen_raw
)
SELECT "column", avg(v) AS mean, CASE WHEN stddev_pop(v) = 0 THEN 1.0 ELSE stddev_pop(v) END AS scale
FROM filled WHERE "column" IN (SELECT "column" FROM med WHERE fill_value IS NOT NULL) GROUP BY "column"
