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
)
SELECT * FROM med WHERE fill_value IS NOT NULL
