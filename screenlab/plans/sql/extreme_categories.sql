WITH s AS (SELECT coalesce(CAST(TARGET AS VARCHAR), 'MISSING') AS category,
    quantile_cont(LN_IC50, 0.5) FILTER (WHERE LN_IC50 IS NOT NULL AND NOT isnan(LN_IC50)) AS median_ln_ic50,
    CAST(count(*) AS BIGINT) AS "count", 100.0::DOUBLE * count(*) / (SELECT count(*) FROM screen_wide) AS pct
  FROM screen_wide GROUP BY 1),
lo AS (SELECT 'lowest' AS side, category, CAST(row_number() OVER (ORDER BY median_ln_ic50, category) AS INTEGER) AS rank, median_ln_ic50, "count", pct FROM s WHERE median_ln_ic50 IS NOT NULL),
hi AS (SELECT 'highest' AS side, category, CAST(row_number() OVER (ORDER BY median_ln_ic50 DESC, category) AS INTEGER) AS rank, median_ln_ic50, "count", pct FROM s WHERE median_ln_ic50 IS NOT NULL)
SELECT * FROM lo WHERE rank <= 12 UNION ALL SELECT * FROM hi WHERE rank <= 12
