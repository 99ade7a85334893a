SELECT coalesce(CAST(TARGET_PATHWAY AS VARCHAR), 'MISSING') AS category,
    quantile_cont(LN_IC50, 0.5) FILTER (WHERE LN_IC50 IS NOT NULL AND NOT isnan(LN_IC50)) AS median_ln_ic50,
    CAST(count(*) AS BIGINT) AS "count", 100.0::DOUBLE * count(*) / (SELECT count(*) FROM screen_wide) AS pct
  FROM screen_wide GROUP BY 1
