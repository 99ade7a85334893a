SELECT coalesce(GROWTH_PROPERTIES, 'MISSING') AS category, CAST(count(*) AS BIGINT) AS "count", 100.0::DOUBLE * count(*) / (SELECT count(*) FROM screen_wide) AS pct
FROM screen_wide GROUP BY 1
