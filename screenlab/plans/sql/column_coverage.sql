SELECT 'TARGET' AS "column", CAST(count(TARGET) AS BIGINT) AS populated, 100.0::DOUBLE * count(TARGET) / nullif(count(*), 0) AS pct FROM screen_wide
UNION ALL SELECT 'TARGET_PATHWAY', CAST(count(TARGET_PATHWAY) AS BIGINT), 100.0::DOUBLE * count(TARGET_PATHWAY) / nullif(count(*), 0) FROM screen_wide
