WITH v AS (SELECT CASE WHEN isnan(LN_IC50) THEN NULL ELSE LN_IC50 END AS x FROM screen_raw)
SELECT CAST(count(*) AS BIGINT) AS "rows", CAST(count(*) - count(x) AS BIGINT) AS missing, min(x) AS "min", max(x) AS "max", avg(x) AS mean, stddev_samp(x) AS std FROM v
