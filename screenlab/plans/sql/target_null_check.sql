SELECT CAST(count(*) AS BIGINT) AS "rows",
       CAST(count(*) FILTER (WHERE LN_IC50 IS NULL OR isnan(LN_IC50)) AS BIGINT) AS missing
FROM screen_raw
