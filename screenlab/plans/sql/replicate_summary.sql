WITH v AS (
  SELECT COSMIC_ID, DRUG_ID, CASE WHEN isnan(LN_IC50) THEN NULL ELSE LN_IC50 END AS x
  FROM screen_raw WHERE COSMIC_ID IS NOT NULL AND DRUG_ID IS NOT NULL
)
SELECT COSMIC_ID, DRUG_ID, CAST(count(*) AS BIGINT) AS curves, CAST(count(x) AS BIGINT) AS responses,
  avg(x) AS mean, stddev_samp(x) AS std, min(x) AS "min", max(x) AS "max", max(x) - min(x) AS "range"
FROM v GROUP BY COSMIC_ID, DRUG_ID
