WITH r AS (SELECT DRUG_ID, COSMIC_ID, avg(LN_IC50) AS y FROM screen_raw WHERE LN_IC50 IS NOT NULL AND NOT isnan(LN_IC50) GROUP BY ALL),
w AS (SELECT DRUG_ID, COSMIC_ID, avg(LN_IC50) AS x FROM screen_wide WHERE LN_IC50 IS NOT NULL AND NOT isnan(LN_IC50) GROUP BY ALL)
SELECT DRUG_ID, count(*) AS n_lines, avg(x - y) AS mean_difference, stddev_samp(x - y) AS sd_difference,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
FROM r JOIN w USING (DRUG_ID, COSMIC_ID) GROUP BY DRUG_ID
