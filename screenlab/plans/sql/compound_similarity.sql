WITH p AS (SELECT DRUG_ID, COSMIC_ID, avg(LN_IC50) AS x FROM screen_raw WHERE LN_IC50 IS NOT NULL AND NOT isnan(LN_IC50) GROUP BY ALL)
SELECT a.DRUG_ID AS DRUG_ID_A, b.DRUG_ID AS DRUG_ID_B, count(*) AS n_lines,
       CASE WHEN min(a.x) < max(a.x) AND min(b.x) < max(b.x) THEN corr(a.x, b.x) END AS correlation
FROM p a JOIN p b ON a.COSMIC_ID = b.COSMIC_ID AND a.DRUG_ID < b.DRUG_ID
GROUP BY ALL HAVING count(*) >= 3
