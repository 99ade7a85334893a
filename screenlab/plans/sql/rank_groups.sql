WITH g AS (SELECT DRUG_NAME, count(*) AS n FROM screen_raw WHERE DRUG_NAME IS NOT NULL GROUP BY DRUG_NAME ORDER BY n DESC, DRUG_NAME LIMIT 10),
m AS (SELECT DRUG_NAME, quantile_cont(LN_IC50, 0.5) FILTER (WHERE LN_IC50 IS NOT NULL AND NOT isnan(LN_IC50)) AS median FROM screen_raw WHERE DRUG_NAME IN (SELECT DRUG_NAME FROM g) GROUP BY DRUG_NAME)
SELECT g.DRUG_NAME, CAST(g.n AS BIGINT) AS n, m.median, CAST(row_number() OVER (ORDER BY m.median ASC NULLS LAST, g.DRUG_NAME) AS INTEGER) AS rank
FROM g LEFT JOIN m USING (DRUG_NAME)
