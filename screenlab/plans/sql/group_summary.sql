WITH g AS (SELECT DRUG_NAME, count(*) AS n FROM screen_raw WHERE DRUG_NAME IS NOT NULL GROUP BY DRUG_NAME ORDER BY n DESC, DRUG_NAME LIMIT 20),
m AS (SELECT DRUG_NAME,
        avg(CASE WHEN isnan(LN_IC50) THEN NULL ELSE LN_IC50 END) AS mean,
        quantile_cont(LN_IC50, 0.5) FILTER (WHERE LN_IC50 IS NOT NULL AND NOT isnan(LN_IC50)) AS median,
        stddev_samp(CASE WHEN isnan(LN_IC50) THEN NULL ELSE LN_IC50 END) AS std
      FROM screen_raw WHERE DRUG_NAME IN (SELECT DRUG_NAME FROM g) GROUP BY DRUG_NAME)
SELECT g.DRUG_NAME, CAST(g.n AS BIGINT) AS n, m.mean, m.median, m.std, CAST(row_number() OVER (ORDER BY g.n DESC, g.DRUG_NAME) AS INTEGER) AS rank
FROM g LEFT JOIN m USING (DRUG_NAME)
