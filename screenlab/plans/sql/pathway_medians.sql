WITH g AS (SELECT PATHWAY_NAME, count(*) AS n FROM screen_raw WHERE PATHWAY_NAME IS NOT NULL GROUP BY PATHWAY_NAME ORDER BY n DESC, PATHWAY_NAME LIMIT 15),
m AS (SELECT PATHWAY_NAME, quantile_cont(LN_IC50, 0.5) FILTER (WHERE LN_IC50 IS NOT NULL AND NOT isnan(LN_IC50)) AS median FROM screen_raw WHERE PATHWAY_NAME IN (SELECT PATHWAY_NAME FROM g) GROUP BY PATHWAY_NAME)
SELECT g.PATHWAY_NAME, CAST(g.n AS BIGINT) AS n, m.median, CAST(row_number() OVER (ORDER BY m.median ASC NULLS LAST, g.PATHWAY_NAME) AS INTEGER) AS rank
FROM g LEFT JOIN m USING (PATHWAY_NAME)
