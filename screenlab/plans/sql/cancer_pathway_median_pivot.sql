WITH top_t AS (SELECT TCGA_DESC FROM screen_raw WHERE TCGA_DESC IS NOT NULL GROUP BY TCGA_DESC ORDER BY count(*) DESC, TCGA_DESC LIMIT 5),
top_p AS (SELECT PATHWAY_NAME FROM screen_raw WHERE PATHWAY_NAME IS NOT NULL GROUP BY PATHWAY_NAME ORDER BY count(*) DESC, PATHWAY_NAME LIMIT 8),
m AS (SELECT TCGA_DESC, PATHWAY_NAME, quantile_cont(LN_IC50, 0.5) FILTER (WHERE LN_IC50 IS NOT NULL AND NOT isnan(LN_IC50)) AS median
      FROM screen_raw WHERE TCGA_DESC IN (SELECT * FROM top_t) AND PATHWAY_NAME IN (SELECT * FROM top_p) GROUP BY ALL)
SELECT t.TCGA_DESC, p.PATHWAY_NAME, m.median FROM top_t t CROSS JOIN top_p p LEFT JOIN m ON m.TCGA_DESC = t.TCGA_DESC AND m.PATHWAY_NAME = p.PATHWAY_NAME
