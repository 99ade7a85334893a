WITH top_t AS (SELECT TCGA_DESC FROM screen_raw WHERE TCGA_DESC IS NOT NULL GROUP BY TCGA_DESC ORDER BY count(*) DESC, TCGA_DESC LIMIT 5),
top_p AS (SELECT PATHWAY_NAME FROM screen_raw WHERE PATHWAY_NAME IS NOT NULL GROUP BY PATHWAY_NAME ORDER BY count(*) DESC, PATHWAY_NAME LIMIT 8)
SELECT * FROM screen_raw WHERE TCGA_DESC IN (SELECT * FROM top_t) AND PATHWAY_NAME IN (SELECT * FROM top_p)
