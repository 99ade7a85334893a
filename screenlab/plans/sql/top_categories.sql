SELECT TCGA_DESC, CAST(count(*) AS BIGINT) AS "count", CAST(row_number() OVER (ORDER BY count(*) DESC, TCGA_DESC) AS INTEGER) AS rank
FROM screen_raw WHERE TCGA_DESC IS NOT NULL GROUP BY TCGA_DESC ORDER BY count(*) DESC, TCGA_DESC LIMIT 5
