WITH base AS (
  SELECT * FROM screen_wide WHERE TCGA_DESC IS NOT NULL AND GROWTH_PROPERTIES IS NOT NULL AND LN_IC50 IS NOT NULL AND NOT isnan(LN_IC50)
), tot AS (SELECT TCGA_DESC FROM base GROUP BY TCGA_DESC HAVING count(*) >= 2000),
cells AS (SELECT TCGA_DESC, GROWTH_PROPERTIES FROM base WHERE TCGA_DESC IN (SELECT * FROM tot) GROUP BY ALL HAVING count(*) >= 50),
ok AS (SELECT TCGA_DESC FROM cells GROUP BY TCGA_DESC HAVING count(*) >= 2)
SELECT b.* FROM base b JOIN cells c USING (TCGA_DESC, GROWTH_PROPERTIES) WHERE b.TCGA_DESC IN (SELECT * FROM ok)
