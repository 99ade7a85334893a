SELECT * FROM screen_wide WHERE TCGA_DESC = (
  SELECT TCGA_DESC FROM screen_wide WHERE TCGA_DESC IS NOT NULL GROUP BY TCGA_DESC ORDER BY count(*) DESC, TCGA_DESC LIMIT 1)
