WITH lookup AS (
  SELECT TCGA_TISSUE_CLASSIFICATION AS code, arg_max(UNNAMED_1, rn) AS name
  FROM (SELECT *, row_number() OVER () AS rn FROM tissue_decode)
  WHERE TCGA_TISSUE_CLASSIFICATION IS NOT NULL AND TCGA_TISSUE_CLASSIFICATION <> 'TCGA Label'
  GROUP BY TCGA_TISSUE_CLASSIFICATION
), decoded AS (
  SELECT r.*, CASE WHEN r.TCGA_DESC IS NULL THEN NULL ELSE coalesce(l.name, r.TCGA_DESC) END AS TCGA_FULL_NAME
  FROM screen_raw r LEFT JOIN lookup l ON r.TCGA_DESC = l.code
)
SELECT * FROM decoded
