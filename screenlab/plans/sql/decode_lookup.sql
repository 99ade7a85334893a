WITH lookup AS (
  SELECT TCGA_TISSUE_CLASSIFICATION AS code, arg_max(UNNAMED_1, rn) AS name
  FROM (SELECT *, row_number() OVER () AS rn FROM tissue_decode)
  WHERE TCGA_TISSUE_CLASSIFICATION IS NOT NULL AND TCGA_TISSUE_CLASSIFICATION <> 'TCGA Label'
  GROUP BY TCGA_TISSUE_CLASSIFICATION
)
SELECT code AS TCGA_DESC, name AS TCGA_FULL_NAME FROM lookup
