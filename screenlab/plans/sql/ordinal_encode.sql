WITH t AS (SELECT TCGA_DESC AS v, CAST(row_number() OVER (ORDER BY TCGA_DESC) - 1 AS BIGINT) AS code FROM (SELECT DISTINCT TCGA_DESC FROM screen_wide WHERE TCGA_DESC IS NOT NULL)),
d AS (SELECT DRUG_ID AS v, CAST(row_number() OVER (ORDER BY DRUG_ID) - 1 AS BIGINT) AS code FROM (SELECT DISTINCT DRUG_ID FROM screen_wide WHERE DRUG_ID IS NOT NULL))
SELECT r.NLME_CURVE_ID, r.NLME_RESULT_ID, r.TCGA_DESC, r.DRUG_ID,
  CASE WHEN r.TCGA_DESC IS NULL THEN NULL ELSE coalesce(t.code, -1) END::BIGINT AS TCGA_DESC_code,
  CASE WHEN r.DRUG_ID IS NULL THEN NULL ELSE coalesce(d.code, -1) END::BIGINT AS DRUG_ID_code
FROM screen_raw r LEFT JOIN t ON r.TCGA_DESC = t.v LEFT JOIN d ON r.DRUG_ID = d.v
