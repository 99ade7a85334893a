WITH l AS (SELECT * FROM screen_wide WHERE TCGA_DESC IS NOT NULL),
r AS (SELECT * FROM screen_raw WHERE TCGA_DESC IS NOT NULL),
j AS (SELECT l.TCGA_DESC AS TCGA_DESC_df, l.DRUG_ID, l.LN_IC50 AS LN_IC50_df
      FROM l JOIN r ON l.COSMIC_ID IS NOT DISTINCT FROM r.COSMIC_ID AND l.DRUG_ID IS NOT DISTINCT FROM r.DRUG_ID
      WHERE l.TCGA_DESC IS NOT NULL AND l.LN_IC50 IS NOT NULL AND NOT isnan(l.LN_IC50)),
t AS (SELECT v, CAST(row_number() OVER (ORDER BY v) - 1 AS BIGINT) AS code FROM (SELECT DISTINCT TCGA_DESC_df AS v FROM j)),
d AS (SELECT v, CAST(row_number() OVER (ORDER BY v) - 1 AS BIGINT) AS code FROM (SELECT DISTINCT DRUG_ID AS v FROM j WHERE DRUG_ID IS NOT NULL))
SELECT j.TCGA_DESC_df, j.DRUG_ID, j.LN_IC50_df, t.code AS TCGA_DESC_code, CASE WHEN j.DRUG_ID IS NULL THEN NULL ELSE d.code END AS DRUG_ID_code
FROM j LEFT JOIN t ON j.TCGA_DESC_df = t.v LEFT JOIN d ON j.DRUG_ID = d.v
