WITH lookup AS (
  SELECT TCGA_TISSUE_CLASSIFICATION AS code, arg_max(UNNAMED_1, rn) AS name
  FROM (SELECT *, row_number() OVER () AS rn FROM tissue_decode)
  WHERE TCGA_TISSUE_CLASSIFICATION IS NOT NULL AND TCGA_TISSUE_CLASSIFICATION <> 'TCGA Label'
  GROUP BY TCGA_TISSUE_CLASSIFICATION
), decoded AS (
  SELECT r.*, CASE WHEN r.TCGA_DESC IS NULL THEN NULL ELSE coalesce(l.name, r.TCGA_DESC) END AS TCGA_FULL_NAME
  FROM screen_raw r LEFT JOIN lookup l ON r.TCGA_DESC = l.code
),
g AS (SELECT TCGA_FULL_NAME, count(*) AS n FROM decoded WHERE TCGA_FULL_NAME IS NOT NULL GROUP BY 1 ORDER BY n DESC, TCGA_FULL_NAME LIMIT 15),
m AS (SELECT TCGA_FULL_NAME, quantile_cont(x, 0.5) AS median, avg(x) AS mean, quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.75) AS q75
      FROM (SELECT TCGA_FULL_NAME, CASE WHEN isnan(LN_IC50) THEN NULL ELSE LN_IC50 END AS x FROM decoded) WHERE TCGA_FULL_NAME IN (SELECT TCGA_FULL_NAME FROM g) GROUP BY 1)
SELECT g.TCGA_FULL_NAME, CAST(g.n AS BIGINT) AS n, m.median, m.mean, m.q25, m.q75, CAST(row_number() OVER (ORDER BY m.median ASC NULLS LAST, g.TCGA_FULL_NAME) AS INTEGER) AS rank
FROM g LEFT JOIN m USING (TCGA_FULL_NAME)
