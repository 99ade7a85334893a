WITH lookup AS (
  SELECT TCGA_TISSUE_CLASSIFICATION AS code, arg_max(UNNAMED_1, rn) AS name
  FROM (SELECT *, row_number() OVER () AS rn FROM tissue_decode)
  WHERE TCGA_TISSUE_CLASSIFICATION IS NOT NULL AND TCGA_TISSUE_CLASSIFICATION <> 'TCGA Label'
  GROUP BY TCGA_TISSUE_CLASSIFICATION
), decoded AS (
  SELECT r.*, CASE WHEN r.TCGA_DESC IS NULL THEN NULL ELSE coalesce(l.name, r.TCGA_DESC) END AS TCGA_FULL_NAME
  FROM screen_raw r LEFT JOIN lookup l ON r.TCGA_DESC = l.code
),
v AS (SELECT TCGA_FULL_NAME, CASE WHEN isnan(LN_IC50) THEN NULL ELSE LN_IC50 END AS x FROM decoded WHERE TCGA_FULL_NAME IS NOT NULL),
q AS (SELECT TCGA_FULL_NAME, count(x) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3 FROM v WHERE x IS NOT NULL GROUP BY TCGA_FULL_NAME),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lf, q3 + 1.5 * (q3 - q1) AS hf FROM q),
b AS (SELECT f.TCGA_FULL_NAME, f.n, f.q1, f.median, f.q3, min(x) FILTER (WHERE x >= lf) AS whisker_low, max(x) FILTER (WHERE x <= hf) AS whisker_high,
        count(*) FILTER (WHERE x < lf OR x > hf) AS outliers
      FROM v s JOIN f USING (TCGA_FULL_NAME) WHERE x IS NOT NULL GROUP BY ALL),
c AS (SELECT TCGA_FULL_NAME, count(*) AS "rows", count(x) AS nn, avg(x) AS mean FROM v GROUP BY 1)
SELECT c.TCGA_FULL_NAME, CAST(c."rows" AS BIGINT) AS "rows", 100.0::DOUBLE * c."rows" / (SELECT count(*) FROM decoded) AS pct,
  CAST(c.nn AS BIGINT) AS n, c.mean, b.q1, b.median, b.q3, b.whisker_low, b.whisker_high, CAST(b.outliers AS BIGINT) AS outliers
FROM c LEFT JOIN b USING (TCGA_FULL_NAME)
