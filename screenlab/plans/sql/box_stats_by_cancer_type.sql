WITH v AS (SELECT TCGA_DESC, CASE WHEN isnan(LN_IC50) THEN NULL ELSE LN_IC50 END AS x FROM screen_raw WHERE TCGA_DESC IS NOT NULL),
q AS (SELECT TCGA_DESC, count(x) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3 FROM v WHERE x IS NOT NULL GROUP BY TCGA_DESC),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lf, q3 + 1.5 * (q3 - q1) AS hf FROM q),
b AS (SELECT f.TCGA_DESC, f.n, f.q1, f.median, f.q3, min(x) FILTER (WHERE x >= lf) AS whisker_low, max(x) FILTER (WHERE x <= hf) AS whisker_high,
        count(*) FILTER (WHERE x < lf OR x > hf) AS outliers
      FROM v s JOIN f USING (TCGA_DESC) WHERE x IS NOT NULL GROUP BY ALL)
SELECT TCGA_DESC, CAST(n AS BIGINT) AS n, q1, median, q3, whisker_low, whisker_high, CAST(outliers AS BIGINT) AS outliers FROM b
