WITH v AS (SELECT CASE WHEN isnan(LN_IC50) THEN NULL ELSE LN_IC50 END AS x FROM screen_wide),
r AS (SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo, CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi, count(x) AS n FROM v),
w AS (SELECT lo, (hi - lo) / 60.0 AS w FROM r WHERE n > 0),
c AS (SELECT least(CAST(floor((x - lo) / w) AS INTEGER), 59) AS bin, count(*) AS n FROM v, w WHERE x IS NOT NULL GROUP BY 1)
SELECT CAST(b.bin AS INTEGER) AS bin, lo + b.bin * w AS lower, lo + (b.bin + 1) * w AS upper, CAST(coalesce(c.n, 0) AS BIGINT) AS "count"
FROM w, (SELECT unnest(range(60)) AS bin) b LEFT JOIN c ON c.bin = b.bin
