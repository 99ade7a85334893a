WITH v AS (SELECT x FROM (SELECT CASE WHEN isnan(LN_IC50) THEN NULL ELSE LN_IC50 END AS x FROM screen_wide) WHERE x IS NOT NULL),
s AS (SELECT count(*) AS n, stddev_samp(x) AS sd, min(x) AS mn, max(x) AS mx FROM v),
p AS (SELECT s.*, sd * pow(n, -0.2) AS h FROM s WHERE n >= 2 AND sd > 0),
g AS (SELECT i AS point, CASE WHEN i = 199 THEN mx ELSE mn + i * ((mx - mn) / 199.0) END AS x, h, n, mn, mx FROM p, (SELECT unnest(range(200)) AS i)),
d AS (SELECT g.point, g.x, sum(exp(-((g.x - v.x) * (g.x - v.x)) / (2 * g.h * g.h))) / (g.n * g.h * sqrt(2 * pi())) AS density, any_value(g.n) AS n, any_value(g.mx - g.mn) AS span
      FROM g, v GROUP BY g.point, g.x, g.h, g.n)
SELECT CAST(point AS INTEGER) AS point, x, density, density * n * span / 50.0 AS scaled_count FROM d
