-- Betweenness within each team's network, from its definition.
WITH RECURSIVE
named AS (SELECT * FROM silver_pass_counts WHERE passer IS NOT NULL AND recipient IS NOT NULL AND team IS NOT NULL),
v AS (SELECT team, passer AS id FROM named UNION SELECT team, recipient FROM named),
a AS (SELECT team AS g, passer AS src, recipient AS dst, count(*)::DOUBLE AS m
      FROM named WHERE passer <> recipient GROUP BY 1, 2, 3),
w(g, s, t, d, n) AS (SELECT g, src, dst, 1, m FROM a
                  UNION ALL
                  SELECT w.g, s, dst, d + 1, sum(n * m) FROM w JOIN a ON w.g = a.g AND t = src
                  WHERE d < (SELECT count(*) FROM v) GROUP BY 1, 2, 3, 4),
sp AS (SELECT g, s, t, min(d) AS d, arg_min(n, d) AS n FROM w WHERE s <> t GROUP BY 1, 2, 3),
b AS (SELECT x.g, x.t AS id, sum(x.n * y.n / z.n) AS score
      FROM sp x JOIN sp y ON x.g = y.g AND x.t = y.s
      JOIN sp z ON z.g = x.g AND z.s = x.s AND z.t = y.t AND z.d = x.d + y.d
      GROUP BY 1, 2)
SELECT v.team, v.id, coalesce(b.score, 0) AS betweenness_score
FROM v LEFT JOIN b ON v.team = b.g AND v.id = b.id
