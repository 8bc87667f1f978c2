-- Betweenness from its definition: shortest-walk counts by depth, parallel edges counted once.
WITH RECURSIVE
v AS (SELECT id FROM player_vertices),
a AS (SELECT passer AS src, recipient AS dst, 1::DOUBLE AS m
      FROM silver_pass_counts WHERE passer IS NOT NULL AND recipient IS NOT NULL AND passer <> recipient
      GROUP BY 1, 2),
w(s, t, d, n) AS (SELECT src, dst, 1, m FROM a
                  UNION ALL
                  SELECT s, dst, d + 1, sum(n * m) FROM w JOIN a ON t = src
                  WHERE d < (SELECT count(*) FROM v) GROUP BY 1, 2, 3),
sp AS (SELECT s, t, min(d) AS d, arg_min(n, d) AS n FROM w WHERE s <> t GROUP BY 1, 2),
b AS (SELECT x.t AS id, sum(x.n * y.n / z.n) AS score
      FROM sp x JOIN sp y ON x.t = y.s
      JOIN sp z ON z.s = x.s AND z.t = y.t AND z.d = x.d + y.d
      GROUP BY 1)
SELECT id, coalesce(score, 0) AS betweenness_score FROM v LEFT JOIN b USING (id)
