-- Weighted PageRank, d = 0.85, 20 iterations, as the sum of each round's increments.
WITH RECURSIVE
v AS (SELECT id FROM player_vertices),
named AS (SELECT * FROM silver_pass_counts WHERE passer IS NOT NULL AND recipient IS NOT NULL),
t AS (SELECT passer AS src, recipient AS dst,
             sum(pass_count)::DOUBLE / sum(sum(pass_count)) OVER (PARTITION BY passer) AS p
      FROM named GROUP BY 1, 2),
r(i, id, x) AS (SELECT 1, id, 0.15::DOUBLE FROM v
                UNION ALL
                SELECT i + 1, dst, 0.85 * sum(x * p) FROM r JOIN t ON id = src
                WHERE i < 20 GROUP BY 1, 2)
SELECT id, sum(x) AS pagerank_score FROM r GROUP BY id
