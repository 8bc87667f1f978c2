-- PageRank of each match's own network, d = 0.85, 20 iterations.
WITH RECURSIVE
named AS (SELECT * FROM silver_pass_counts WHERE passer IS NOT NULL AND recipient IS NOT NULL),
v AS (SELECT match_id, passer AS id FROM named UNION SELECT match_id, recipient FROM named),
t AS (SELECT match_id, passer AS src, recipient AS dst,
             sum(pass_count)::DOUBLE / sum(sum(pass_count)) OVER (PARTITION BY match_id, passer) AS p
      FROM named GROUP BY 1, 2, 3),
r(i, match_id, id, x) AS (SELECT 1, match_id, id, 0.15::DOUBLE FROM v
                UNION ALL
                SELECT i + 1, r.match_id, dst, 0.85 * sum(x * p) FROM r JOIN t ON r.match_id = t.match_id AND id = src
                WHERE i < 20 GROUP BY 1, 2, 3)
SELECT match_id, id, sum(x) AS pagerank_score FROM r GROUP BY match_id, id
