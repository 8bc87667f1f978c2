-- The five most similar passers of every player, over all pairs.
WITH copies AS (SELECT * FROM raw_events QUALIFY delivery_id = max(delivery_id) OVER (PARTITION BY file_path)),
located AS (
  SELECT player.id AS player_id, location AS a, pass.end_location AS b FROM copies
  WHERE type.name = 'Pass' AND pass.outcome IS NULL AND player.id IS NOT NULL AND isfinite(location[1])
    AND isfinite(location[2]) AND isfinite(pass.end_location[1]) AND isfinite(pass.end_location[2])),
ends AS (SELECT player_id, 0 AS side, a AS p FROM located UNION ALL SELECT player_id, 1, b FROM located),
profile AS (
  SELECT player_id, side, floor(least(greatest(p[1], 0), 119) / 10) AS x, floor(least(greatest(p[2], 0), 79) / 10) AS y,
         count(*) AS n
  FROM ends GROUP BY ALL),
norms AS (SELECT player_id, sqrt(sum(n * n)) AS norm FROM profile GROUP BY player_id),
pairs AS (
  SELECT p.player_id, q.player_id AS similar_id, round(sum(p.n * q.n) / any_value(a.norm) / any_value(b.norm), 6) AS similarity
  FROM profile p JOIN profile q ON p.side = q.side AND p.x = q.x AND p.y = q.y AND p.player_id <> q.player_id
  JOIN norms a ON a.player_id = p.player_id JOIN norms b ON b.player_id = q.player_id
  GROUP BY p.player_id, q.player_id)
SELECT player_id, CAST(row_number() OVER best AS INT) AS rank, similar_id, similarity
FROM pairs WHERE similarity > 0
WINDOW best AS (PARTITION BY player_id ORDER BY similarity DESC, similar_id)
QUALIFY row_number() OVER best <= 5
