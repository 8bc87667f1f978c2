-- Passes attempted and completed per passer and team, over each file's newest copy.
SELECT e.player.name AS passer, e.team.name AS team, count(*) AS attempted,
       count(*) FILTER (WHERE e.pass.outcome IS NULL) AS completed,
       (count(*) FILTER (WHERE e.pass.outcome IS NULL))::DOUBLE / count(*) AS completion_rate
FROM raw_events e
JOIN (SELECT file_path, max(delivery_id) AS delivery_id FROM raw_events GROUP BY file_path) c
  ON e.file_path = c.file_path AND e.delivery_id = c.delivery_id
WHERE e.type.name = 'Pass'
GROUP BY ALL
