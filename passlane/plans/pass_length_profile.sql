-- Completed passes with mean and longest length per match and passer.
SELECT replace(list_extract(string_split(e.file_path, '/'), -1), '.json', '') AS match_id,
       e.player.name AS passer, count(*) AS passes, avg(e.pass.length) AS mean_length,
       max(e.pass.length) AS max_length
FROM raw_events e
JOIN (SELECT file_path, max(delivery_id) AS delivery_id FROM raw_events GROUP BY file_path) c
  ON e.file_path = c.file_path AND e.delivery_id = c.delivery_id
WHERE e.type.name = 'Pass' AND e.pass.outcome IS NULL
GROUP BY ALL
