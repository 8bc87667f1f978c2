-- One row per completed pass of each file's newest copy.
SELECT e.event_id,
       replace(list_extract(string_split(e.file_path, '/'), -1), '.json', '') AS match_id,
       e.player.name AS passer, e.pass.recipient.name AS recipient, e.team.name AS team
FROM raw_events e
JOIN (SELECT file_path, max(delivery_id) AS delivery_id FROM raw_events GROUP BY file_path) c
  ON e.file_path = c.file_path AND e.delivery_id = c.delivery_id
WHERE e.type.name = 'Pass' AND e.pass.outcome IS NULL
