-- Completed passes between pitch positions, per team.
WITH done AS (
  SELECT row_number() OVER () AS n, replace(list_extract(string_split(e.file_path, '/'), -1), '.json', '') AS match_id,
         e.team.name AS team, e.position.name AS passer_position, e.pass.recipient.id AS recipient_id, e.minute
  FROM raw_events e
  JOIN (SELECT file_path, max(delivery_id) AS delivery_id FROM raw_events GROUP BY file_path) c
    ON e.file_path = c.file_path AND e.delivery_id = c.delivery_id
  WHERE e.type.name = 'Pass' AND e.pass.outcome IS NULL
), listed AS (
  SELECT *, replace(list_extract(string_split(file_path, '/'), -1), '.json', '') AS match_id FROM raw_lineups
), spells AS (
  SELECT match_id, player_id, unnest(positions) AS s FROM listed l
  WHERE delivery_id = (SELECT max(delivery_id) FROM listed m WHERE m.match_id = l.match_id)
), placed AS (
  SELECT d.n, s.s.position AS recipient_position,
         row_number() OVER (PARTITION BY d.n ORDER BY s.s.from_minute DESC, s.s.position) AS choice
  FROM done d JOIN spells s ON s.match_id = d.match_id AND s.player_id = d.recipient_id
  WHERE s.s.position IS NOT NULL AND s.s.from_minute <= d.minute AND (s.s.to_minute IS NULL OR s.s.to_minute > d.minute)
)
SELECT team, passer_position, recipient_position, count(*) AS passes, count(DISTINCT match_id) AS matches
FROM done LEFT JOIN (SELECT * FROM placed WHERE choice = 1) USING (n)
GROUP BY ALL
