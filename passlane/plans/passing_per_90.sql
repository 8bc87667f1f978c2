-- Passes made and received per 90 minutes, counting each minute that some spell covers once.
WITH copies AS (
  SELECT *, replace(split_part(file_path, '/', -1), '.json', '') AS match_id FROM raw_events
  QUALIFY delivery_id = max(delivery_id) OVER (PARTITION BY file_path)),
lasts AS (SELECT match_id, max(minute) AS last FROM copies GROUP BY match_id),
listed AS (
  SELECT *, replace(split_part(file_path, '/', -1), '.json', '') AS match_id FROM raw_lineups
  QUALIFY delivery_id = max(delivery_id) OVER (PARTITION BY replace(split_part(file_path, '/', -1), '.json', ''))),
spells AS (SELECT match_id, player_id, unnest(positions) AS spell FROM listed),
covered AS (
  SELECT DISTINCT s.match_id, s.player_id, m.minute
  FROM spells s JOIN lasts l ON l.match_id = s.match_id
  JOIN (SELECT unnest(range(0, 1000)) AS minute) m ON m.minute <= l.last AND m.minute >= s.spell.from_minute
   AND (s.spell.to_minute IS NULL OR s.spell.to_minute > m.minute)),
minutes AS (SELECT match_id, player_id, count(*) AS minutes FROM covered GROUP BY ALL),
passes AS (
  SELECT match_id, player.id AS passer, pass.recipient.id AS recipient FROM copies
  WHERE type.name = 'Pass' AND pass.outcome IS NULL),
made AS (SELECT match_id, passer AS player_id, count(*) AS n FROM passes GROUP BY ALL),
received AS (SELECT match_id, recipient AS player_id, count(*) AS n FROM passes GROUP BY ALL),
total AS (
  SELECT p.player_id, c.competition, c.season, count(*) AS matches, sum(p.minutes) AS minutes,
         coalesce(sum(m.n), 0) AS made, coalesce(sum(r.n), 0) AS received
  FROM minutes p LEFT JOIN made m USING (match_id, player_id) LEFT JOIN received r USING (match_id, player_id)
  LEFT JOIN match_catalogue_upsert c ON CAST(c.match_id AS VARCHAR) = p.match_id
  GROUP BY ALL)
SELECT *, 90.0 * made / minutes AS made_per_90, 90.0 * received / minutes AS received_per_90 FROM total
