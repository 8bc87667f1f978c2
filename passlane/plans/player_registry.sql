-- One row per player id: most frequent composed name, spellings, sightings, namesakes.
WITH seen AS (
  SELECT player.id AS player_id, player.name AS spelling FROM raw_events
  UNION ALL SELECT pass.recipient.id, pass.recipient.name FROM raw_events
  UNION ALL SELECT player_id, player_name FROM raw_lineups),
named AS (
  SELECT player_id, spelling, trim(nfc_normalize(spelling), ' ') AS name FROM seen
  WHERE player_id IS NOT NULL AND spelling IS NOT NULL),
first AS (
  SELECT player_id, name FROM named GROUP BY player_id, name
  QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY count(*) DESC, name) = 1)
SELECT f.player_id, f.name, list_sort(list(DISTINCT n.spelling)) AS spellings, count(*) AS sightings,
       (SELECT count(*) - 1 FROM first o WHERE o.name = f.name) AS namesakes
FROM first f JOIN named n ON n.player_id = f.player_id
GROUP BY f.player_id, f.name
