-- Per passer: shots set up by their pass, and shots whose second-last pass was theirs.
WITH moves AS (
  SELECT DISTINCT ON (e.file_path, e.event_id) e.file_path, e.event_id, e.index, e.possession, e.team.id AS team_id,
         e.player.name AS passer, e.type.name = 'Shot' AS shot
  FROM raw_events e
  JOIN (SELECT file_path, max(delivery_id) AS delivery_id FROM raw_events GROUP BY file_path) c
    ON e.file_path = c.file_path AND e.delivery_id = c.delivery_id
  WHERE e.type.name = 'Shot' OR (e.type.name = 'Pass' AND e.pass.outcome IS NULL)
), numbered AS (
  SELECT *, count(*) FILTER (WHERE NOT shot) OVER (
    PARTITION BY file_path, possession, team_id ORDER BY index NULLS FIRST, event_id NULLS FIRST
    ROWS UNBOUNDED PRECEDING) AS n
  FROM moves
)
SELECT p.passer, count(*) FILTER (WHERE p.n = s.n) AS setup_passes, count(*) FILTER (WHERE p.n = s.n - 1) AS second_passes
FROM numbered s JOIN numbered p
  ON s.shot AND NOT p.shot AND p.file_path = s.file_path AND p.possession = s.possession AND p.team_id = s.team_id
  AND p.n IN (s.n, s.n - 1)
GROUP BY p.passer
