-- Pass attempts and completions under pressure and without, per passer and team.
SELECT e.player.name AS passer, e.team.name AS team,
       count(*) FILTER (WHERE coalesce(e.under_pressure, false)) AS pressed_attempted,
       count(*) FILTER (WHERE coalesce(e.under_pressure, false) AND e.pass.outcome IS NULL) AS pressed_completed,
       count(*) FILTER (WHERE NOT coalesce(e.under_pressure, false)) AS free_attempted,
       count(*) FILTER (WHERE NOT coalesce(e.under_pressure, false) AND e.pass.outcome IS NULL) AS free_completed
FROM raw_events e
JOIN (SELECT file_path, max(delivery_id) AS delivery_id FROM raw_events GROUP BY file_path) c
  ON e.file_path = c.file_path AND e.delivery_id = c.delivery_id
WHERE e.type.name = 'Pass'
GROUP BY ALL
