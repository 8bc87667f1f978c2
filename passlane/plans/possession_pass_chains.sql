-- Completed-pass chains within possessions, per match and team, over each file's newest copy.
WITH chains AS (
  SELECT replace(list_extract(string_split(e.file_path, '/'), -1), '.json', '') AS match_id,
         e.team.name AS team, e.possession, count(*) AS n
  FROM raw_events e
  JOIN (SELECT file_path, max(delivery_id) AS delivery_id FROM raw_events GROUP BY file_path) c
    ON e.file_path = c.file_path AND e.delivery_id = c.delivery_id
  WHERE e.type.name = 'Pass' AND e.pass.outcome IS NULL
  GROUP BY ALL)
SELECT match_id, team, count(*) AS possessions, sum(n) AS passes, max(n) AS longest_chain,
       avg(n) AS mean_chain
FROM chains GROUP BY match_id, team
