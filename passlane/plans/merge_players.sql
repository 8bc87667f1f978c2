-- Stored vertices (from the gold facts) plus unseen incoming players.
WITH ends AS (
  SELECT passer AS id, team, 'passer' AS role, match_id FROM stored_pass_facts
  UNION ALL SELECT recipient, team, 'recipient', match_id FROM stored_pass_facts),
stored AS (SELECT id, (array_agg(team ORDER BY role, match_id, team NULLS LAST))[1] AS team
           FROM ends GROUP BY id)
SELECT * FROM stored
UNION ALL
SELECT * FROM player_vertices WHERE id NOT IN (SELECT id FROM stored)
