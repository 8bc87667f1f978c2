-- Stored catalogue with the newest record of every usable landed match id upserted.
WITH batch AS (
  SELECT match_id,
         arg_max(struct_pack(
           match_date := match_date,
           competition := competition.competition_name,
           season := season.season_name,
           home_team := home_team.home_team_name,
           away_team := away_team.away_team_name,
           home_team_managers := coalesce(home_team.managers, []),
           away_team_managers := coalesce(away_team.managers, [])), delivery_id) AS v
  FROM raw_matches WHERE match_id IS NOT NULL AND match_id <> 0 GROUP BY match_id)
SELECT match_id, v.match_date, v.competition, v.season, v.home_team, v.away_team,
       v.home_team_managers, v.away_team_managers
FROM batch
UNION ALL
SELECT * FROM stored_match_docs d WHERE d.match_id NOT IN (SELECT match_id FROM batch)
