-- Inserted, modified and unchanged entries of the catalogue upsert.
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
  FROM raw_matches WHERE match_id IS NOT NULL AND match_id <> 0 GROUP BY match_id),
stored AS (
  SELECT match_id, struct_pack(match_date := match_date, competition := competition, season := season,
         home_team := home_team, away_team := away_team, home_team_managers := home_team_managers,
         away_team_managers := away_team_managers) AS v
  FROM stored_match_docs)
SELECT count(*) FILTER (WHERE s.match_id IS NULL) AS inserted,
       count(*) FILTER (WHERE s.match_id IS NOT NULL AND b.v IS DISTINCT FROM s.v) AS modified,
       count(*) FILTER (WHERE s.match_id IS NOT NULL AND b.v IS NOT DISTINCT FROM s.v) AS unchanged
FROM batch b LEFT JOIN stored s ON b.match_id = s.match_id
