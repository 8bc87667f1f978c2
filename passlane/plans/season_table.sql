-- Season tables over the matches whose newest records agree on one whole result.
WITH newest AS (
  SELECT match_id, competition_id, season_id, home_team.home_team_id AS home_id, away_team.away_team_id AS away_id,
         home_score, away_score, home_team.home_team_name AS home, away_team.away_team_name AS away
  FROM raw_matches WHERE match_id <> 0 QUALIFY delivery_id = max(delivery_id) OVER (PARTITION BY match_id)),
results AS (
  SELECT match_id, any_value(competition_id) AS competition_id, any_value(season_id) AS season_id,
         any_value(home_id) AS home_id, any_value(away_id) AS away_id, any_value(home_score) AS home_score,
         any_value(away_score) AS away_score, min(home) AS home, min(away) AS away
  FROM newest GROUP BY match_id
  HAVING count(DISTINCT (competition_id, season_id, home_id, away_id, home_score, away_score)) = 1
     AND bool_and(competition_id IS NOT NULL AND season_id IS NOT NULL AND home_id IS NOT NULL AND away_id IS NOT NULL
                  AND home_score IS NOT NULL AND away_score IS NOT NULL AND home_id <> away_id)),
sides AS (
  SELECT match_id, competition_id, season_id, home_id AS team_id, home AS team, home_score AS scored, away_id AS other_id,
         away_score AS conceded FROM results
  UNION ALL SELECT match_id, competition_id, season_id, away_id, away, away_score, home_id, home_score FROM results),
copies AS (SELECT * FROM raw_events QUALIFY delivery_id = max(delivery_id) OVER (PARTITION BY file_path)),
passes AS (
  SELECT replace(split_part(file_path, '/', -1), '.json', '') AS id, team.id AS team_id, count(*) AS n
  FROM copies WHERE type.name = 'Pass' AND pass.outcome IS NULL GROUP BY ALL),
teams AS (
  SELECT s.competition_id, s.season_id, s.team_id, min(s.team) AS team, count(*) AS played,
         count(*) FILTER (scored > conceded) AS won, count(*) FILTER (scored = conceded) AS drawn,
         count(*) FILTER (scored < conceded) AS lost, sum(scored) AS goals_for, sum(conceded) AS goals_against,
         coalesce(sum(p.n), 0) AS passes, coalesce(sum(q.n), 0) AS passes_against
  FROM sides s LEFT JOIN passes p ON p.id = CAST(s.match_id AS VARCHAR) AND p.team_id = s.team_id
  LEFT JOIN passes q ON q.id = CAST(s.match_id AS VARCHAR) AND q.team_id = s.other_id
  GROUP BY ALL)
SELECT competition_id, season_id,
       row_number() OVER (PARTITION BY competition_id, season_id ORDER BY 3 * won + drawn DESC,
                          goals_for - goals_against DESC, goals_for DESC, team_id) AS position,
       team_id, team, played, won, drawn, lost, goals_for, goals_against, 3 * won + drawn AS points, passes, passes_against
FROM teams
