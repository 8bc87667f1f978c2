-- Matches and passes per home/away pairing of the catalogue.
WITH per_match AS (
  SELECT c.match_id, c.home_team, c.away_team,
         coalesce((SELECT sum(g.pass_count) FROM gold_fact_upsert g
                   WHERE g.match_id = CAST(c.match_id AS VARCHAR)), 0) AS passes,
         coalesce((SELECT sum(g.pass_count) FROM gold_fact_upsert g
                   WHERE g.match_id = CAST(c.match_id AS VARCHAR) AND g.team = c.home_team), 0) AS home_passes
  FROM match_catalogue_upsert c
  WHERE c.home_team IS NOT NULL AND c.away_team IS NOT NULL)
SELECT home_team, away_team, count(*) AS matches, sum(passes) AS passes, sum(home_passes) AS home_passes
FROM per_match GROUP BY home_team, away_team
