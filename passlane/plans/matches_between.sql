-- Fixtures with the newest catalogue match's home and away teams.
WITH newest AS (SELECT home_team, away_team FROM match_catalogue_upsert
                ORDER BY match_date DESC NULLS LAST, match_id LIMIT 1)
SELECT c.* FROM match_catalogue_upsert c, newest n
WHERE c.home_team = n.home_team AND c.away_team = n.away_team
