-- Matches of the newest catalogue match's competition.
WITH newest AS (SELECT competition FROM match_catalogue_upsert
                ORDER BY match_date DESC NULLS LAST, match_id LIMIT 1)
SELECT c.* FROM match_catalogue_upsert c, newest n WHERE c.competition = n.competition
