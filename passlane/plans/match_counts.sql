SELECT competition_id, season_id, count(*) AS matches FROM raw_matches
WHERE match_id IS NOT NULL GROUP BY competition_id, season_id
UNION ALL
SELECT NULL, NULL, count(*) FROM raw_matches WHERE match_id IS NOT NULL
