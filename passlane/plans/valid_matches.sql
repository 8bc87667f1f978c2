SELECT match_id, delivery_id, competition_id, season_id, match_date
FROM raw_matches WHERE match_id IS NOT NULL AND match_id <> 0
