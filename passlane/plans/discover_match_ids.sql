SELECT match_id FROM raw_matches WHERE match_id IS NOT NULL
