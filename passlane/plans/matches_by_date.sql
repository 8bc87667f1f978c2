SELECT CAST(row_number() OVER (ORDER BY match_date DESC NULLS LAST, match_id) AS INTEGER) AS position,
       match_id, match_date
FROM match_catalogue_upsert
