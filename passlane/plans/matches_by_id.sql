-- Catalogue entries for every usable match id of the landed match lists.
SELECT * FROM match_catalogue_upsert
WHERE match_id IN (SELECT match_id FROM raw_matches WHERE match_id IS NOT NULL AND match_id <> 0)
