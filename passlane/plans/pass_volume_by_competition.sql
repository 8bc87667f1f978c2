-- Gold facts per competition and season, linked through the text form of the match id.
SELECT c.competition, c.season, sum(g.pass_count) AS passes, count(DISTINCT g.match_id) AS matches
FROM gold_fact_upsert g LEFT JOIN match_catalogue_upsert c ON g.match_id = CAST(c.match_id AS VARCHAR)
GROUP BY c.competition, c.season
