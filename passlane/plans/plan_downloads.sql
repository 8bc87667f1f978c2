SELECT 'competitions' AS kind, CAST(NULL AS BIGINT) AS match_id,
       'https://feed.example/data/competitions.json' AS url, 'bronze/competitions.json' AS object_path
UNION ALL
SELECT 'matches', NULL, format('https://feed.example/data/matches/{}/{}.json', competition_id, season_id),
       format('bronze/matches/competition_id={}/season_id={}/matches.json', competition_id, season_id)
FROM competitions
UNION ALL
SELECT k.kind, m.match_id, format('https://feed.example/data/{}/{}.json', k.kind, m.match_id),
       format('bronze/{}/{}.json', k.kind, m.match_id)
FROM raw_matches m, (VALUES ('events'), ('lineups')) k(kind)
WHERE m.match_id IS NOT NULL
