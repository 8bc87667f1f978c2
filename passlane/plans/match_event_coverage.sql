-- Landing coverage of every listed match's events file.
WITH ids AS (SELECT DISTINCT match_id FROM raw_matches WHERE match_id IS NOT NULL AND match_id <> 0),
ev AS (SELECT replace(list_extract(string_split(file_path, '/'), -1), '.json', '') AS mid, delivery_id,
              type.name AS t, pass.outcome AS o FROM raw_events),
per AS (SELECT mid, count(DISTINCT delivery_id) AS deliveries, max(delivery_id) AS newest FROM ev GROUP BY mid),
cur AS (SELECT ev.mid, count(*) AS events, count(*) FILTER (WHERE t = 'Pass' AND o IS NULL) AS passes
        FROM ev JOIN per ON ev.mid = per.mid AND ev.delivery_id = per.newest GROUP BY ev.mid)
SELECT ids.match_id, per.mid IS NOT NULL AS has_events, coalesce(per.deliveries, 0) AS deliveries,
       coalesce(cur.events, 0) AS events, coalesce(cur.passes, 0) AS completed_passes
FROM ids LEFT JOIN per ON CAST(ids.match_id AS VARCHAR) = per.mid
LEFT JOIN cur ON CAST(ids.match_id AS VARCHAR) = cur.mid
