-- Match ids that are missing, zero, or listed in records that differ.
SELECT match_id, count(*) AS records, count(DISTINCT m) AS versions
FROM raw_matches m
GROUP BY match_id
HAVING match_id IS NULL OR match_id = 0 OR count(DISTINCT m) > 1
