-- Usable matches of the competition season listing the most of them, in id order.
WITH usable AS (SELECT * FROM raw_matches WHERE match_id IS NOT NULL AND match_id <> 0),
busiest AS (SELECT competition_id, season_id FROM usable GROUP BY ALL
            ORDER BY count(DISTINCT match_id) DESC, competition_id, season_id LIMIT 1)
SELECT CAST(row_number() OVER (ORDER BY match_id) AS INTEGER) AS position, match_id
FROM (SELECT DISTINCT u.match_id FROM usable u JOIN busiest b
      ON u.competition_id = b.competition_id AND u.season_id = b.season_id)
