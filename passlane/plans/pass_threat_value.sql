-- Threat of completed passes: ten rounds of value iteration over the 96 zones.
WITH RECURSIVE copies AS (
  SELECT DISTINCT ON (file_path, event_id) * FROM (
    SELECT * FROM raw_events QUALIFY delivery_id = max(delivery_id) OVER (PARTITION BY file_path))
  WHERE type.name IN ('Pass', 'Shot')),
located AS (
  SELECT player.name AS passer, type.name = 'Shot' AS shot, pass.outcome IS NULL AS done,
         CAST(floor(least(greatest(location[1], 0), 119) / 10) * 8 + floor(least(greatest(location[2], 0), 79) / 10) AS INT)
           AS a,
         CAST(floor(least(greatest(pass.end_location[1], 0), 119) / 10) * 8
              + floor(least(greatest(pass.end_location[2], 0), 79) / 10) AS INT) AS b
  FROM copies WHERE isfinite(location[1]) AND isfinite(location[2])
   AND (type.name = 'Shot' OR isfinite(pass.end_location[1]) AND isfinite(pass.end_location[2]))),
zones AS (SELECT a, count(*) AS n, count(*) FILTER (shot) AS shots FROM located GROUP BY a),
moves AS (SELECT a, b, count(*) AS n FROM located WHERE NOT shot AND done GROUP BY a, b),
chance AS (
  SELECT 0 AS k, [0.0::DOUBLE for x in range(96)] AS v
  UNION ALL
  SELECT k + 1, (SELECT list(coalesce((z.shots + coalesce((SELECT sum(m.n * c.v[m.b + 1]) FROM moves m WHERE m.a = g.i), 0))
                                      / z.n, 0) ORDER BY g.i)
                 FROM (SELECT unnest(range(96)) AS i) g LEFT JOIN zones z ON z.a = g.i)
  FROM chance c WHERE k < 10),
final AS (SELECT v FROM chance WHERE k = 10)
SELECT passer, count(*) AS passes, sum(greatest(v[b + 1] - v[a + 1], 0)) AS threat_gained,
       sum(greatest(v[a + 1] - v[b + 1], 0)) AS threat_lost
FROM located, final WHERE NOT shot AND done GROUP BY passer
