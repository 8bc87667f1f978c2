-- Stored edges (one per gold fact) upserted with the incoming edges.
WITH incoming AS (
  SELECT passer AS src, recipient AS dst, match_id, max(pass_count) AS weight
  FROM silver_pass_counts WHERE passer IS NOT NULL AND recipient IS NOT NULL
  GROUP BY match_id, passer, recipient HAVING count(*) = 1)
SELECT * FROM incoming
UNION ALL
SELECT passer, recipient, match_id, CAST(pass_count AS BIGINT) FROM stored_pass_facts f
WHERE NOT EXISTS (SELECT 1 FROM incoming i WHERE i.src = f.passer AND i.dst = f.recipient
                  AND i.match_id = f.match_id)
