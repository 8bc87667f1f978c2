-- The gold table a full refresh publishes: the gold upsert over all landed events.
WITH valid AS (
  SELECT s.* FROM silver_pass_counts s
  WHERE s.match_id IS NOT NULL AND s.passer IS NOT NULL AND s.recipient IS NOT NULL
    AND (SELECT count(*) FROM silver_pass_counts t
         WHERE t.match_id = s.match_id AND t.passer = s.passer AND t.recipient = s.recipient) = 1)
SELECT match_id, passer, recipient, team, CAST(pass_count AS INTEGER) AS pass_count FROM valid
UNION ALL
SELECT f.match_id, f.passer, f.recipient, f.team, f.pass_count FROM stored_pass_facts f
WHERE NOT EXISTS (SELECT 1 FROM valid v WHERE v.match_id = f.match_id AND v.passer = f.passer
                  AND v.recipient = f.recipient)
