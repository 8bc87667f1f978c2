-- Inserted, modified and unchanged keys of the gold upsert.
WITH valid AS (
  SELECT s.* FROM silver_pass_counts s
  WHERE s.match_id IS NOT NULL AND s.passer IS NOT NULL AND s.recipient IS NOT NULL
    AND (SELECT count(*) FROM silver_pass_counts t
         WHERE t.match_id = s.match_id AND t.passer = s.passer AND t.recipient = s.recipient) = 1)
SELECT count(*) FILTER (WHERE f.match_id IS NULL) AS inserted,
       count(*) FILTER (WHERE f.match_id IS NOT NULL AND (v.team IS DISTINCT FROM f.team
                        OR v.pass_count IS DISTINCT FROM f.pass_count)) AS modified,
       count(*) FILTER (WHERE f.match_id IS NOT NULL AND v.team IS NOT DISTINCT FROM f.team
                        AND v.pass_count IS NOT DISTINCT FROM f.pass_count) AS unchanged
FROM valid v LEFT JOIN stored_pass_facts f
  ON v.match_id = f.match_id AND v.passer = f.passer AND v.recipient = f.recipient
