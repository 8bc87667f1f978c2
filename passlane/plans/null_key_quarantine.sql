-- Silver rows a gold load cannot accept.
SELECT s.*, CASE WHEN s.match_id IS NULL OR s.passer IS NULL OR s.recipient IS NULL
                 THEN 'null_key' ELSE 'duplicate_key' END AS reason
FROM silver_pass_counts s
WHERE s.match_id IS NULL OR s.passer IS NULL OR s.recipient IS NULL
   OR (SELECT count(*) FROM silver_pass_counts t
       WHERE t.match_id = s.match_id AND t.passer = s.passer AND t.recipient = s.recipient) > 1
