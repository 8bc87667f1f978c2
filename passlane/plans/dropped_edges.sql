SELECT s.*, CASE WHEN s.passer IS NULL OR s.recipient IS NULL THEN 'null_name' ELSE 'repeated_key' END AS reason
FROM silver_pass_counts s
WHERE s.passer IS NULL OR s.recipient IS NULL
   OR (SELECT count(*) FROM silver_pass_counts t WHERE t.match_id IS NOT DISTINCT FROM s.match_id
       AND t.passer = s.passer AND t.recipient = s.recipient) > 1
