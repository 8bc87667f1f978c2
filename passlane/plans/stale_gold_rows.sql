-- Gold rows no silver row supports.
SELECT g.*, CASE WHEN EXISTS (SELECT 1 FROM silver_pass_counts s WHERE s.match_id = g.match_id)
                 THEN 'pair_gone' ELSE 'match_gone' END AS reason
FROM gold_fact_upsert g
WHERE NOT EXISTS (SELECT 1 FROM silver_pass_counts s WHERE s.match_id = g.match_id
                  AND s.passer = g.passer AND s.recipient = g.recipient)
