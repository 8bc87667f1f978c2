-- Silver key groups with a null part or several rows.
SELECT match_id, passer, recipient, count(*) AS rows,
       CASE WHEN match_id IS NULL OR passer IS NULL OR recipient IS NULL THEN 'null_key'
            ELSE 'duplicate_key' END AS reason
FROM silver_pass_counts
GROUP BY match_id, passer, recipient
HAVING match_id IS NULL OR passer IS NULL OR recipient IS NULL OR count(*) > 1
