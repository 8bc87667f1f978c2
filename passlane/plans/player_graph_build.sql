SELECT passer AS src, recipient AS dst, match_id, max(pass_count) AS weight
FROM silver_pass_counts WHERE passer IS NOT NULL AND recipient IS NOT NULL
GROUP BY match_id, passer, recipient HAVING count(*) = 1
