SELECT passer AS id, team, 'passer' AS role, match_id FROM silver_pass_counts
WHERE passer IS NOT NULL AND recipient IS NOT NULL
UNION ALL
SELECT recipient, team, 'recipient', match_id FROM silver_pass_counts
WHERE passer IS NOT NULL AND recipient IS NOT NULL
