-- Silver as it reads back from its CSV export.
SELECT match_id, passer, recipient, team, CAST(pass_count AS INTEGER) AS pass_count
FROM silver_pass_counts
