-- Silver rows whose players are both vertices of the graph stored in the gold facts.
WITH stored AS (SELECT passer AS id FROM stored_pass_facts UNION SELECT recipient FROM stored_pass_facts)
SELECT * FROM silver_pass_counts
WHERE passer IN (SELECT id FROM stored) AND recipient IN (SELECT id FROM stored)
