SELECT passer, recipient, sum(pass_count) AS passes, count(*) AS matches
FROM gold_fact_upsert GROUP BY passer, recipient
