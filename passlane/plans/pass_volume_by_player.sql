SELECT passer, sum(pass_count) AS passes, count(DISTINCT match_id) AS matches,
       count(DISTINCT recipient) AS partners
FROM gold_fact_upsert GROUP BY passer
