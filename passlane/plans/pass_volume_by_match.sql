SELECT match_id, sum(pass_count) AS passes, count(*) AS pairs FROM gold_fact_upsert GROUP BY match_id
