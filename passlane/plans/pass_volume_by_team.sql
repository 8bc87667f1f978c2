SELECT team, sum(pass_count) AS passes, count(DISTINCT match_id) AS matches FROM gold_fact_upsert GROUP BY team
