SELECT CAST(row_number() OVER (ORDER BY pagerank_score DESC, id) AS INTEGER) AS rank,
       id AS player, team, round_even(pagerank_score, 3) AS score
FROM player_centrality_scores WHERE pagerank_score IS NOT NULL
ORDER BY pagerank_score DESC, id LIMIT 5
