SELECT CAST(row_number() OVER (ORDER BY betweenness_score DESC, id) AS INTEGER) AS rank,
       id AS player, team, round_even(betweenness_score, 3) AS score
FROM player_centrality_scores WHERE betweenness_score IS NOT NULL
ORDER BY betweenness_score DESC, id LIMIT 5
