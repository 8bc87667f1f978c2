SELECT team, rank, player, score FROM (
  SELECT team, CAST(row_number() OVER (PARTITION BY team ORDER BY pagerank_score DESC, id) AS INTEGER) AS rank,
         id AS player, round_even(pagerank_score, 3) AS score
  FROM player_centrality_scores WHERE team IS NOT NULL AND pagerank_score IS NOT NULL)
WHERE rank <= 3
