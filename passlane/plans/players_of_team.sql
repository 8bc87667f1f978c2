-- Scored players of the team of the top PageRank player.
WITH top AS (SELECT team FROM player_centrality_scores WHERE team IS NOT NULL AND pagerank_score IS NOT NULL
             ORDER BY pagerank_score DESC, id LIMIT 1)
SELECT c.* FROM player_centrality_scores c, top WHERE c.team = top.team
