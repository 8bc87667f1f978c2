SELECT v.id, v.team, p.pagerank_score, b.betweenness_score
FROM player_vertices v JOIN pagerank_scores p USING (id) JOIN betweenness_scores b USING (id)
