SELECT e.id, list_sort(list(DISTINCT e.team)) AS teams, count(DISTINCT e.match_id) AS matches,
       any_value(v.team) AS team_kept
FROM pass_endpoints e JOIN player_vertices v ON e.id = v.id
WHERE e.team IS NOT NULL
GROUP BY e.id HAVING count(DISTINCT e.team) > 1
