-- One vertex per name; team of the least (role, match_id, team nulls last) endpoint.
SELECT id, (array_agg(team ORDER BY role, match_id, team NULLS LAST))[1] AS team
FROM pass_endpoints GROUP BY id
