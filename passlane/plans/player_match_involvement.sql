SELECT id, count(DISTINCT match_id) AS matches,
       count(DISTINCT match_id) FILTER (WHERE role = 'passer') AS as_passer,
       count(DISTINCT match_id) FILTER (WHERE role = 'recipient') AS as_recipient,
       min(match_id) AS first_match, max(match_id) AS last_match
FROM pass_endpoints GROUP BY id
