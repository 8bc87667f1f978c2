-- Per match: passes, players, distinct links and teams.
SELECT s.match_id, sum(s.pass_count) AS passes,
       (SELECT count(DISTINCT name) FROM (
          SELECT passer AS name FROM silver_pass_counts t WHERE t.match_id = s.match_id
          UNION ALL SELECT recipient FROM silver_pass_counts t WHERE t.match_id = s.match_id)
        WHERE name IS NOT NULL) AS players,
       count(DISTINCT CASE WHEN s.passer IS NOT NULL AND s.recipient IS NOT NULL
                           THEN struct_pack(p := s.passer, r := s.recipient) END) AS links,
       count(DISTINCT s.team) AS teams
FROM silver_pass_counts s
WHERE s.match_id IS NOT NULL
GROUP BY s.match_id
