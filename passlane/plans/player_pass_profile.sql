-- Passes made and received and distinct partners each way, per player.
WITH named AS (SELECT * FROM silver_pass_counts WHERE passer IS NOT NULL AND recipient IS NOT NULL),
ids AS (SELECT passer AS id FROM named UNION SELECT recipient FROM named)
SELECT ids.id,
       coalesce((SELECT sum(pass_count) FROM named WHERE passer = ids.id), 0) AS made,
       coalesce((SELECT sum(pass_count) FROM named WHERE recipient = ids.id), 0) AS received,
       (SELECT count(DISTINCT recipient) FROM named WHERE passer = ids.id) AS targets,
       (SELECT count(DISTINCT passer) FROM named WHERE recipient = ids.id) AS sources
FROM ids
