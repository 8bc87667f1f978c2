-- Pass-count groups that differ between each file's two newest copies.
WITH copies AS (
  SELECT file_path, delivery_id, dense_rank() OVER (PARTITION BY file_path ORDER BY delivery_id DESC) AS r
  FROM (SELECT DISTINCT file_path, delivery_id FROM raw_events)),
pairs AS (
  SELECT n.file_path, o.delivery_id AS old_delivery_id, n.delivery_id AS new_delivery_id
  FROM copies n JOIN copies o ON n.file_path = o.file_path AND n.r = 1 AND o.r = 2),
counts AS (
  SELECT file_path, delivery_id, player.name AS passer, pass.recipient.name AS recipient,
         team.name AS team, count(*) AS n
  FROM raw_events WHERE type.name = 'Pass' AND pass.outcome IS NULL GROUP BY ALL),
new AS (SELECT c.* FROM counts c JOIN pairs p ON c.file_path = p.file_path AND c.delivery_id = p.new_delivery_id),
old AS (SELECT c.* FROM counts c JOIN pairs p ON c.file_path = p.file_path AND c.delivery_id = p.old_delivery_id),
both_sides AS (
  SELECT coalesce(new.file_path, old.file_path) AS file_path,
         coalesce(new.passer, old.passer) AS passer,
         coalesce(new.recipient, old.recipient) AS recipient,
         coalesce(new.team, old.team) AS team,
         old.n AS old_count, new.n AS new_count
  FROM new FULL OUTER JOIN old
    ON new.file_path = old.file_path AND new.passer IS NOT DISTINCT FROM old.passer
   AND new.recipient IS NOT DISTINCT FROM old.recipient AND new.team IS NOT DISTINCT FROM old.team)
SELECT replace(list_extract(string_split(b.file_path, '/'), -1), '.json', '') AS match_id,
       b.passer, b.recipient, b.team, b.old_count, b.new_count, p.old_delivery_id, p.new_delivery_id
FROM both_sides b JOIN pairs p ON b.file_path = p.file_path
WHERE b.old_count IS DISTINCT FROM b.new_count
