SELECT l.delivery_id, count(*) AS objects,
       (SELECT count(DISTINCT file_path) FROM raw_events e WHERE e.delivery_id = l.delivery_id) AS event_files,
       (SELECT count(*) FROM raw_events e WHERE e.delivery_id = l.delivery_id) AS event_rows,
       min(requested_at) AS first_requested_at
FROM delivery_log l GROUP BY l.delivery_id
HAVING count(*) FILTER (WHERE kind = 'marker') = 0
