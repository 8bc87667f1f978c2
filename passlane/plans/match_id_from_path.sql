-- The text match id of every landed events file.
SELECT file_path, replace(list_extract(string_split(file_path, '/'), -1), '.json', '') AS match_id
FROM (SELECT DISTINCT file_path FROM raw_events)
