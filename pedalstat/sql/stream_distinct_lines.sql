-- Each valid line text once, with the origin of its first line.
SELECT min(line_id) AS line_id, arg_min(file_name, line_id) AS file_name, arg_min(received_at, line_id) AS received_at, value
FROM valid
GROUP BY value
