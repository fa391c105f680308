-- Invalid kept lines, verbatim.
SELECT line_id, value AS line FROM typed WHERE NOT dropped AND NOT is_valid
