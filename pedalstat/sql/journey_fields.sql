-- The fields of every line the header filter keeps.
SELECT line_id, fields FROM split WHERE NOT dropped
