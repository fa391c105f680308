-- Station lines the lookup cannot accept, with their first problem.
SELECT line_id, value AS line, problem FROM station_checked WHERE problem IS NOT NULL
