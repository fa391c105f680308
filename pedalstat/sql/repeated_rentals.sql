-- Rental ids held by two or more valid journeys.
SELECT rental_id, count(*) AS occurrences, count(DISTINCT value) AS distinct_lines, min(line_id) AS first_line_id
FROM valid GROUP BY rental_id HAVING count(*) >= 2
