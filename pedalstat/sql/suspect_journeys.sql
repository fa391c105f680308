-- Valid journeys with a negative duration or an end before the start.
SELECT line_id, rental_id, start_ts, end_ts, duration, datediff('minute', start_ts, end_ts) AS minutes
FROM valid WHERE duration < 0 OR end_ts < start_ts
