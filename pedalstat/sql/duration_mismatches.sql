-- Valid journeys whose duration is a minute or more off their start and end times.
SELECT line_id, rental_id, start_ts, end_ts, duration, minutes, gap_seconds
FROM (SELECT line_id, rental_id, start_ts, end_ts, duration,
             datediff('minute', start_ts, end_ts) AS minutes,
             CAST(duration AS BIGINT) - datediff('minute', start_ts, end_ts) * 60 AS gap_seconds
      FROM valid)
WHERE abs(gap_seconds) >= 60
