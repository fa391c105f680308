-- A spell begins where a bike's journey starts an hour or more after the latest end before it.
SELECT bike_id, min(start_ts) AS spell_start, max(end_ts) AS spell_end, count(*) AS journeys
FROM (
    SELECT *, sum(CASE WHEN latest IS NULL OR start_ts >= latest + INTERVAL 60 MINUTE THEN 1 ELSE 0 END)
        OVER (PARTITION BY bike_id ORDER BY start_ts, end_ts, line_id ROWS UNBOUNDED PRECEDING) AS spell
    FROM (
        SELECT *, max(end_ts) OVER (PARTITION BY bike_id ORDER BY start_ts, end_ts, line_id
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest
        FROM (SELECT DISTINCT ON (rental_id, duration, bike_id, end_ts, end_station_id, end_station_name, start_ts,
                                  start_station_id, start_station_name) * FROM valid)
        WHERE end_ts >= start_ts
    )
)
GROUP BY bike_id, spell
