-- Journeys per station and day whose bike was last left at another station.
SELECT start_station_id AS station_id, CAST(start_ts AS DATE) AS day, count(*) AS relocations
FROM (
    SELECT start_station_id, start_ts,
           lag(end_station_id) OVER (PARTITION BY bike_id ORDER BY start_ts, end_ts, line_id) AS left_at
    FROM (
        SELECT rental_id, duration, bike_id, end_ts, end_station_id, end_station_name,
               start_ts, start_station_id, start_station_name, min(line_id) AS line_id
        FROM valid GROUP BY ALL
    )
)
WHERE start_station_id <> left_at
GROUP BY ALL
