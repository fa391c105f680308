-- Valid journeys per start station and start day.
SELECT start_station_id AS station_id, CAST(start_ts AS DATE) AS start_day, count(*) AS journeys
FROM valid GROUP BY 1, 2
