-- Valid journeys per start station and hour of day.
SELECT start_station_id AS station_id, CAST(hour(start_ts) AS INTEGER) AS hour, count(*) AS journeys
FROM valid GROUP BY 1, 2
