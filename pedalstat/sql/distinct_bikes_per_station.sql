-- Distinct bikes per start station.
SELECT start_station_id AS station_id, count(DISTINCT bike_id) AS bikes
FROM valid GROUP BY start_station_id
