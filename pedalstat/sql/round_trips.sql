-- Valid journeys that end at their start station, per station.
SELECT start_station_id AS station_id, count(*) AS journeys
FROM valid WHERE start_station_id = end_station_id GROUP BY start_station_id
