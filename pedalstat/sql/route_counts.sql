-- Valid journeys per ordered station pair.
SELECT start_station_id, end_station_id, count(*) AS journeys
FROM valid GROUP BY start_station_id, end_station_id
