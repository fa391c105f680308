-- Valid journeys per start station, with 'station_id,count' lines.
SELECT start_station_id AS station_id, count(*) AS journeys,
       start_station_id::VARCHAR || ',' || count(*)::VARCHAR AS line
FROM valid GROUP BY start_station_id
