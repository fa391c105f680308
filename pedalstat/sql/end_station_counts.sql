-- Valid journeys per end station, with 'station_id,count' lines.
SELECT end_station_id AS station_id, count(*) AS journeys,
       end_station_id::VARCHAR || ',' || count(*)::VARCHAR AS line
FROM valid GROUP BY end_station_id
