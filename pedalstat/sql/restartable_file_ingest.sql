-- Typed valid journeys of the lines of manifest files.
SELECT line_id, file_name, rental_id, duration, bike_id, end_ts, end_station_id, end_station_name,
       start_ts, start_station_id, start_station_name
FROM valid WHERE file_name IN (SELECT file_name FROM extract_files)
