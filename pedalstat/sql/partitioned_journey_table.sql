-- The current record of each rental over the lines of listed files, with the day on which it starts.
SELECT CAST(start_ts AS DATE) AS day, rental_id, line_id, received_at, duration, bike_id, end_ts, end_station_id,
       end_station_name, start_ts, start_station_id, start_station_name
FROM valid
WHERE file_name IN (SELECT file_name FROM extract_files)
QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY received_at DESC NULLS LAST, line_id DESC) = 1
