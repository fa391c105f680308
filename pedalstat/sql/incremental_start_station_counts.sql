-- Start-station counts over the lines of manifest files, with the last file holding each station.
SELECT v.start_station_id AS station_id, count(*) AS journeys,
       max({'delivered_at': m.delivered_at, 'file_name': m.file_name}).file_name AS last_file
FROM valid v JOIN extract_files m USING (file_name)
GROUP BY v.start_station_id
