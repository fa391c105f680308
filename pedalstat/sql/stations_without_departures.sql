-- Stations from which no valid journey starts.
SELECT station_id, station_name, lat, lon FROM lookup
WHERE station_id NOT IN (SELECT start_station_id FROM valid)
