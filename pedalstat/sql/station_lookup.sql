-- The one-row-per-station lookup; fails on any bad or repeated station line.
SELECT station_id, station_name, lat, lon FROM lookup
