-- Every kept line typed, with its validity.
SELECT line_id, rental_id, duration, bike_id, end_ts, end_station_id, end_station_name,
       start_ts, start_station_id, start_station_name, is_valid
FROM typed WHERE NOT dropped
