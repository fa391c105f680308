-- The valid journey received last of each rental id; ties go to the largest line id.
SELECT rental_id, line_id, received_at, duration, bike_id, end_ts, end_station_id, end_station_name,
       start_ts, start_station_id, start_station_name
FROM valid
QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY received_at DESC NULLS LAST, line_id DESC) = 1
