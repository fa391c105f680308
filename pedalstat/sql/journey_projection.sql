-- The seven output columns and rendered line of each valid journey.
SELECT rental_id, bike_id, start_station_id, start_ts, end_ts, end_station_id, duration,
       concat_ws(',', rental_id, bike_id::VARCHAR, start_station_id::VARCHAR,
                 printf('%02d/%02d/%04d %02d:%02d', day(start_ts), month(start_ts), year(start_ts), hour(start_ts), minute(start_ts)),
                 printf('%02d/%02d/%04d %02d:%02d', day(end_ts), month(end_ts), year(end_ts), hour(end_ts), minute(end_ts)),
                 end_station_id::VARCHAR, duration::VARCHAR) AS line
FROM valid
