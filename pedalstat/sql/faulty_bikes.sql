-- Bikes that were brought straight back to the station they were taken from.
, once AS (
    SELECT bike_id, start_ts, end_ts, min(line_id) AS line_id, start_station_id,
           start_station_id = end_station_id AND end_ts BETWEEN start_ts AND start_ts + INTERVAL 5 MINUTES AS is_false
    FROM valid
    GROUP BY rental_id, duration, bike_id, end_ts, end_station_id, end_station_name, start_ts, start_station_id, start_station_name
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY bike_id ORDER BY start_ts, end_ts, line_id) AS place,
           count(*) OVER (PARTITION BY bike_id) AS journeys
    FROM once
),
runs AS (
    SELECT *, place - row_number() OVER (PARTITION BY bike_id ORDER BY place) AS run FROM numbered WHERE is_false
),
lengths AS (
    SELECT bike_id, run, count(*) AS length FROM runs GROUP BY bike_id, run
)
SELECT bike_id, any_value(journeys) AS journeys, count(*) AS false_starts,
       (SELECT max(length) FROM lengths WHERE lengths.bike_id = runs.bike_id) AS longest_run,
       arg_max(start_ts, place) AS last_at, arg_max(start_station_id, place) AS last_station_id,
       any_value(journeys) - max(place) AS rides_since
FROM runs
GROUP BY bike_id
