-- Where each bike's last journey ended, among journeys that end before their line arrived.
SELECT bike_id, last.end_station_id AS station_id, last.end_ts AS since, station_name, lat, lon
FROM (
    SELECT bike_id, end_station_id, end_ts FROM valid
    WHERE end_ts <= received_at
    QUALIFY row_number() OVER (PARTITION BY bike_id ORDER BY end_ts DESC, start_ts DESC, line_id DESC) = 1
) AS last LEFT JOIN lookup ON lookup.station_id = last.end_station_id
