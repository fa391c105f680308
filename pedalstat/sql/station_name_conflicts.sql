-- Names that journeys give a known station but the station file doesn't.
SELECT station_id, journey_name, station_name, count(*) AS mentions, min(start_ts) AS first_start, max(start_ts) AS last_start
FROM (
    SELECT start_station_id AS station_id, start_station_name AS journey_name, start_ts FROM valid
    UNION ALL
    SELECT end_station_id, end_station_name, start_ts FROM valid
) JOIN lookup USING (station_id)
WHERE journey_name <> '' AND journey_name <> station_name
GROUP BY ALL
