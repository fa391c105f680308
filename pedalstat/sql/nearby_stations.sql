-- The five nearest other stations of each, from the distances of all pairs.
SELECT station_id, place, nearby_id, nearby_name, metres
FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY station_id ORDER BY metres, nearby_id) AS INTEGER) AS place
    FROM (
        SELECT a.station_id, b.station_id AS nearby_id, b.station_name AS nearby_name,
            CAST(round(2 * 6371000 * asin(least(1, sqrt(
                pow(sin(radians(b.lat - a.lat) / 2), 2)
                + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2))))) AS BIGINT) AS metres
        FROM lookup a JOIN lookup b ON a.station_id <> b.station_id
        WHERE abs(a.lat) <= 90 AND abs(a.lon) <= 180 AND abs(b.lat) <= 90 AND abs(b.lon) <= 180
    )
)
WHERE place <= 5
