-- Known stations with their valid departures and 'id,name,lat,lon,count' lines.
-- Doubles are written as Java prints them: shortest digits, plain between
-- 0.001 and 1e7, otherwise d.dddE<exp>; the count is written as a double.
SELECT station_id, station_name, lat, lon, journeys,
       concat_ws(',', station_id::VARCHAR, station_name, texts[1], texts[2], texts[3]) AS line
FROM (
    SELECT r.*,
        list_transform([r.lat, r.lon, CAST(r.journeys AS DOUBLE)], lambda v: CASE
            WHEN v = 0 THEN '0.0'
            WHEN abs(v) >= 0.001 AND abs(v) < 10000000 THEN CAST(v AS VARCHAR)
            WHEN contains(CAST(abs(v) AS VARCHAR), 'e') THEN
                CASE WHEN v < 0 THEN '-' ELSE '' END
                || CASE WHEN contains(split_part(CAST(abs(v) AS VARCHAR), 'e', 1), '.')
                        THEN split_part(CAST(abs(v) AS VARCHAR), 'e', 1)
                        ELSE split_part(CAST(abs(v) AS VARCHAR), 'e', 1) || '.0' END
                || 'E' || CAST(CAST(split_part(CAST(abs(v) AS VARCHAR), 'e', 2) AS INTEGER) AS VARCHAR)
            WHEN abs(v) >= 10000000 THEN
                CASE WHEN v < 0 THEN '-' ELSE '' END
                || substr(rtrim(replace(CAST(abs(v) AS VARCHAR), '.', ''), '0'), 1, 1) || '.'
                || coalesce(nullif(substr(rtrim(replace(CAST(abs(v) AS VARCHAR), '.', ''), '0'), 2), ''), '0')
                || 'E' || CAST(length(split_part(CAST(abs(v) AS VARCHAR), '.', 1)) - 1 AS VARCHAR)
            ELSE
                CASE WHEN v < 0 THEN '-' ELSE '' END
                || substr(rtrim(ltrim(split_part(CAST(abs(v) AS VARCHAR), '.', 2), '0'), '0'), 1, 1) || '.'
                || coalesce(nullif(substr(rtrim(ltrim(split_part(CAST(abs(v) AS VARCHAR), '.', 2), '0'), '0'), 2), ''), '0')
                || 'E-' || CAST(length(split_part(CAST(abs(v) AS VARCHAR), '.', 2))
                                - length(ltrim(split_part(CAST(abs(v) AS VARCHAR), '.', 2), '0')) + 1 AS VARCHAR)
        END) AS texts
    FROM (
        SELECT l.station_id, l.station_name, l.lat, l.lon, c.journeys
        FROM (SELECT start_station_id AS station_id, count(*) AS journeys FROM valid GROUP BY 1) c
        JOIN lookup l USING (station_id)
    ) r
)
