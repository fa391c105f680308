-- The 10 known stations with the most valid departures.
SELECT CAST(row_number() OVER (ORDER BY c.journeys DESC, c.station_id) AS INTEGER) AS rank,
       c.station_id, l.station_name, c.journeys
FROM (SELECT start_station_id AS station_id, count(*) AS journeys FROM valid GROUP BY 1) c
JOIN lookup l USING (station_id)
QUALIFY rank <= 10
