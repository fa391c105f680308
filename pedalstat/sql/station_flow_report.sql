-- Departures, arrivals and net flow per known station.
SELECT l.station_id, l.station_name, l.lat, l.lon,
       CAST(f.departures AS BIGINT) AS departures, CAST(f.arrivals AS BIGINT) AS arrivals,
       CAST(f.arrivals - f.departures AS BIGINT) AS net_flow
FROM (SELECT station_id, sum(departure) AS departures, sum(arrival) AS arrivals
      FROM (SELECT start_station_id AS station_id, 1 AS departure, 0 AS arrival FROM valid
            UNION ALL
            SELECT end_station_id, 0, 1 FROM valid)
      GROUP BY station_id) f
JOIN lookup l USING (station_id)
