-- Net flow per station and hour, with the running balance over each day.
SELECT station_id, day, hour, departures, arrivals, arrivals - departures AS net_flow,
       CAST(sum(arrivals - departures) OVER (PARTITION BY station_id, day ORDER BY hour
                                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running_balance
FROM (SELECT station_id, CAST(moment AS DATE) AS day, CAST(hour(moment) AS INTEGER) AS hour,
             CAST(sum(departure) AS BIGINT) AS departures, CAST(sum(arrival) AS BIGINT) AS arrivals
      FROM (SELECT start_station_id AS station_id, start_ts AS moment, 1 AS departure, 0 AS arrival FROM valid
            UNION ALL
            SELECT end_station_id, end_ts, 0, 1 FROM valid)
      GROUP BY 1, 2, 3)
