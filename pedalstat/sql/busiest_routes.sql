-- The 20 busiest ordered station pairs.
SELECT CAST(row_number() OVER (ORDER BY journeys DESC, start_station_id, end_station_id) AS INTEGER) AS rank,
       start_station_id, end_station_id, journeys
FROM (SELECT start_station_id, end_station_id, count(*) AS journeys
      FROM valid GROUP BY start_station_id, end_station_id)
QUALIFY rank <= 20
