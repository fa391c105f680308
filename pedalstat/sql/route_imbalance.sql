-- Journeys each way between two different stations, and the difference.
SELECT least(start_station_id, end_station_id) AS station_a,
       greatest(start_station_id, end_station_id) AS station_b,
       count(*) FILTER (WHERE start_station_id < end_station_id) AS a_to_b,
       count(*) FILTER (WHERE start_station_id > end_station_id) AS b_to_a,
       count(*) FILTER (WHERE start_station_id < end_station_id) - count(*) FILTER (WHERE start_station_id > end_station_id) AS imbalance
FROM valid
WHERE start_station_id <> end_station_id
GROUP BY 1, 2
