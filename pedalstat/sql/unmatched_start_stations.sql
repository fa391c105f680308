-- Start station ids missing from the station file, with journeys and names.
SELECT start_station_id AS station_id, count(*) AS journeys, list_sort(list(DISTINCT start_station_name)) AS start_names
FROM valid
WHERE start_station_id NOT IN (SELECT station_id FROM lookup)
GROUP BY start_station_id
