-- Valid journeys per bike.
SELECT bike_id, count(*) AS journeys FROM valid GROUP BY bike_id
