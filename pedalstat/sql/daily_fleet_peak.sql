-- The most distinct bikes in use at any start or midnight of each day with a start.
SELECT CAST(moment AS DATE) AS day, bikes AS peak_bikes, moment AS peak_at
FROM (
    SELECT moment, count(DISTINCT bike_id) AS bikes
    FROM (
        SELECT start_ts AS moment FROM valid
        UNION
        SELECT date_trunc('day', start_ts) FROM valid
    ) LEFT JOIN valid ON start_ts <= moment AND end_ts > moment
    GROUP BY moment
)
QUALIFY row_number() OVER (PARTITION BY CAST(moment AS DATE) ORDER BY bikes DESC, moment) = 1
