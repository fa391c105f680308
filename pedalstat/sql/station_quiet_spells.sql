-- Spells of seven days or more in which a station that was in use saw no bike.
SELECT station_id, first_day, last_day, CAST(last_day - first_day + 1 AS INTEGER) AS days, is_open
FROM (
    SELECT station_id, day + 1 AS first_day, next IS NULL AS is_open,
           coalesce(next - 1, (SELECT max(period_end) FROM extract_files)) AS last_day
    FROM (
        SELECT station_id, day, lead(day) OVER (PARTITION BY station_id ORDER BY day) AS next
        FROM (
            SELECT start_station_id AS station_id, CAST(start_ts AS DATE) AS day FROM valid
            UNION
            SELECT end_station_id, CAST(end_ts AS DATE) FROM valid
        )
    )
)
WHERE last_day - first_day + 1 >= 7
