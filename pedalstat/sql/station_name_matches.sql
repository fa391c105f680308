-- Each conflicting name compared with the names of all stations.
, conflicts AS (
    SELECT DISTINCT station_id, journey_name
    FROM (SELECT start_station_id AS station_id, start_station_name AS journey_name FROM valid
          UNION ALL SELECT end_station_id, end_station_name FROM valid) AS mentions
    JOIN lookup USING (station_id)
    WHERE journey_name <> '' AND journey_name <> station_name
),
plain AS (
    SELECT name, trim(regexp_replace(lower(name), '[^\p{L}\p{Nd}]+', ' ', 'g')) AS plain
    FROM (SELECT journey_name AS name FROM conflicts UNION SELECT station_name FROM lookup) AS names
),
grouped AS (
    SELECT name, list_distinct(list_transform(range(1, length(plain) - 1), lambda i: substring(plain, i, 3))) AS groups
    FROM plain
),
scored AS (
    SELECT c.station_id, c.journey_name, l.station_id AS likely_station_id, l.station_name AS likely_name,
           len(list_intersect(a.groups, b.groups)) / least(len(a.groups), len(b.groups)) AS score
    FROM conflicts AS c JOIN grouped AS a ON a.name = c.journey_name
    CROSS JOIN lookup AS l JOIN grouped AS b ON b.name = l.station_name
    WHERE len(a.groups) > 0 AND len(b.groups) > 0
),
best AS (
    SELECT * FROM scored WHERE score >= 0.7
    QUALIFY row_number() OVER (PARTITION BY station_id, journey_name
        ORDER BY score DESC, likely_station_id = station_id DESC, likely_station_id) = 1
)
SELECT station_id, journey_name, likely_station_id, likely_name, score
FROM conflicts LEFT JOIN best USING (station_id, journey_name)
