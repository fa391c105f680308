-- Files and valid journeys per depot and day, over all days that any file covers.
SELECT depot, day,
       (SELECT count(*) FROM extract_files f WHERE f.depot = d.depot AND d.day BETWEEN f.period_start AND f.period_end) AS files,
       (SELECT count(*) FROM valid v WHERE CAST(v.start_ts AS DATE) = d.day
          AND v.file_name IN (SELECT file_name FROM extract_files f WHERE f.depot = d.depot)) AS journeys
FROM (
    SELECT depot, CAST(day AS DATE) AS day
    FROM (SELECT DISTINCT depot FROM extract_files),
         (SELECT unnest(generate_series(min(period_start), max(period_end), INTERVAL 1 DAY)) AS day FROM extract_files)
) d
