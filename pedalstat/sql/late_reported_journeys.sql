-- Per manifest file: valid journeys, those starting before the file's period, and the earliest start day.
SELECT m.file_name, m.depot, m.period_start,
       count(v.line_id) AS valid_journeys,
       count(v.line_id) FILTER (WHERE CAST(v.start_ts AS DATE) < m.period_start) AS late_journeys,
       CASE WHEN count(v.line_id) > 0
            THEN count(v.line_id) FILTER (WHERE CAST(v.start_ts AS DATE) < m.period_start) / count(v.line_id) END AS late_share,
       min(CAST(v.start_ts AS DATE)) AS earliest_start_day
FROM extract_files m LEFT JOIN valid v USING (file_name)
GROUP BY m.file_name, m.depot, m.period_start
