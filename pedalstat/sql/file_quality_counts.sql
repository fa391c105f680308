-- Lines, dropped, rejected and valid per delivered extract file.
SELECT coalesce(m.file_name, c.file_name) AS file_name, m.depot,
       coalesce(c.lines, 0) AS lines, coalesce(c.dropped_lines, 0) AS dropped_lines,
       coalesce(c.rejected_lines, 0) AS rejected_lines, coalesce(c.valid_journeys, 0) AS valid_journeys,
       CASE WHEN coalesce(c.rejected_lines, 0) + coalesce(c.valid_journeys, 0) > 0
            THEN coalesce(c.rejected_lines, 0) / (coalesce(c.rejected_lines, 0) + coalesce(c.valid_journeys, 0)) END AS reject_share
FROM extract_files m
FULL OUTER JOIN (
    SELECT file_name, count(*) AS lines,
           count(*) FILTER (WHERE status = 'dropped') AS dropped_lines,
           count(*) FILTER (WHERE status = 'rejected') AS rejected_lines,
           count(*) FILTER (WHERE status = 'valid') AS valid_journeys
    FROM typed GROUP BY file_name) c
ON m.file_name = c.file_name
