-- Every journey line as dropped, rejected, reported or unmatched.
SELECT count(*) AS input_lines,
       count(*) FILTER (WHERE status = 'dropped') AS dropped_lines,
       count(*) FILTER (WHERE status = 'rejected') AS rejected_lines,
       count(*) FILTER (WHERE status = 'valid') AS valid_journeys,
       count(*) FILTER (WHERE status = 'valid' AND start_station_id IN (SELECT station_id FROM lookup)) AS reported_journeys,
       count(*) FILTER (WHERE status = 'valid' AND start_station_id NOT IN (SELECT station_id FROM lookup)) AS unmatched_journeys
FROM typed
