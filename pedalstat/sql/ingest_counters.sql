-- Lines kept, added, discarded and valid.
SELECT count(*) AS total_elements, count(*) AS elements_added,
       count(*) FILTER (WHERE NOT is_valid) AS elements_discarded,
       count(*) FILTER (WHERE is_valid) AS elements_valid
FROM typed WHERE NOT dropped
