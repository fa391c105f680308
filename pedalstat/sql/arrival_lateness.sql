-- Whole days from journey end to line arrival, as a cumulative distribution.
SELECT lateness_days, journeys,
       sum(journeys) OVER (ORDER BY lateness_days) / sum(journeys) OVER () AS cumulative_share
FROM (SELECT CAST(floor(datediff('microsecond', end_ts, received_at) / 86400000000.0) AS INTEGER) AS lateness_days,
             count(*) AS journeys
      FROM valid GROUP BY 1)
