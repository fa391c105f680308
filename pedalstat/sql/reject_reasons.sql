-- Rejected lines per first broken rule, with their share.
SELECT reject_reason AS reason, count(*) AS lines,
       count(*) / sum(count(*)) OVER () AS share
FROM typed WHERE NOT dropped AND NOT is_valid
GROUP BY reject_reason
