-- Every journey line verbatim.
SELECT value AS line FROM journey_lines
