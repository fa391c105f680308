-- Shared steps of the reference statements (DuckDB): every journey line typed
-- and classified, and every station line typed and checked. RE2 patterns; the
-- possessive quantifiers of the Spark patterns are plain greedy ones here.
lines AS (
    SELECT line_id, file_name, value, received_at,
           coalesce(value = '' OR starts_with(value, 'Rental'), true) AS dropped
    FROM journey_lines
),
split AS (
    SELECT *,
        list_transform(
            regexp_extract_all(',' || value, ',((?:[^",]+|"(?:[^"\\]+|\\["\\]?|"")*"?)*)', 1),
            lambda f: CASE
                WHEN NOT contains(f, '"') AND NOT contains(f, '\') THEN f
                WHEN regexp_full_match(f, '"(?:[^"\\]|\\["\\]?|"")*"?')
                    THEN regexp_replace(regexp_extract(f, '^"((?:[^"\\]|\\["\\]?|"")*)"?$', 1), '\\(["\\]?)|"(")', '\1\2', 'g')
                ELSE replace(f, '\', '')
            END) AS fields
    FROM lines
),
parsed AS (
    SELECT *,
        coalesce(len(fields), 0) AS n,
        CASE WHEN regexp_full_match(fields[2], '[+-]?[0-9]+') THEN TRY_CAST(fields[2] AS INTEGER) END AS p_duration,
        CASE WHEN regexp_full_match(fields[3], '[+-]?[0-9]+') THEN TRY_CAST(fields[3] AS INTEGER) END AS p_bike_id,
        CASE WHEN regexp_full_match(fields[5], '[+-]?[0-9]+') THEN TRY_CAST(fields[5] AS INTEGER) END AS p_end_station_id,
        CASE WHEN regexp_full_match(fields[8], '[+-]?[0-9]+') THEN TRY_CAST(fields[8] AS INTEGER) END AS p_start_station_id,
        regexp_extract(fields[4], '^[ \t]*(-?[0-9]+)/[ \t]*(-?[0-9]+)/[ \t]*(-?[0-9]+) [ \t]*(-?[0-9]+):[ \t]*(-?[0-9]+)',
                       ['d', 'm', 'y', 'h', 'mi']) AS end_parts,
        regexp_extract(fields[7], '^[ \t]*(-?[0-9]+)/[ \t]*(-?[0-9]+)/[ \t]*(-?[0-9]+) [ \t]*(-?[0-9]+):[ \t]*(-?[0-9]+)',
                       ['d', 'm', 'y', 'h', 'mi']) AS start_parts
    FROM split
),
dated AS (
    SELECT *,
        TRY(make_timestamp(TRY_CAST(end_parts.y AS INTEGER), 1, 1, 0, 0, 0)
            + to_months(TRY_CAST(end_parts.m AS INTEGER) - 1) + to_days(TRY_CAST(end_parts.d AS INTEGER) - 1)
            + to_hours(TRY_CAST(end_parts.h AS INTEGER)) + to_minutes(TRY_CAST(end_parts.mi AS INTEGER))) AS p_end_ts,
        TRY(make_timestamp(TRY_CAST(start_parts.y AS INTEGER), 1, 1, 0, 0, 0)
            + to_months(TRY_CAST(start_parts.m AS INTEGER) - 1) + to_days(TRY_CAST(start_parts.d AS INTEGER) - 1)
            + to_hours(TRY_CAST(start_parts.h AS INTEGER)) + to_minutes(TRY_CAST(start_parts.mi AS INTEGER))) AS p_start_ts
    FROM parsed
),
judged AS (
    SELECT *,
        NOT dropped AND n >= 9 AND p_duration IS NOT NULL AND p_bike_id IS NOT NULL AND p_end_ts IS NOT NULL
            AND p_end_station_id IS NOT NULL AND p_start_ts IS NOT NULL AND p_start_station_id IS NOT NULL AS is_valid,
        CASE WHEN dropped THEN NULL
             WHEN n < 9 THEN 'too_few_fields'
             WHEN p_duration IS NULL THEN 'bad_duration'
             WHEN p_bike_id IS NULL THEN 'bad_bike_id'
             WHEN p_end_ts IS NULL THEN 'bad_end_date'
             WHEN p_end_station_id IS NULL THEN 'bad_end_station_id'
             WHEN p_start_ts IS NULL THEN 'bad_start_date'
             WHEN p_start_station_id IS NULL THEN 'bad_start_station_id'
        END AS reject_reason
    FROM dated
),
typed AS (
    SELECT line_id, file_name, value, received_at, dropped, is_valid, reject_reason,
        CASE WHEN dropped THEN 'dropped' WHEN is_valid THEN 'valid' ELSE 'rejected' END AS status,
        CASE WHEN is_valid THEN fields[1] END AS rental_id,
        CASE WHEN is_valid THEN p_duration END AS duration,
        CASE WHEN is_valid THEN p_bike_id END AS bike_id,
        CASE WHEN is_valid THEN p_end_ts END AS end_ts,
        CASE WHEN is_valid THEN p_end_station_id END AS end_station_id,
        CASE WHEN is_valid THEN fields[6] END AS end_station_name,
        CASE WHEN is_valid THEN p_start_ts END AS start_ts,
        CASE WHEN is_valid THEN p_start_station_id END AS start_station_id,
        CASE WHEN is_valid THEN fields[9] END AS start_station_name
    FROM judged
),
valid AS (
    SELECT * FROM typed WHERE is_valid
),
station_split AS (
    SELECT line_id, value,
        list_transform(
            regexp_extract_all(',' || value, ',((?:[^",]+|"(?:[^"\\]+|\\["\\]?|"")*"?)*)', 1),
            lambda f: CASE
                WHEN NOT contains(f, '"') AND NOT contains(f, '\') THEN f
                WHEN regexp_full_match(f, '"(?:[^"\\]|\\["\\]?|"")*"?')
                    THEN regexp_replace(regexp_extract(f, '^"((?:[^"\\]|\\["\\]?|"")*)"?$', 1), '\\(["\\]?)|"(")', '\1\2', 'g')
                ELSE replace(f, '\', '')
            END) AS fields
    FROM station_lines
),
station_typed AS (
    SELECT line_id, value, coalesce(len(fields), 0) AS n,
        CASE WHEN regexp_full_match(str_split(fields[1], '_')[2], '[+-]?[0-9]+')
             THEN TRY_CAST(str_split(fields[1], '_')[2] AS INTEGER) END AS station_id,
        fields[2] AS station_name,
        CASE WHEN regexp_full_match(fields[3], '[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?')
             THEN TRY_CAST(fields[3] AS DOUBLE) END AS lat,
        CASE WHEN regexp_full_match(fields[4], '[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?')
             THEN TRY_CAST(fields[4] AS DOUBLE) END AS lon
    FROM station_split
),
station_own_problem AS (
    SELECT *,
        CASE WHEN n < 4 THEN 'too_few_fields'
             WHEN station_id IS NULL THEN 'bad_id'
             WHEN lat IS NULL OR lon IS NULL THEN 'bad_coordinate'
        END AS own_problem
    FROM station_typed
),
station_checked AS (
    SELECT *,
        coalesce(own_problem,
                 CASE WHEN count(*) FILTER (WHERE own_problem IS NULL) OVER (PARTITION BY station_id) > 1
                      THEN 'repeated_id' END) AS problem
    FROM station_own_problem
),
lookup AS (
    SELECT station_id, station_name, lat, lon
    FROM station_checked
    WHERE CASE WHEN (SELECT count(*) FROM station_checked WHERE problem IS NOT NULL) > 0
               THEN error('the station file has bad or repeated lines') ELSE true END
)
