"""Reference DuckDB SQL over the input tables, used by tests to verify the quality queries."""

from latewing.layers.sql import FLIGHTS, DECIMAL_PATTERN, RELEASES
from latewing.schema import CODE_COLUMNS, CORE_COLUMNS

LANDING_HEADER_CHECK = f"""
WITH {RELEASES}
SELECT file_id, names AS column_names,
       [name FOR name IN ['month', 'day_of_week', 'crs_dep_time', 'crs_arr_time', 'airline',
                          'origin', 'dest', 'distance', 'dep_delay', 'arr_delay', 'cancelled',
                          'diverted']
        IF NOT list_contains(names, name)] AS missing_required,
       [name FOR name IN ['dep_time', 'arr_time', 'carrier_delay', 'weather_delay', 'nas_delay',
                          'security_delay', 'late_aircraft_delay']
        IF NOT list_contains(names, name)] AS missing_optional,
       len(missing_required) = 0 AS usable,
       (SELECT count(*) FROM data_lines WHERE data_lines.file_id = headers.file_id) AS data_lines
FROM headers
"""

LANDING_COLUMN_TYPES = rf"""
WITH {RELEASES},
columns AS (
    SELECT file_id, generate_subscripts(spelled, 1)::INT AS column_no,
           unnest(spelled) AS column_name
    FROM headers
),
cells AS (
    SELECT columns.*, nullif(fields[column_no], '') AS cell
    FROM columns LEFT JOIN data_lines USING (file_id)
)
SELECT file_id, column_no, column_name,
       CASE WHEN bool_and(regexp_full_match(cell, '[+-]?[0-9]+')) THEN 'integer'
            WHEN bool_and(regexp_full_match(cell, '[+-]?[0-9]+(\.[0-9]+)?')) THEN 'double'
            WHEN bool_and(lower(cell) IN ('true', 'false')) THEN 'boolean'
            WHEN bool_and(regexp_full_match(cell, '\d\d\d\d-\d\d-\d\d')
                          AND TRY_CAST(cell AS DATE) IS NOT NULL) FILTER (cell IS NOT NULL)
                 THEN 'date'
            ELSE 'string' END AS column_type,
       count(cell) AS filled
FROM cells
GROUP BY file_id, column_no, column_name
"""

LANDING_QUARANTINE = f"""
WITH {RELEASES},
judged AS (
    SELECT *,
           [names[place] FOR place IN range(1, len(names) + 1)
            IF names[place] IN ('month', 'day_of_week', 'dep_time', 'arr_time', 'crs_dep_time',
                                'crs_arr_time', 'distance', 'dep_delay', 'arr_delay')
               AND fields[place] <> ''
               AND NOT regexp_full_match(fields[place], {DECIMAL_PATTERN})][1] AS first_bad,
           CASE WHEN len(regexp_replace(line_text, '[^"]', '', 'g')) % 2 = 1 THEN 'open_quote'
                WHEN len(fields) < len(names) THEN 'too_few_fields'
                WHEN len(fields) > len(names) THEN 'too_many_fields'
                WHEN first_bad IS NOT NULL THEN 'bad_number' END AS reason
    FROM data_lines
)
SELECT file_id, line_no, reason, if(reason = 'bad_number', first_bad, NULL) AS bad_column, line_text
FROM judged
WHERE reason IS NOT NULL
"""

LAYER_ROW_COUNTS = f"""
WITH {FLIGHTS},
sizes AS (
    SELECT (SELECT count(*) FROM raw_flights) AS bronze_rows,
           (SELECT count(*) FROM raw_flights WHERE cancelled = 0 AND diverted = 0) AS completed,
           (SELECT count(*) FROM clean) AS silver_rows,
           count(*) AS gold_rows, avg(is_delayed) AS overall_delay_rate
    FROM gold
)
SELECT bronze_rows, bronze_rows - completed AS not_completed,
       completed - silver_rows AS missing_measures, silver_rows,
       silver_rows - gold_rows AS missing_features, gold_rows,
       gold_rows * 4 // 5 AS train_rows, (gold_rows + 4) // 5 AS test_rows, overall_delay_rate
FROM sizes
"""

DROPPED_FLIGHT_AUDIT = f"""
WITH {FLIGHTS}
SELECT record_id, fl_date, airline,
       if(record_id IN (SELECT record_id FROM clean), 'gold', 'silver') AS layer,
       CASE WHEN cancelled <> 0 THEN 'cancelled' WHEN diverted <> 0 THEN 'diverted'
            WHEN cancelled + diverted IS NULL THEN 'unknown_flag'
            WHEN record_id IN (SELECT record_id FROM clean) THEN 'missing_feature'
            ELSE 'missing_measure' END AS reason,
       concat_ws(',',
           if(isnan(dep_delay) IS NOT FALSE, 'dep_delay', NULL),
           if(isnan(arr_delay) IS NOT FALSE, 'arr_delay', NULL),
           if(isnan(distance) IS NOT FALSE, 'distance', NULL),
           if(month IS NULL, 'month', NULL), if(day_of_week IS NULL, 'day_of_week', NULL),
           if(crs_dep_time IS NULL, 'crs_dep_time', NULL),
           if(crs_arr_time IS NULL, 'crs_arr_time', NULL),
           if(airline IS NULL, 'airline', NULL), if(origin IS NULL, 'origin', NULL),
           if(dest IS NULL, 'dest', NULL)) AS missing_columns
FROM raw_flights ANTI JOIN gold USING (record_id)
"""


def _column_profile_sql(name: str) -> str:
    numeric_expr = "NULL::DOUBLE" if name in CODE_COLUMNS else f"{name}::DOUBLE"
    return f"""
    SELECT '{name}' AS column_name, count(*) - count({name}) AS null_count,
           count(*) FILTER (isnan({numeric_expr})) AS nan_count,
           count({name}) FILTER (isnan({numeric_expr}) IS NOT TRUE) AS value_count,
           count(DISTINCT {name}) FILTER (isnan({numeric_expr}) IS NOT TRUE) AS distinct_count,
           min({numeric_expr}) FILTER (NOT isnan({numeric_expr})) AS min_value,
           max({numeric_expr}) FILTER (NOT isnan({numeric_expr})) AS max_value
    FROM raw_flights
    """


RAW_COLUMN_PROFILE = "UNION ALL".join(map(_column_profile_sql, CORE_COLUMNS))

REPEATED_FLIGHT_REPORTS = """
SELECT fl_date, airline, flight_number, origin, count(*) AS reports,
       first(record_id ORDER BY reported_at, record_id) AS first_record_id,
       last(record_id ORDER BY reported_at, record_id) AS last_record_id,
       last(if(isnan(arr_delay), NULL, arr_delay) ORDER BY reported_at, record_id)
           AS last_arr_delay,
       (bool_or(arr_delay > 15 AND NOT isnan(arr_delay)) AND bool_or(arr_delay <= 15)) IS TRUE
           AS label_conflict
FROM raw_flights
WHERE fl_date IS NOT NULL AND flight_number IS NOT NULL AND airline || origin IS NOT NULL
GROUP BY fl_date, airline, flight_number, origin
HAVING count(*) > 1
"""

SCHED_DURATION_AUDIT = f"""
WITH {FLIGHTS},
timed AS (
    SELECT *, crs_arr_time::BIGINT - 40 * trunc(crs_arr_time / 100)::BIGINT
              - crs_dep_time + 40 * dep_hour::BIGINT AS elapsed,
           ((elapsed % 1440 + 1440) % 1440)::INT AS minutes
    FROM gold
)
SELECT origin, dest, count(*) AS flights,
       count(*) FILTER (crs_arr_time < crs_dep_time) AS overnight,
       count(*) FILTER (sched_duration <> minutes) AS mismatched,
       avg(sched_duration) AS mean_stored, avg(minutes) AS mean_minutes,
       list(minutes ORDER BY minutes)[(count(*) + 1) // 2] AS median_minutes
FROM timed
GROUP BY origin, dest
"""

IMPLAUSIBLE_FLIGHT_AUDIT = f"""
WITH {FLIGHTS}
SELECT record_id, fl_date, airline, origin, dest,
       concat_ws(',',
           if(month NOT BETWEEN 1 AND 12, 'month_range', NULL),
           if(day_of_week NOT BETWEEN 1 AND 7, 'weekday_range', NULL),
           if(month <> month(fl_date) OR day_of_week <> isodow(fl_date), 'date_mismatch', NULL),
           if(list_bool_or([clock < 0 OR clock > 2400 OR clock % 100 > 59
                            FOR clock IN [crs_dep_time, crs_arr_time]]), 'clock_time', NULL),
           if(distance <= 0, 'distance', NULL),
           if(origin = dest, 'same_airport', NULL),
           if(list_bool_and([regexp_full_match(code, '[A-Z0-9]+')
                             FOR code IN [airline, origin, dest]]), NULL, 'code_spelling')
       ) AS problems
FROM gold
WHERE problems <> ''
"""

AIRLINE_REPORTING_LAG = """
WITH lags AS (
    SELECT airline, count(*) AS reports, list_sort(list((reported_at::DATE - fl_date)::INT)) AS days
    FROM raw_flights
    WHERE fl_date IS NOT NULL
    GROUP BY airline
)
SELECT airline, reports, days[(reports + 1) // 2] AS median_days,
       days[(reports * 99 + 99) // 100] AS p99_days, days[reports] AS max_days
FROM lags
"""
