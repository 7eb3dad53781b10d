"""What the layer queries return, in DuckDB SQL over the input tables. Tests compare the two."""

# Common table expressions, shared with the other areas.

CLEAN_RULE = """
    cancelled = 0 AND diverted = 0
    AND NOT isnan(dep_delay) AND NOT isnan(arr_delay) AND NOT isnan(distance)
"""

DERIVED_COLUMNS = """
    (arr_delay > 15)::INT AS is_delayed,
    TRY_CAST(trunc(crs_dep_time / 100) AS INT) AS dep_hour,
    CASE WHEN crs_dep_time < 600 THEN 'night' WHEN crs_dep_time < 1200 THEN 'morning'
         WHEN crs_dep_time < 1800 THEN 'afternoon' ELSE 'evening' END AS time_of_day,
    CASE WHEN day_of_week IN (6, 7) THEN 1 ELSE 0 END AS is_weekend,
    trunc((crs_arr_time::DOUBLE - crs_dep_time) % 2400)::INT AS sched_duration
"""

GOLD_RULE = """
    month IS NOT NULL AND day_of_week IS NOT NULL AND dep_hour IS NOT NULL
    AND sched_duration IS NOT NULL AND airline || origin || dest IS NOT NULL
"""

GOLD_FROM_CLEAN = f"""
gold AS (
    SELECT *, avg(is_delayed) OVER (PARTITION BY origin, dest) AS route_delay_rate,
           avg(is_delayed) OVER (PARTITION BY airline) AS airline_delay_rate
    FROM clean
    QUALIFY {GOLD_RULE}
)
"""

FLIGHTS = f"""
clean AS (SELECT *, {DERIVED_COLUMNS} FROM raw_flights WHERE {CLEAN_RULE}),
{GOLD_FROM_CLEAN}
"""

RELEASES = r"""
split_lines AS (
    SELECT *, line_no = min(line_no) OVER (PARTITION BY file_id) AS is_header,
           [CASE WHEN raw LIKE '"%' THEN regexp_replace(raw[2:], '"("?)', '\1', 'g') ELSE raw END
            FOR raw IN regexp_extract_all(',' || line_text, ',((?:"[^"]*"?)*[^,]*)', 1)] AS fields
    FROM landing_lines
    WHERE trim(line_text, ' ') <> ''
),
headers AS (
    SELECT file_id, fields AS spelled,
           [replace(lower(regexp_replace(name, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')), ' ', '_')
            FOR name IN fields] AS names
    FROM split_lines
    WHERE is_header
),
data_lines AS (SELECT * FROM split_lines JOIN headers USING (file_id) WHERE NOT is_header)
"""

DECIMAL_PATTERN = r"' *[+-]?[0-9]+(\.[0-9]+)? *'"


def _text_expr(name: str) -> str:
    return f"nullif(fields[list_position(names, '{name}')], '')"


def _number_expr(name: str) -> str:
    text = _text_expr(name)
    number = f"TRY_CAST(trim({text}) AS DOUBLE)"
    return f"if(regexp_full_match({text}, {DECIMAL_PATTERN}) AND isfinite({number}), {number}, NULL)"


def _number_exprs(*names: str) -> str:
    return ", ".join(f"{_number_expr(name)} AS {name}" for name in names)


def _flag_expr(name: str) -> str:
    word = f"lower(trim({_text_expr(name)}, ' '))"
    return f"CASE {word} WHEN 'true' THEN 1 WHEN 'false' THEN 0 ELSE {_number_expr(name)} END AS {name}"


LANDED_FLIGHTS = f"""
{RELEASES},
landed AS (
    SELECT file_id,
           {_number_exprs("month", "day_of_week", "dep_time", "arr_time")},
           {_number_exprs("crs_dep_time", "crs_arr_time")},
           {_text_expr("airline")} AS airline, {_text_expr("origin")} AS origin, {_text_expr("dest")} AS dest,
           {_number_exprs("distance", "dep_delay", "arr_delay")},
           {_flag_expr("cancelled")}, {_flag_expr("diverted")},
           {_number_exprs("carrier_delay", "weather_delay", "nas_delay")},
           {_number_exprs("security_delay", "late_aircraft_delay")}
    FROM data_lines
)
"""

LATEST_CORRECTIONS = """
standing AS (
    SELECT * REPLACE (withdrawn IS TRUE AS withdrawn)
    FROM flight_corrections
    QUALIFY row_number() OVER (
        PARTITION BY record_id ORDER BY issued_at DESC, correction_id DESC) = 1
)
"""

GOLD_COLUMNS = """
    month::DOUBLE AS month, day_of_week::DOUBLE AS day_of_week, dep_hour, is_weekend, distance,
    sched_duration, route_delay_rate, airline_delay_rate, is_delayed, airline, origin, dest,
    time_of_day
"""

DELAY_COUNTS = "count(*) AS flights, sum(is_delayed)::BIGINT AS delayed"

# The queries.

BRONZE_INGEST = f"WITH {LANDED_FLIGHTS} SELECT * FROM landed"

SILVER_CLEAN = f"""
SELECT record_id, month::DOUBLE AS month, day_of_week::DOUBLE AS day_of_week,
       dep_time::DOUBLE AS dep_time, arr_time::DOUBLE AS arr_time,
       crs_dep_time::DOUBLE AS crs_dep_time, crs_arr_time::DOUBLE AS crs_arr_time,
       airline, origin, dest, distance, dep_delay, arr_delay, cancelled, diverted,
       carrier_delay, weather_delay, nas_delay, security_delay, late_aircraft_delay
FROM raw_flights
WHERE {CLEAN_RULE}
"""

GOLD_FEATURES = f"WITH {FLIGHTS} SELECT record_id, {GOLD_COLUMNS} FROM gold"

ROUTE_DELAY_RATES = f"""
WITH {FLIGHTS}
SELECT origin, dest, {DELAY_COUNTS}, avg(is_delayed) AS route_delay_rate
FROM clean
WHERE origin || dest IS NOT NULL
GROUP BY origin, dest
"""

AIRLINE_DELAY_RATES = f"""
WITH {FLIGHTS}
SELECT airline, {DELAY_COUNTS}, avg(is_delayed) AS airline_delay_rate
FROM clean
WHERE airline IS NOT NULL
GROUP BY airline
"""

MONTHLY_SILVER_LOAD = f"""
WITH {FLIGHTS},
dated AS (
    SELECT *, date_trunc('month', fl_date)::DATE AS flight_month,
           date_trunc('month', reported_at)::DATE AS delivery
    FROM clean
)
SELECT flight_month, {DELAY_COUNTS}, count(DISTINCT delivery) AS deliveries,
       count(*) FILTER (delivery > flight_month) AS late_flights
FROM dated
GROUP BY flight_month
"""

CORRECTIONS_MERGE = f"""
WITH {LATEST_CORRECTIONS}
SELECT record_id, correction_id, * EXCLUDE (record_id, correction_id, issued_at, withdrawn)
FROM standing
WHERE NOT withdrawn
UNION ALL BY NAME
SELECT * EXCLUDE (reported_at) FROM raw_flights ANTI JOIN standing USING (record_id)
"""

CORRECTED_ROUTE_RATES = f"""
WITH both_sides AS (
    SELECT *, false AS merged FROM raw_flights
    UNION ALL BY NAME
    SELECT *, true AS merged FROM ({CORRECTIONS_MERGE})
)
SELECT origin, dest,
       count(*) FILTER (NOT merged) AS flights_before,
       count(*) FILTER (NOT merged AND arr_delay > 15) AS delayed_before,
       avg((arr_delay > 15)::INT) FILTER (NOT merged) AS rate_before,
       count(*) FILTER (merged) AS flights_after,
       count(*) FILTER (merged AND arr_delay > 15) AS delayed_after,
       avg((arr_delay > 15)::INT) FILTER (merged) AS rate_after
FROM both_sides
WHERE {CLEAN_RULE} AND origin || dest IS NOT NULL
GROUP BY origin, dest
"""

REPORT_HISTORY = """
WITH versions AS (
    SELECT *, reported_at AS stated_at FROM raw_flights
    UNION ALL BY NAME
    SELECT DISTINCT *, issued_at AS stated_at FROM flight_corrections
),
timed AS (
    SELECT *, row_number() OVER so_far::INT AS version_no, max(stated_at) OVER so_far AS valid_from
    FROM versions
    WINDOW so_far AS (PARTITION BY record_id ORDER BY issued_at NULLS FIRST, correction_id)
)
SELECT record_id, version_no, correction_id,
       CASE WHEN withdrawn THEN 'withdrawn' WHEN version_no = 1 THEN 'added'
            WHEN lag(withdrawn) OVER in_order THEN 'revived' ELSE 'replaced' END AS change,
       valid_from, lead(valid_from) OVER in_order AS valid_to,
       fl_date, airline, origin, dest, dep_delay, arr_delay, distance, cancelled, diverted
FROM timed
WINDOW in_order AS (PARTITION BY record_id ORDER BY version_no)
"""
