"""DuckDB reference SQL for the streaming queries' final results, over the full input tables."""

from latewing.layers.sql import FLIGHTS, LANDED_FLIGHTS, LATEST_CORRECTIONS
from latewing.serving.sql import MATCHES_CTE, REQUEST_VALIDATION

STREAM_LANDING_INGEST = f"""
WITH {LANDED_FLIGHTS}
SELECT file_id, count(*) AS bronze_rows, count(DISTINCT airline) AS airlines,
       count(DISTINCT (origin, dest)) FILTER (origin || dest IS NOT NULL) AS routes
FROM landed
GROUP BY file_id
"""

STREAM_SILVER_APPEND = f"""
WITH {FLIGHTS}
SELECT record_id, fl_date, airline, origin, dest, distance, dep_delay, arr_delay, is_delayed,
       dep_hour, time_of_day, is_weekend
FROM clean
"""

STREAM_ROUTE_RATES = f"""
WITH {FLIGHTS}
SELECT DISTINCT airline, origin, dest,
       count(*) OVER route AS route_flights, avg(is_delayed) OVER route AS route_delay_rate,
       count(*) OVER carrier AS airline_flights, avg(is_delayed) OVER carrier AS airline_delay_rate
FROM clean
WINDOW route AS (PARTITION BY origin, dest), carrier AS (PARTITION BY airline)
QUALIFY airline || origin || dest IS NOT NULL
"""

STREAM_DAILY_ORIGIN_DELAYS = f"""
WITH {FLIGHTS},
timed AS (SELECT *, reported_at >= fl_date + INTERVAL 72 HOUR AS late FROM clean)
SELECT origin, fl_date, count(*) FILTER (NOT late) AS flights,
       count(*) FILTER (NOT late AND is_delayed = 1) AS delayed,
       avg(is_delayed) FILTER (NOT late) AS delay_rate, count(*) FILTER (late) AS late_reports
FROM timed
WHERE origin IS NOT NULL AND fl_date IS NOT NULL
GROUP BY origin, fl_date
"""

STREAM_CORRECTIONS_UPSERT = f"""
WITH {LATEST_CORRECTIONS},
counts AS (
    SELECT record_id, count(DISTINCT correction_id) AS corrections
    FROM flight_corrections
    GROUP BY record_id
)
SELECT record_id, correction_id, corrections, withdrawn, fl_date, airline, origin, dest, dep_delay,
       arr_delay, distance, cancelled, diverted
FROM standing JOIN counts USING (record_id)
"""

STREAM_REPLY_MATCHING = f"""
WITH {MATCHES_CTE}
SELECT request_id, reply_id, http_status, wait_ms, reply_id IS NULL AS timed_out FROM matches
"""

RATES_AT_REQUEST = f"""
WITH {FLIGHTS},
asked AS (
    SELECT DISTINCT request_id, requested_at, airline, origin, dest
    FROM ({REQUEST_VALIDATION}) JOIN trip_requests USING (request_id)
    WHERE error IS NULL
),
known AS (
    SELECT request_id,
           if(clean.origin = asked.origin AND clean.dest = asked.dest, is_delayed, NULL)
               AS on_route,
           if(clean.airline = asked.airline, is_delayed, NULL) AS with_airline
    FROM asked LEFT JOIN clean ON reported_at <= requested_at
)
SELECT request_id,
       count(on_route) AS route_flights, coalesce(avg(on_route), 0.20) AS route_delay_rate,
       count(with_airline) AS airline_flights,
       coalesce(avg(with_airline), 0.18) AS airline_delay_rate
FROM known
GROUP BY request_id
"""
