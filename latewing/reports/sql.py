"""Reference DuckDB SQL over the input tables, used by tests to verify the report queries."""

from latewing.layers.sql import DELAY_COUNTS, FLIGHTS

WORST_ROUTES = f"""
WITH {FLIGHTS}
SELECT row_number() OVER (ORDER BY avg(is_delayed) DESC, origin, dest)::INT AS delay_rank,
       origin, dest, {DELAY_COUNTS}, avg(is_delayed) AS route_delay_rate,
       avg(arr_delay) AS mean_arr_delay
FROM clean
WHERE origin || dest IS NOT NULL
GROUP BY origin, dest
HAVING count(*) >= 10
QUALIFY delay_rank <= 10
"""

DELAY_RATE_CUBE = f"""
WITH {FLIGHTS}
SELECT airline, month, time_of_day, is_weekend, {DELAY_COUNTS}, avg(is_delayed) AS delay_rate
FROM gold
GROUP BY CUBE (airline, month, time_of_day, is_weekend)
HAVING count(*) > 0
"""

DELAY_CAUSE_SHARES = f"""
WITH {FLIGHTS},
causes AS (
    SELECT airline, unnest(['carrier', 'weather', 'nas', 'security', 'late_aircraft']) AS cause,
           unnest([carrier_delay, weather_delay, nas_delay, security_delay, late_aircraft_delay])
               AS stated
    FROM clean
    WHERE is_delayed = 1 AND airline IS NOT NULL
),
totals AS (
    SELECT airline, cause, count(*) FILTER (stated > 0 AND NOT isnan(stated)) AS flights,
           sum(if(stated > 0 AND NOT isnan(stated), stated, 0)) AS minutes
    FROM causes
    GROUP BY airline, cause
)
SELECT *, minutes / nullif(sum(minutes) OVER (PARTITION BY airline), 0) AS share FROM totals
"""

CANCELLATION_RATES = """
WITH classed AS (
    SELECT airline, origin,
           CASE WHEN cancelled <> 0 THEN 'cancelled' WHEN diverted <> 0 THEN 'diverted'
                WHEN cancelled + diverted + arr_delay IS NULL OR isnan(arr_delay) THEN 'unknown'
                WHEN arr_delay > 15 THEN 'delayed' ELSE 'on_time' END AS outcome
    FROM raw_flights
)
SELECT airline, origin, count(*) AS flights,
       count(*) FILTER (outcome = 'cancelled') AS cancelled_flights,
       count(*) FILTER (outcome = 'diverted') AS diverted_flights,
       count(*) FILTER (outcome = 'unknown') AS unknown_flights,
       count(*) FILTER (outcome = 'delayed') AS delayed_flights,
       count(*) FILTER (outcome = 'on_time') AS on_time_flights,
       cancelled_flights / flights AS cancellation_rate,
       (cancelled_flights + diverted_flights + delayed_flights) / flights AS disruption_rate
FROM classed
GROUP BY airline, origin
"""

TRAVEL_TIP_EVIDENCE = f"""
WITH {FLIGHTS},
sides AS (
    SELECT origin, is_delayed, unnest(['early_morning', 'friday', 'peak_month']) AS tip,
           unnest([crs_dep_time < 900, CASE day_of_week WHEN 5 THEN true WHEN 4 THEN false END,
                   month IN (6, 7, 8, 12)]) AS applies
    FROM gold
)
SELECT origin, tip, count(*) FILTER (applies) AS tip_flights,
       count(*) FILTER (NOT applies) AS other_flights,
       avg(is_delayed) FILTER (applies) AS tip_rate,
       avg(is_delayed) FILTER (NOT applies) AS other_rate,
       if(tip = 'early_morning', tip_rate < other_rate, tip_rate > other_rate) AS holds
FROM sides
GROUP BY origin, tip
"""

BEST_ROUTE_CHOICES = f"""
WITH {FLIGHTS},
choices AS (
    SELECT origin, dest, airline, time_of_day, {DELAY_COUNTS},
           (delayed + 2) / (flights + 10) AS smoothed_rate
    FROM gold
    GROUP BY origin, dest, airline, time_of_day
)
SELECT origin, dest,
       row_number() OVER (PARTITION BY origin, dest
                          ORDER BY smoothed_rate, flights DESC, airline, time_of_day)::INT
           AS choice_rank,
       airline, time_of_day, flights, delayed, smoothed_rate
FROM choices
QUALIFY choice_rank <= 3
"""

TRAILING_ORIGIN_RATES = f"""
WITH {FLIGHTS},
days AS (SELECT origin, fl_date, {DELAY_COUNTS} FROM clean GROUP BY origin, fl_date)
SELECT today.origin, today.fl_date, today.flights, today.delayed,
       (sum(past.flights) FILTER (today.fl_date - past.fl_date < 7))::BIGINT AS flights_7d,
       (sum(past.delayed) FILTER (today.fl_date - past.fl_date < 7)) / flights_7d AS rate_7d,
       sum(past.flights)::BIGINT AS flights_30d, sum(past.delayed) / flights_30d AS rate_30d
FROM days AS today
JOIN days AS past ON past.origin = today.origin AND today.fl_date - past.fl_date BETWEEN 0 AND 29
GROUP BY today.origin, today.fl_date, today.flights, today.delayed
"""

KNOCK_ON_CHAINS = f"""
WITH {FLIGHTS},
legs AS (
    SELECT * FROM clean
    WHERE tail_number IS NOT NULL AND fl_date IS NOT NULL AND crs_dep_time IS NOT NULL
    QUALIFY record_id = max(record_id) OVER (PARTITION BY tail_number, fl_date, crs_dep_time)
),
linked AS (
    SELECT *, (is_delayed + lag(is_delayed) OVER day = 2 AND origin = lag(dest) OVER day
               AND late_aircraft_delay > 0 AND NOT isnan(late_aircraft_delay)) IS TRUE AS continues
    FROM legs
    WINDOW day AS (PARTITION BY tail_number, fl_date ORDER BY crs_dep_time)
),
rooted AS (
    SELECT *, max(crs_dep_time) FILTER (NOT continues)
              OVER (PARTITION BY tail_number, fl_date ORDER BY crs_dep_time) AS root_time
    FROM linked
)
SELECT first(record_id ORDER BY crs_dep_time) AS root_record_id, tail_number, fl_date,
       first(origin ORDER BY crs_dep_time) AS root_origin,
       last(record_id ORDER BY crs_dep_time) AS last_record_id, count(*)::INT AS legs,
       sum(late_aircraft_delay) FILTER (continues) AS passed_minutes
FROM rooted
GROUP BY tail_number, fl_date, root_time
HAVING count(*) > 1
"""

MOST_RELIABLE_CONNECTIONS = f"""
WITH RECURSIVE {FLIGHTS},
legs AS MATERIALIZED (
    SELECT origin, dest, avg(1 - is_delayed) AS reliability
    FROM clean
    WHERE origin <> dest
    GROUP BY origin, dest
    HAVING count(*) >= 5
),
trips AS (
    SELECT origin, dest, 1 AS length, reliability FROM legs
    UNION ALL
    SELECT trips.origin, legs.dest, length + 1, max(trips.reliability * legs.reliability)
    FROM trips JOIN legs ON legs.origin = trips.dest
    WHERE length < (SELECT count(DISTINCT origin) FROM legs)
    GROUP BY trips.origin, legs.dest, length
)
SELECT origin, dest, min(length) AS fewest_legs, max(reliability) AS best_reliability,
       max(reliability) FILTER (length = 1) AS direct_reliability
FROM trips
WHERE origin <> dest
GROUP BY origin, dest
"""

_BACKFITTING_SWEEPS = ",".join(f"""
effects_{sweep} AS MATERIALIZED (
    SELECT origin, dest, avg(is_delayed - rate) AS effect
    FROM known JOIN rates_{sweep} USING (airline)
    GROUP BY origin, dest
),
rates_{sweep + 1} AS MATERIALIZED (
    SELECT airline, avg(is_delayed - effect) AS rate
    FROM known JOIN effects_{sweep} USING (origin, dest)
    GROUP BY airline
)""" for sweep in range(10))

ROUTE_ADJUSTED_AIRLINE_RATES = f"""
WITH {FLIGHTS},
known AS MATERIALIZED (
    SELECT airline, origin, dest, is_delayed FROM clean WHERE airline || origin || dest IS NOT NULL
),
rates_0 AS (SELECT DISTINCT airline, avg(is_delayed) OVER () AS rate FROM known),
{_BACKFITTING_SWEEPS}
SELECT airline, count(*) AS flights, avg(is_delayed) AS raw_rate, rate AS adjusted_rate
FROM known JOIN rates_10 USING (airline)
GROUP BY airline, rate
"""
