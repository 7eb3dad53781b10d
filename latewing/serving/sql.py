"""DuckDB reference SQL over the input tables for the serving queries that need no fitted model."""

from latewing.layers.sql import FLIGHTS
from latewing.training.sql import CODE_LOOKUPS, CODES

_TRIPS_CTE = """
checked AS (
    SELECT * REPLACE (distance::DOUBLE AS distance, sched_duration::DOUBLE AS sched_duration),
           list_position([monthname(make_date(2024, n, 1)) FOR n IN range(1, 13)], month_name)
               AS month,
           list_position([dayname(make_date(2024, 1, n)) FOR n IN range(1, 8)], day_name)
               AS day_of_week,
           (day_of_week >= 6)::INT AS is_weekend,
           CASE WHEN origin IS NOT DISTINCT FROM dest THEN 'same_airport'
                WHEN airline IS NULL THEN 'unknown_airline'
                WHEN month IS NULL THEN 'unknown_month'
                WHEN day_of_week IS NULL THEN 'unknown_day'
                WHEN (dep_hour BETWEEN 0 AND 23) IS NOT TRUE THEN 'bad_hour'
                WHEN distance IS NULL OR sched_duration IS NULL THEN 'missing_number' END AS error,
           [tip FOR tip IN [
               if(dep_hour < 9, 'Early morning departures typically see fewer delays.', NULL),
               if(day_of_week = 5,
                  'Fridays have higher delay rates — consider Thursday travel.', NULL),
               if(month IN (6, 7, 8, 12),
                  'Peak travel months (summer & December) inflate delay risk.', NULL)
            ] IF tip IS NOT NULL] AS tip_list
    FROM (SELECT DISTINCT * FROM trip_requests) LEFT JOIN form_airlines USING (airline_name)
),
trips AS (SELECT * FROM checked WHERE error IS NULL)
"""

_TIPS_EXPR = """
    if(tip_list = [], 'No specific tips for this route / time.', array_to_string(tip_list, chr(10)))
"""

_TRIP_COLUMNS = (
    "request_id, month, day_of_week, dep_hour, is_weekend, distance, sched_duration"
)

MATCHES_CTE = """
matches AS (
    SELECT asked.request_id, requested_at, reply_id, http_status,
           (epoch_us(replied_at) - epoch_us(requested_at)) // 1000 AS wait_ms
    FROM (SELECT DISTINCT request_id, requested_at FROM trip_requests) AS asked
    LEFT JOIN endpoint_replies AS reply
        ON reply.request_id = asked.request_id
        AND replied_at BETWEEN requested_at AND requested_at + INTERVAL 60 SECOND
    QUALIFY row_number() OVER (PARTITION BY asked.request_id ORDER BY replied_at, reply_id) = 1
)
"""

REQUEST_VALIDATION = f"""
WITH {_TRIPS_CTE}
SELECT request_id, checked.error, trips.airline, trips.month, trips.day_of_week
FROM checked LEFT JOIN trips USING (request_id)
"""

REQUEST_FEATURES_LOOKUP = f"""
WITH {CODES}, {_TRIPS_CTE},
routes AS (SELECT origin, dest, avg(is_delayed) AS rate FROM clean GROUP BY origin, dest),
airlines AS (SELECT airline, avg(is_delayed) AS rate FROM clean GROUP BY airline),
rated AS (
    SELECT trips.*, coalesce(routes.rate, 0.20) AS route_delay_rate,
           coalesce(airlines.rate, 0.18) AS airline_delay_rate
    FROM trips LEFT JOIN routes USING (origin, dest) LEFT JOIN airlines USING (airline)
)
SELECT {_TRIP_COLUMNS}, route_delay_rate, airline_delay_rate, {CODE_LOOKUPS} FROM rated
"""

# The payloads query without its JSON column, whose whitespace and number format are unspecified.
FORM_INPUTS = f"""
WITH {_TRIPS_CTE}
SELECT {_TRIP_COLUMNS}, 0.20::DOUBLE AS route_delay_rate, 0.18::DOUBLE AS airline_delay_rate,
       list_position AS airline_enc,
       coalesce((SELECT list_position FROM form_airports WHERE airport = origin), 0) AS origin_enc,
       coalesce((SELECT list_position FROM form_airports WHERE airport = dest), 0) AS dest_enc
FROM trips
"""

FEATURE_CONTRIBUTIONS = f"""
WITH {_TRIPS_CTE},
bars AS (
    SELECT request_id, unnest(range(8)) AS place,
           unnest(['route_delay_rate', 'airline_delay_rate', 'dep_hour', 'distance', 'month',
                   'sched_duration', 'day_of_week', 'is_weekend']) AS feature,
           unnest([0.28::DOUBLE * 0.20, 0.22::DOUBLE * 0.18, 0.16 * (dep_hour / 23),
                   0.12 * least(distance / 5000, 1), 0.09 * (month / 12),
                   0.07 * least(sched_duration / 600, 1), 0.04 * (day_of_week / 7),
                   0.02::DOUBLE * is_weekend]) AS contribution
    FROM trips
)
SELECT request_id, feature, contribution,
       row_number() OVER (PARTITION BY request_id ORDER BY round(contribution, 9), place)::INT
           AS sort_order
FROM bars
"""

TRAVEL_TIPS = f"""
WITH {_TRIPS_CTE}
SELECT request_id, len(tip_list)::INT AS tip_count, {_TIPS_EXPR} AS tips FROM trips
"""


def _json_number_sql(first_key: str, second_key: str, default: str) -> str:
    return f"""
    CASE WHEN list_contains(json_keys(item), '{first_key}') THEN item ->> '$."{first_key}"'
         WHEN list_contains(json_keys(item), '{second_key}') THEN item ->> '$."{second_key}"'
         ELSE '{default}' END
    """


REPLY_DECODING = f"""
WITH parsed AS (
    SELECT reply_id, request_id,
           if(http_status NOT BETWEEN 400 AND 599 AND json_valid(reply_body), reply_body, '0')::JSON
               AS body,
           body -> '$.predictions[0]' AS item, json_type(item) = 'OBJECT' AS is_object
    FROM (SELECT DISTINCT * FROM endpoint_replies)
),
judged AS (
    SELECT *,
           TRY_CAST(trunc(TRY_CAST(
               if(is_object, {_json_number_sql("label", "0", "0")}, item ->> '$') AS DOUBLE)) AS INT)
               AS class,
           if(is_object, TRY_CAST({_json_number_sql("probability", "1", "0.5")} AS DOUBLE),
              if(class = 1, 0.75, 0.25)) AS chance,
           CASE WHEN json_type(body) <> 'OBJECT' THEN 'endpoint_error'
                WHEN coalesce((body -> '$.predictions')::VARCHAR, 'null') IN ('null', '[]')
                     THEN 'empty_response'
                WHEN class IS NULL OR isfinite(chance) IS NOT TRUE THEN 'endpoint_error'
           END AS error
    FROM parsed
)
SELECT reply_id, request_id, if(error IS NULL, class, NULL) AS prediction,
       if(error IS NULL, chance, NULL) AS probability, error
FROM judged
"""

REQUEST_VERDICTS = f"""
WITH {_TRIPS_CTE}, {MATCHES_CTE},
decoded AS ({REPLY_DECODING}),
outcomes AS (
    SELECT checked.request_id, prediction, probability, tip_list,
           coalesce(checked.error, if(reply_id IS NULL, 'timeout', decoded.error)) AS error
    FROM checked JOIN matches USING (request_id) LEFT JOIN decoded USING (reply_id)
),
answers AS (
    SELECT request_id, prediction, probability,
           CASE WHEN prediction <> 1 THEN 'ON-TIME LIKELY'
                WHEN probability > 0.75 THEN 'HIGH RISK OF DELAY'
                ELSE 'MODERATE DELAY RISK' END AS verdict,
           TRY_CAST(round_even(100 * if(prediction = 1, probability, 1 - probability), 0) AS INT)
               AS shown_percent,
           round_even(100 * probability, 1) AS gauge,
           CASE WHEN probability < 0.4 THEN 'low' WHEN probability < 0.6 THEN 'medium'
                ELSE 'high' END AS risk_band,
           {_TIPS_EXPR} AS tips
    FROM outcomes
    WHERE error IS NULL
)
SELECT * FROM (SELECT request_id, error FROM outcomes) LEFT JOIN answers USING (request_id)
"""

ENCODING_MISMATCH_AUDIT = f"""
WITH {CODES},
entries AS (
    SELECT 'airline' AS column_name, list_position AS form_code, airline AS category,
           count(DISTINCT request_id) AS requests
    FROM form_airlines LEFT JOIN trip_requests USING (airline_name)
    GROUP BY list_position, airline
    UNION ALL
    SELECT 'origin', list_position, airport, count(DISTINCT request_id)
    FROM form_airports LEFT JOIN trip_requests ON origin = airport
    GROUP BY list_position, airport
    UNION ALL
    SELECT 'dest', list_position, airport, count(DISTINCT request_id)
    FROM form_airports LEFT JOIN trip_requests ON dest = airport
    GROUP BY list_position, airport
)
SELECT entries.column_name, form_code, entries.category, own.code AS trained_code,
       other.category AS read_as, own.code IS DISTINCT FROM form_code AS mismatch, requests
FROM entries
LEFT JOIN codes AS own ON own.column_name = entries.column_name AND own.category = entries.category
LEFT JOIN codes AS other ON other.column_name = entries.column_name AND other.code = form_code
"""

REQUEST_DRIFT = f"""
WITH {FLIGHTS}, {_TRIPS_CTE},
both_sides AS (
    SELECT true AS is_flight, month, day_of_week, dep_hour, distance FROM gold
    UNION ALL
    SELECT false, month, day_of_week, dep_hour, distance FROM trips
),
binned AS (
    SELECT is_flight, unnest(['month', 'day_of_week', 'dep_hour', 'distance']) AS feature,
           unnest([month, day_of_week, dep_hour,
                   least(greatest(floor(distance / 500), 0), 10)::INT]) AS bin_no
    FROM both_sides
),
shares AS (
    SELECT feature, bin_no, count(*) FILTER (is_flight) AS flights,
           count(*) FILTER (NOT is_flight) AS requests,
           greatest(flights / greatest((SELECT count(*) FROM gold), 1), 0.0001) AS flight_share,
           greatest(requests / greatest((SELECT count(*) FROM trips), 1), 0.0001) AS request_share
    FROM binned
    GROUP BY feature, bin_no
)
SELECT *, sum((flight_share - request_share) * ln(flight_share / request_share))
          OVER (PARTITION BY feature) AS stability_index
FROM shares
"""

ENDPOINT_DAILY_HEALTH = f"""
WITH {MATCHES_CTE}
SELECT requested_at::DATE AS request_date, count(*) AS requests,
       count(*) - count(reply_id) AS timeouts,
       count(reply_id) FILTER (coalesce(http_status, 500) BETWEEN 400 AND 599) AS http_errors,
       list(wait_ms ORDER BY wait_ms NULLS LAST)[(count(wait_ms) + 1) // 2] AS median_ms,
       list(wait_ms ORDER BY wait_ms NULLS LAST)[(count(wait_ms) * 19 + 19) // 20] AS p95_ms
FROM matches
GROUP BY request_date
"""

FREQUENT_REQUESTED_ROUTES = """
SELECT origin, dest, count(DISTINCT request_id) AS requests,
       (sum(requests) OVER ())::BIGINT AS total_requests
FROM trip_requests
WHERE origin <> dest
GROUP BY origin, dest
QUALIFY requests * 100 >= total_requests
"""
