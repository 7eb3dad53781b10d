"""DuckDB SQL equivalents of the end-to-end queries, run over the input tables."""

from latewing.layers.sql import (
    CLEAN_RULE,
    CORRECTIONS_MERGE,
    DERIVED_COLUMNS,
    GOLD_COLUMNS,
    GOLD_FEATURES,
    GOLD_FROM_CLEAN,
    LANDED_FLIGHTS,
)

LANDING_TO_GOLD = f"""
WITH {LANDED_FLIGHTS},
clean AS (SELECT *, {DERIVED_COLUMNS} FROM landed WHERE {CLEAN_RULE}),
{GOLD_FROM_CLEAN}
SELECT {GOLD_COLUMNS} FROM gold
"""

_PACKED_COLUMNS = """
    record_id, {r: route_delay_rate, a: airline_delay_rate} AS rates,
    struct_pack(month, day_of_week, dep_hour, is_weekend, distance, sched_duration) AS trip,
    struct_pack(is_delayed, airline, origin, dest, time_of_day) AS rest
"""

CORRECTIONS_TO_GOLD = f"""
WITH rebuilt AS (
    WITH clean AS (SELECT *, {DERIVED_COLUMNS} FROM ({CORRECTIONS_MERGE}) WHERE {CLEAN_RULE}),
    {GOLD_FROM_CLEAN}
    SELECT record_id, {GOLD_COLUMNS} FROM gold
),
earlier AS (SELECT {_PACKED_COLUMNS} FROM ({GOLD_FEATURES})),
later AS (SELECT {_PACKED_COLUMNS} FROM rebuilt)
SELECT record_id,
       CASE WHEN earlier.trip IS NULL THEN 'added' WHEN later.trip IS NULL THEN 'removed'
            WHEN earlier.trip <> later.trip OR earlier.rest <> later.rest THEN 'restated'
            WHEN earlier.rates <> later.rates THEN 'rerated' ELSE 'unchanged' END AS change,
       earlier.rest.is_delayed AS was_delayed,
       unnest(coalesce(later.trip, earlier.trip)),
       coalesce(later.rates.r, earlier.rates.r) AS route_delay_rate,
       coalesce(later.rates.a, earlier.rates.a) AS airline_delay_rate,
       unnest(coalesce(later.rest, earlier.rest))
FROM earlier FULL JOIN later USING (record_id)
"""
