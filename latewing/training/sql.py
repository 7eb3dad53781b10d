"""Reference DuckDB SQL, over the input tables, for training queries that need no fitted model."""

from latewing.layers.sql import DELAY_COUNTS, FLIGHTS

CODES = f"""
{FLIGHTS},
categories AS (
    SELECT unnest(['airline', 'origin', 'dest']) AS column_name,
           unnest([airline, origin, dest]) AS category
    FROM gold
),
codes AS (
    SELECT column_name, category,
           (row_number() OVER (PARTITION BY column_name ORDER BY category) - 1)::INT AS code,
           count(*) AS flights
    FROM categories
    GROUP BY column_name, category
)
"""

CODE_LOOKUPS = ", ".join(
    f"coalesce((SELECT code FROM codes WHERE column_name = '{name}' AND category = {name}), 0)"
    f" AS {name}_enc"
    for name in ("airline", "origin", "dest")
)

CLASS_BALANCE = f"""
WITH {FLIGHTS}
SELECT is_delayed, count(*) AS flights, flights / sum(flights) OVER () AS share,
       sum(flights) OVER () / (flights * count(*) OVER ()) AS class_weight,
       row_number() OVER (ORDER BY flights DESC, is_delayed)::INT AS size_rank
FROM gold
GROUP BY is_delayed
"""

CATEGORY_CODES = f"WITH {CODES} SELECT * FROM codes"

ENCODER_MAP_EXPORT = f"""
WITH {FLIGHTS}
SELECT coalesce(list_sort(list(DISTINCT airline)), []) AS airlines,
       coalesce(list_sort(list(DISTINCT origin)), []) AS origins,
       coalesce(list_sort(list(DISTINCT dest)), []) AS dests,
       ['month', 'day_of_week', 'dep_hour', 'is_weekend', 'distance', 'sched_duration',
        'route_delay_rate', 'airline_delay_rate', 'airline_enc', 'origin_enc', 'dest_enc']
           AS features
FROM gold
"""

FEATURE_MATRIX = f"""
WITH {CODES}
SELECT record_id, month::DOUBLE AS month, day_of_week::DOUBLE AS day_of_week, dep_hour, is_weekend,
       distance, sched_duration, route_delay_rate, airline_delay_rate, {CODE_LOOKUPS}, is_delayed
FROM gold
"""


def _build_historical_rates_sql(
    flights_sql: str, scope_column: str, history_filter: str
) -> str:
    """Build SQL for each ``now`` flight's delay rates over the ``past`` flights visible to it."""

    def build_rates_cte(name: str, keys: str) -> str:
        return f"""
        {name} AS (
            SELECT {keys}, now.{scope_column}, sum(flights)::BIGINT AS flights,
                   sum(delayed) / sum(flights) AS rate
            FROM (SELECT DISTINCT {keys}, {scope_column} FROM viewed) AS now
            JOIN (SELECT {keys}, known, {DELAY_COUNTS} FROM viewed GROUP BY ALL) AS past
            USING ({keys})
            WHERE {history_filter}
            GROUP BY {keys}, now.{scope_column}
        )"""

    return f"""
    WITH {FLIGHTS}, viewed AS ({flights_sql}),
    {build_rates_cte("routes", "origin, dest")}, {build_rates_cte("airlines", "airline")}
    SELECT record_id, {scope_column},
           coalesce(routes.flights, 0) AS route_flights,
           coalesce(routes.rate, 0.20) AS route_delay_rate,
           coalesce(airlines.flights, 0) AS airline_flights,
           coalesce(airlines.rate, 0.18) AS airline_delay_rate
    FROM viewed
    LEFT JOIN routes USING (origin, dest, {scope_column})
    LEFT JOIN airlines USING (airline, {scope_column})
    """


OUT_OF_FOLD_RATES = _build_historical_rates_sql(
    "SELECT *, ((record_id % 5 + 5) % 5)::INT AS fold, fold AS known FROM clean",
    "fold",
    "past.known <> now.fold",
)

POINT_IN_TIME_RATES = _build_historical_rates_sql(
    "SELECT *, greatest(fl_date, reported_at::DATE) AS known FROM clean WHERE fl_date IS NOT NULL",
    "fl_date",
    "past.known < now.fl_date",
)

_LOGGED_ROC_AUC = "if(NOT isnan(metrics.roc_auc), metrics.roc_auc, 0)"

RUN_LEADERBOARD = f"""
SELECT run_id, run_name, params.n_estimators, params.max_depth,
       len(features)::INT AS feature_count, {_LOGGED_ROC_AUC} AS roc_auc,
       row_number() OVER (ORDER BY roc_auc DESC, started_at, run_id)::INT AS overall_rank,
       row_number() OVER (PARTITION BY run_name ORDER BY roc_auc DESC, started_at, run_id)::INT
           AS name_rank,
       (SELECT count(*) FROM model_versions WHERE model_versions.run_id = model_runs.run_id)
           AS registered_versions
FROM model_runs
"""

PROMOTE_BEST_VERSION = f"""
SELECT model_name, model_version, {_LOGGED_ROC_AUC} AS roc_auc, stage AS old_stage,
       CASE WHEN row_number() OVER (PARTITION BY model_name ORDER BY roc_auc DESC, model_version)
                 = 1 THEN 'Production'
            WHEN stage = 'Production' THEN 'Archived' ELSE stage END AS new_stage
FROM model_versions LEFT JOIN model_runs USING (run_id)
"""
