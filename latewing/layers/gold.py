"""Gold layer: the feature table, with a label, schedule features and delay rates for each flight.

In addition to its thirteen published columns, the table stores ``record_id``, the key for the
train/test split, and ``sched_minutes``, the duration in the unit used by trip requests.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from latewing.layers.flights import filter_gold_eligible, label_flights
from latewing.layers.rates import DelayRates, overall_delay_rate, service_counts
from latewing.layers.silver import select_existing
from latewing.operators.lookup import Lookup
from latewing.schema import GOLD_COLUMNS, RECORD_ID
from latewing.sources.tables import Table
from latewing.sources.warehouse import TableReport, Warehouse, report_table

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class GoldReport:
    """Summary of the gold table after a load, including its overall delay rate."""

    table: TableReport
    delay_rate: float | None


def build_gold(silver: DataFrame, rates: DelayRates | None = None) -> DataFrame:
    """Build features from silver flights, computing ``rates`` from ``silver`` if not provided.

    The default rates include each flight's own label (target leakage). See
    ``training.honest_rates`` for rates that exclude it.
    """
    flights = label_flights(silver)
    features = (rates or DelayRates.of_flights(flights)).attach(
        filter_gold_eligible(flights)
    )
    return select_existing(features, (RECORD_ID, *GOLD_COLUMNS, "sched_minutes"))


def gold_table(warehouse: Warehouse) -> Table:
    """Return the feature table."""
    return warehouse.gold.table("features")


def service_counts_table(warehouse: Warehouse) -> Table:
    """Return the counts table underlying the rate features, also used in training and scoring."""
    return warehouse.gold.table("service_counts")


def write_gold(silver: DataFrame, warehouse: Warehouse) -> GoldReport:
    """Rebuild the gold tables from ``silver`` and return a load report."""
    counts = service_counts_table(warehouse).replace(
        service_counts(label_flights(silver))
    )
    table = gold_table(warehouse)
    gold = table.replace(
        build_gold(silver, DelayRates.from_counts(Lookup.of_stored(counts)))
    )
    report = GoldReport(report_table(table), overall_delay_rate(gold))
    logger.info("%s has an overall delay rate of %s", table, report.delay_rate)
    return report
