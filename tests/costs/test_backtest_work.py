"""Shuffle volume of a backtest before any model is fitted."""

from latewing.layers.flights import clean_flights
from latewing.training.experiments import monthly_backtest
from tests.support import make_reports_df, count_shuffled_rows


def test_gold_is_written_without_shuffle(spark):
    report = make_reports_df(spark, {}).drop("record_id").hint("broadcast")
    flights = clean_flights(spark.range(5000).toDF("record_id").crossJoin(report))
    assert count_shuffled_rows(spark, monthly_backtest, flights) < 500
