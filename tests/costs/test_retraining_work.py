"""Cost of training a challenger to the Production model."""

from unittest import mock

from latewing.layers.flights import clean_flights
from latewing.plans import releases
from latewing.schema import REQUIRED_COLUMNS
from latewing.training.classifiers import Forest
from tests.support import DEFAULT_FLIGHT, make_reports_df, values


def test_new_reports_are_cleaned_once(spark, warehouse, tmp_path):
    new_flights = [DEFAULT_FLIGHT | {"month": month} for month in (1, 1, 2)]
    lines = [
        ",".join(str(flight[name]) for name in REQUIRED_COLUMNS)
        for flight in new_flights
    ]
    (tmp_path / "new.csv").write_text("\n".join([",".join(REQUIRED_COLUMNS), *lines]))
    history = clean_flights(make_reports_df(spark, *[{}] * 20))
    with mock.patch.object(
        releases, "clean_flights", wraps=clean_flights
    ) as clean_flights_spy:
        versions = releases.retrain_on_releases(
            history, str(tmp_path), warehouse, Forest(1, 1)
        )
    assert values(versions, "model_version", "train_size", "test_size") == [
        (1, 20, 1),
        (2, 22, 1),
    ]
    assert clean_flights_spy.call_count == 1
