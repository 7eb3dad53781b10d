"""Test that sketches avoid sort-based aggregation for a flight network of typical size."""

from unittest import mock

import pytest

from latewing.reports import estimates
from tests.support import make_reports_df, session_settings


def count_sort_fallback_tasks(plan):
    """Count the tasks in an executed plan that fell back from hash to sort-based aggregation."""
    if plan.nodeName() == "AdaptiveSparkPlan":
        return count_sort_fallback_tasks(plan.executedPlan())
    if plan.nodeName().endswith("QueryStage"):
        return count_sort_fallback_tasks(plan.plan())
    metric = plan.metrics().get("numTasksFallBacked")
    children = plan.children()
    child_total = sum(
        count_sort_fallback_tasks(children.apply(n)) for n in range(children.size())
    )
    return child_total + (metric.get().value() if metric.isDefined() else 0)


@pytest.mark.parametrize(
    "estimate", [estimates.delay_quantiles, estimates.network_size]
)
@pytest.mark.parametrize("own_limit", [None, "128"])
def test_sort_fallback_occurs_only_with_explicit_session_threshold(
    spark, estimate, own_limit
):
    setting = estimates.GROUPS_IN_MEMORY_SETTING
    flights_df = make_reports_df(
        spark, *({"airline": f"A{n}", "origin": f"O{n}"} for n in range(200))
    )
    with (
        session_settings(spark, {setting: own_limit} if own_limit else {}),
        mock.patch.object(
            estimates, "materialize", wraps=estimates.materialize
        ) as materialize_spy,
    ):
        estimate(flights_df.coalesce(1))
        assert spark.conf.get(setting, None) == own_limit
    plan = materialize_spy.call_args.args[0]._jdf.queryExecution().executedPlan()
    assert bool(count_sort_fallback_tasks(plan)) == bool(own_limit)
