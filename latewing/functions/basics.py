"""General-purpose column expressions that behave the same with ANSI mode on or off."""

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, expr, isnan, lit, try_divide, when


def quoted(name: str) -> str:
    """Quote ``name`` as a SQL identifier so it can contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with logical OR, returning false for empty input."""
    return reduce(operator.or_, conditions, lit(False))


def first_matching_rule(
    rules: Mapping[str, Column], default: str | None = None
) -> Column:
    """Return the name of the first rule whose condition is true, or ``default`` if none match."""
    (name, condition), *remaining_rules = rules.items()
    case_expr = when(condition, name)
    for name, condition in remaining_rules:
        case_expr = case_expr.when(condition, name)
    return case_expr.otherwise(default)


def has_missing_values(df: DataFrame, columns: Sequence[str]) -> Column:
    """Check whether any of ``columns`` is null or NaN. Strings are never treated as NaN."""
    float_cols = {name for name, dtype in df.dtypes if dtype in ("double", "float")}
    predicates = [f"isnull({quoted(name)})" for name in columns]
    predicates += [f"isnan({quoted(name)})" for name in columns if name in float_cols]
    return expr(" OR ".join(predicates))


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null, since Spark orders NaN above every other number."""
    return when(~isnan(value), value)


def ratio_or_null(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or null if the denominator is zero."""
    return try_divide(numerator, denominator)


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide, returning zero for a zero denominator as is usual for classification metrics."""
    return coalesce(ratio_or_null(numerator, denominator), lit(0.0))


def clamp(value: Column, lower: float, upper: float) -> Column:
    """Clamp a value to ``[lower, upper]``, preserving nulls."""
    return when(value < lower, lower).when(value > upper, upper).otherwise(value)
