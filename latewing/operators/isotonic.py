"""Exact per-group isotonic regression of binary outcomes.

Adjacent violators can be pooled in any order, so each range slice is pooled independently, and the
few remaining blocks are then merged with those of neighboring slices.
"""

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, sequence

from latewing.operators.ordered import SLICE, with_range_slices, repartition_by_slice
from latewing.session import materialize

# Number of pooled segments merged per task. A segment of n outcomes reduces to about n^(1/3)
# blocks, so merge tasks stay small regardless of group size.
FAN_IN = 32


def isotonic_fit(
    points: DataFrame, keys: Sequence[str], x: str, hits: str, trials: str, output: str
) -> DataFrame:
    """Add the least-squares non-decreasing fit of ``hits / trials`` along ``x`` as ``output``.

    ``points`` must have one row per group and distinct ``x``.
    """
    sliced = materialize(with_range_slices(points, keys, [x]))
    last_slice = sliced.agg(F.max(SLICE)).first()[0] or 0
    blocks = sliced.select(
        *keys,
        x,
        col(hits).alias("_hits"),
        col(trials).alias("_trials"),
        col(SLICE).alias("_first_slice"),
        col(SLICE).alias("_last_slice"),
    )
    width = 1
    blocks = _pool_adjacent_violators(blocks, keys, x, width)
    while width <= last_slice:
        width *= FAN_IN
        blocks = _pool_adjacent_violators(blocks, keys, x, width)

    # Replicate each block's value to every slice it spans. The fit is non-decreasing, so a
    # running maximum gives each point its fitted value.
    block_values = blocks.select(
        *keys,
        x,
        explode(sequence("_first_slice", "_last_slice")).alias(SLICE),
        (col("_hits") / col("_trials")).alias("_value"),
    )
    running_window = Window.partitionBy(*keys, SLICE).orderBy(x)
    return (
        repartition_by_slice(sliced.unionByName(block_values, allowMissingColumns=True))
        .withColumn(output, F.max("_value").over(running_window))
        .where(col("_value").isNull())
        .drop(SLICE, "_value")
    )


def _pool_adjacent_violators(
    blocks: DataFrame, keys: Sequence[str], x: str, width: int
) -> DataFrame:
    """Pool adjacent violators within each segment of ``width`` slices."""

    def pool_segment(segment: pd.DataFrame) -> pd.DataFrame:
        segment = segment.sort_values(x)
        stack = []
        counts = zip(segment["_hits"].tolist(), segment["_trials"].tolist())
        for end, (hits, trials) in enumerate(counts):
            start = end
            while stack and stack[-1][2] * trials >= hits * stack[-1][3]:
                start, _, prev_hits, prev_trials = stack.pop()
                hits = hits + prev_hits
                trials = trials + prev_trials
            stack.append((start, end, hits, trials))
        starts, ends, hits, trials = map(list, zip(*stack))
        last_slices = segment["_last_slice"].to_numpy()[ends]
        return segment.iloc[starts].assign(
            _hits=hits, _trials=trials, _last_slice=last_slices
        )

    segment_id = (col("_first_slice") / width).cast("int")
    segments = repartition_by_slice(blocks.withColumn(SLICE, segment_id))
    return segments.groupBy(*keys, SLICE).applyInPandas(pool_segment, segments.schema)
