"""Mix sources to target weights by capped water-filling, using only DataFrame operations.

Null or empty texts have size 0, and null is treated as a regular source. Sources with no words or
no positive weight contribute nothing. Rows in a source that share an ID, including a null ID, are
all counted and are sampled together. Empty input produces an empty mix.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    nanvl,
    regexp_count,
    struct,
    try_divide,
    when,
    xxhash64,
)

from latewing.llm.tasks import doc_id, pack_with_keys, store, materialize_lookup
from latewing.llm.words import WORD_PATTERN
from latewing.operators.lookup import Lookup
from latewing.operators.ordered import with_row_numbers, with_running_totals


@dataclass(frozen=True)
class MixPlan:
    """Per-source sampling plan: ``epochs`` copies of every document, plus a fractional epoch.

    Documents whose seeded sampling hash is at most ``last_draw`` get one extra copy. The copy count
    depends only on the document's ID and its source's plan row, so computing it shuffles no text.
    """

    sources: Lookup
    seed: int

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return the mixed corpus: each row of ``docs``, unchanged, once per planned copy."""
        repeats = explode(array_repeat(lit(0), col("copies")))
        return self._with_copies(docs).select("row", repeats).select("row.*")

    def report(self, sizes: DataFrame) -> DataFrame:
        """Return each document's source size, source target, copy count and sampled word count."""
        sampled_words = (col("row.size") * col("copies")).alias("taken")
        return self._with_copies(sizes).select(
            "row.doc_id",
            "row.size",
            "source_size",
            "target",
            sampled_words,
            "row.source",
            "copies",
        )

    def _with_copies(self, df: DataFrame) -> DataFrame:
        keyed_rows = pack_with_keys(df, _source_key(), _sampling_hash(self.seed))
        extra_copy = when(col("draw") <= col("last_draw"), 1).otherwise(0)
        return self.sources.attach(keyed_rows, ["key"]).withColumn(
            "copies", col("epochs") + extra_copy
        )


def compute_document_sizes(docs: DataFrame) -> DataFrame:
    """Materialize the ``doc_id``, ``source`` and word count (``size``) of every document."""
    word_count = coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0))
    source = col("source").cast("string")
    return store(docs.select(doc_id(), source, word_count.cast("bigint").alias("size")))


def assign_cyclic_weights(sizes: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign weights from ``cycle`` round-robin to sources in code point order, nulls last."""
    sources = materialize_lookup(sizes.select("source").distinct())
    numbered_sources = with_row_numbers(
        sources, [], [col("source").asc_nulls_last()], "place"
    ).table
    weight = lit([float(weight) for weight in cycle])[(col("place") - 1) % len(cycle)]
    return numbered_sources.select("source", weight.alias("weight"))


def plan_mix(
    sizes: DataFrame,
    weights: DataFrame,
    share: float,
    max_epochs: float,
    seed: int = 42,
) -> MixPlan:
    """Allocate ``share`` times the corpus size across sources by ``weights`` (source, weight).

    Each source is capped at ``max_epochs`` times its size. The excess is redistributed, so the mix
    falls short only if every source is capped. Each source is within half a document of its target.
    """
    if share < 0 or max_epochs <= 0:
        raise ValueError("share must not be negative, and max_epochs must be positive")
    source_weights = weights.groupBy(_source_key()).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources = store(
        sizes.groupBy(_source_key())
        .agg(F.sum("size").alias("source_size"))
        .join(source_weights, "key", "left")
        .withColumn("weight", greatest(nanvl("weight", lit(0.0)), lit(0.0)))
        .withColumn("cap", col("source_size") * float(max_epochs))
    )
    target = least("cap", col("weight") * _solve_water_filling(sources, share))
    epochs = coalesce(floor(try_divide(target, "source_size")), lit(0)).cast("int")
    targets = materialize_lookup(
        sources.select(
            "key", "source_size", target.alias("target"), epochs.alias("epochs")
        )
    )
    source_plans = targets.table.join(
        _compute_sampling_cutoffs(sizes, targets, seed), "key", "left"
    )
    return MixPlan(materialize_lookup(source_plans), seed)


def _solve_water_filling(sources: DataFrame, share: float) -> float:
    """Compute words per unit weight, redistributing the excess until no source exceeds its cap."""
    words_per_weight, n_capped = 0.0, -1
    while True:
        is_capped = col("weight") * words_per_weight > col("cap")
        totals = sources.agg(
            count_if(is_capped).alias("clamped"),
            F.sum(when(~is_capped, col("weight"))).alias("open_weight"),
            F.sum(
                col("source_size") * share - col("cap") * is_capped.cast("int")
            ).alias("rest"),
        ).first()
        if totals.clamped <= n_capped or not totals.open_weight:
            return words_per_weight
        words_per_weight = totals.rest / totals.open_weight
        n_capped = totals.clamped


def _compute_sampling_cutoffs(
    sizes: DataFrame, targets: Lookup, seed: int
) -> DataFrame:
    """Find the sampling hash at which each source's running total fills its fractional epoch."""
    sizes_by_hash = sizes.groupBy(_source_key(), _sampling_hash(seed)).agg(
        F.sum("size").alias("size")
    )
    running_totals = with_running_totals(
        sizes_by_hash, ["key"], ["draw"], {"so_far": col("size")}
    )
    remaining_words = col("target") - col("epochs") * col("source_size")
    return (
        targets.attach(running_totals, ["key"])
        .filter(col("so_far") - col("size") / 2 < remaining_words)
        .groupBy("key")
        .agg(F.max("draw").alias("last_draw"))
    )


def _source_key() -> Column:
    """Wrap the source in a struct to make a null-safe join key."""
    return struct(col("source").cast("string").alias("source")).alias("key")


def _sampling_hash(seed: int) -> Column:
    return xxhash64(doc_id(), lit(seed)).alias("draw")
