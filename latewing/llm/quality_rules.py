"""Filter out documents whose text statistics are outliers for their language and source.

Two base rules apply first: a document needs at least 50 words, at most half of them repeats, so
null and empty texts fail. A null language or source forms its own group. Duplicate rows are all
counted and get the same result. Empty input produces empty output.

With seven documents or fewer, the robust estimator cannot exclude any and so detects no outliers.
Such groups fall back to all documents in their language or, if still too few, the whole corpus.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asin,
    col,
    explode,
    from_json,
    lit,
    log1p,
    sqrt,
    to_json,
    when,
)

from latewing.functions.basics import ratio_or_zero
from latewing.llm.robust_covariance import (
    chi_square_quantile,
    fit_groups,
    with_distances,
)
from latewing.llm.tasks import (
    ROW_KEY_TYPE,
    Columns,
    pack_with_keys,
    map_texts,
    row_key,
    store,
    materialize_lookup,
    text_bytes,
)
from latewing.llm.text_statistics import STATISTICS, byte_counts, text_statistics
from latewing.operators.lookup import Lookup

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
# Expected fraction of documents kept if a group's statistics are normally distributed.
KEEP_SHARE = 0.999

_GROUP_COLUMNS = ("lang", "source")


def evaluate_document_quality(
    docs: DataFrame, keep_share: float = KEEP_SHARE
) -> DataFrame:
    """Return ``doc_id``, text statistics, ``base_failed``, ``kept`` and the squared ``distance``.

    Estimates are fitted on all documents that pass the base rules; the others get a null distance.
    """
    results = _verdicts(docs, keep_share)
    return results.select("key.doc_id", *STATISTICS, "base_failed", "kept", "distance")


def drop_low_quality(docs: DataFrame, keep_share: float = KEEP_SHARE) -> DataFrame:
    """Return the rows of ``docs`` that pass ``evaluate_document_quality``, unchanged."""
    rejected = materialize_lookup(
        _verdicts(docs, keep_share).filter(~col("kept")).select("key")
    )
    keyed_docs = pack_with_keys(docs, row_key(*_GROUP_COLUMNS))
    return rejected.attach_by_id(keyed_docs, ["key"], "left_anti").select("row.*")


def _verdicts(docs: DataFrame, keep_share: float) -> DataFrame:
    group_key = to_json(array(*(col(name).cast("string") for name in _GROUP_COLUMNS)))
    texts = docs.select(row_key(*_GROUP_COLUMNS), group_key.alias("home"), text_bytes())
    stats_schema = ", ".join(f"{name} bigint" for name in STATISTICS)
    stats_df = store(
        map_texts(
            texts,
            _compute_batch_statistics,
            f"key {ROW_KEY_TYPE}, home string, {stats_schema}",
        )
    )

    n_words = col("n_words")
    features = _transformed_statistics()
    failed = (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    points = stats_df.withColumns({"base_failed": failed, "x": array(*features)})
    peer_groups = _select_peer_groups(points.filter(~failed), least=len(features) + 2)
    estimates = fit_groups(
        _expand_group_members(points.filter(~failed), peer_groups), len(features)
    )
    is_inlier = col("distance") <= chi_square_quantile(keep_share, len(features))
    return with_distances(
        peer_groups.attach(points, ["home"]), estimates, len(features)
    ).withColumns(
        {"kept": ~failed & is_inlier, "distance": when(~failed, col("distance"))}
    )


def _select_peer_groups(points: DataFrame, least: int) -> Lookup:
    """Map each ``home`` key to its most specific ``group`` with ``least`` or more points."""
    source_key, language_key, corpus_key = _group_hierarchy()
    source_counts = store(
        points.groupBy("home").count().withColumn("language", language_key)
    )
    language_counts = source_counts.groupBy("language").agg(
        F.sum("count").alias("in_language")
    )
    group = (
        when(col("count") >= least, source_key)
        .when(col("in_language") >= least, language_key)
        .otherwise(corpus_key)
    )
    group_counts = materialize_lookup(language_counts).attach(
        source_counts, ["language"]
    )
    return materialize_lookup(group_counts.select("home", group.alias("group")))


def _expand_group_members(points: DataFrame, peer_groups: Lookup) -> DataFrame:
    """Emit each point's feature vector once for every selected peer group that contains it."""
    active_groups = peer_groups.derive(lambda table: table.select("group").distinct())
    memberships = points.select(explode(array(*_group_hierarchy())).alias("group"), "x")
    return store(active_groups.attach(memberships, ["group"], "left_semi"))


def _group_hierarchy() -> tuple[Column, Column, Column]:
    """Return the (language, source), language and corpus group keys as JSON arrays."""
    language_key = to_json(F.slice(from_json("home", "array<string>"), 1, 1))
    return col("home"), language_key, lit("[]")


def _transformed_statistics() -> list[Column]:
    """Transform statistics to be roughly normal, each scaled by its smallest meaningful difference.

    Document length is excluded because a long document is no worse than a short one.
    """

    def arcsine_sqrt_ratio(numerator: str, denominator: str) -> Column:
        return asin(sqrt(F.least(ratio_or_zero(numerator, denominator), lit(1.0))))

    return [
        log1p(ratio_or_zero("word_chars", "n_words")) / 0.1,
        arcsine_sqrt_ratio("n_symbols", "word_chars") / 0.04,
        arcsine_sqrt_ratio("n_punctuation", "word_chars") / 0.04,
        arcsine_sqrt_ratio("n_capitals", "word_chars") / 0.06,
        arcsine_sqrt_ratio("n_dup_lines", "n_lines") / 0.2,
        arcsine_sqrt_ratio("n_repeat_words", "n_words") / 0.2,
    ]


def _compute_batch_statistics(batch: pa.RecordBatch) -> Columns:
    statistics = text_statistics(batch["text"], byte_counts(batch["text"]))
    return batch["key"], batch["home"], *(statistics[name] for name in STATISTICS)
