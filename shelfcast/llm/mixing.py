"""Mix sources to target weights by Efraimidis-Spirakis sampling.

A source whose target exceeds its size is first repeated for as many full epochs as fit. The
remainder is filled by weighted sampling without replacement: each document gets an exponential key
divided by its quality weight, and documents are selected in key order until their cumulative size
reaches the remaining target.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.text import words
from shelfcast.operators.skew import skew_left_join, with_exclusive_cumsum
from shelfcast.runtime import materialize

# Adds a `weight` column to a table with one row per `source`.
SourceWeights = Callable[[DataFrame], DataFrame]


def named_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> SourceWeights:
    """Return a transform that assigns `weights` by source name, using `default` for unlisted sources."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        cases = (
            F.when(F.col("source").eqNullSafe(name), float(w))
            for name, w in weights.items()
        )
        return sources.withColumn("weight", F.coalesce(*cases, F.lit(float(default))))

    return assign_weights


def cyclic_weights(cycle: Sequence[float]) -> SourceWeights:
    """Return a transform that assigns `cycle` round-robin to sources in code point order, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        ranked = with_exclusive_cumsum(
            sources, "rank", F.lit(1), F.lit(0), [F.asc_nulls_last("source")]
        )
        weights = F.lit([float(weight) for weight in cycle])
        return ranked.withColumn("weight", weights[F.col("rank") % len(cycle)]).drop(
            "rank"
        )

    return assign_weights


def plan_mix(
    documents: DataFrame,
    source_weights: SourceWeights,
    *,
    quality: Column | None = None,
    budget_share: float = 1.5,
    max_epochs: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Compute the `copies` of each row for a mix of `budget_share` times the corpus word count.

    The budget is split across sources by weight. Each target is capped at `max_epochs` times the
    source size, and the excess is redistributed to the other sources. Documents are never split, so
    a source misses its target by at most half a document. `quality` defaults to lexical diversity.

    Returns `doc_id`, `source`, `size`, `source_size`, `target`, `copies`, `taken` and the
    `content_key` that `apply_mix` joins on. A null text has size 0, and null is treated as a
    separate source. Rows with null, NaN or non-positive quality are sampled last. Duplicate rows
    are all counted and sampled together. Sampling keys are derived from a hash of id, text and
    `seed`, so the result is deterministic.
    """
    units = materialize(_assign_sampling_keys(documents, quality, seed))
    source_sizes = materialize(
        units.groupBy("source").agg(F.sum("unit_size").alias("source_size"))
    )
    targets = _allocate_word_targets(
        materialize(source_weights(source_sizes)), budget_share, max_epochs
    )
    order = [F.asc_nulls_last("key"), F.asc("doc_id"), F.asc("content_key")]
    with_cumulative_size = with_exclusive_cumsum(
        skew_left_join(units, targets, "source"),
        "size_before",
        F.col("unit_size"),
        F.col("source"),
        order,
    )
    epochs = F.expr("coalesce(floor(try_divide(target, source_size)), 0)")
    remainder = F.col("target") - epochs * F.col("source_size")
    is_sampled = F.col("size_before") + F.col("unit_size") / 2 < remainder
    plan = with_cumulative_size.withColumn(
        "copies", (epochs + is_sampled.cast("long")).cast("int")
    )
    return _repeat_rows(plan, F.col("n_rows")).selectExpr(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        "copies",
        "copies * size AS taken",
        "content_key",
    )


def apply_mix(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """Repeat each row of `documents` by its `copies` in `plan`, preserving all columns."""
    rows = documents.select(
        F.struct("doc_id", _content_key()).alias("unit"), F.struct("*").alias("row")
    )
    copies = plan.select(
        F.struct("doc_id", "content_key").alias("unit"), "copies"
    ).distinct()
    return _repeat_rows(rows.join(copies, "unit"), F.col("copies")).select("row.*")


def _content_key() -> Column:
    return F.xxhash64(F.isnull("source"), "source", "text").alias("content_key")


def _repeat_rows(df: DataFrame, n_copies: Column) -> DataFrame:
    return df.withColumn(
        "_copy", F.explode(F.array_repeat(F.lit(0), n_copies.cast("int")))
    ).drop("_copy")


def _assign_sampling_keys(
    documents: DataFrame, quality: Column | None, seed: int
) -> DataFrame:
    """Return one row per distinct document, with its sampling `key` and word count across duplicates."""
    lexical_diversity = F.log(F.size(F.array_distinct("_words")) + 2) / F.log(
        F.size("_words") + 2
    )
    doc_stats = documents.withColumn("_words", words("text")).select(
        "doc_id",
        "source",
        _content_key(),
        F.size("_words").cast("long").alias("size"),
        (lexical_diversity if quality is None else quality)
        .cast("double")
        .alias("quality"),
    )
    units = doc_stats.groupBy("doc_id", "source", "content_key", "size").agg(
        F.count("*").alias("n_rows"),
        F.sum("size").alias("unit_size"),
        F.max("quality").alias("quality"),
    )
    uniform = (
        F.shiftrightunsigned(F.xxhash64("doc_id", "content_key", F.lit(seed)), 12) + 0.5
    ) / 2.0**52
    has_valid_quality = (F.col("quality") > 0) & ~F.isnan("quality")
    return units.withColumn(
        "key", F.when(has_valid_quality, -F.log(uniform) / F.col("quality"))
    ).drop("quality")


def _allocate_word_targets(
    sources: DataFrame, budget_share: float, max_epochs: int
) -> DataFrame:
    """Add `target` by water-filling: raise the words per unit weight until no more sources hit their cap."""
    limit = F.col("source_size").cast("double") * max_epochs
    words_per_weight = 0.0
    while True:
        at_limit = limit <= words_per_weight * F.col("weight")
        remaining_budget = budget_share * F.sum("source_size") - F.sum(
            F.when(at_limit, limit).otherwise(0)
        )
        uncapped_weight = F.sum(F.when(~at_limit, F.col("weight")))
        next_words_per_weight = sources.select(
            F.try_divide(remaining_budget, uncapped_weight)
        ).first()[0]
        if next_words_per_weight is None or next_words_per_weight <= words_per_weight:
            return sources.withColumn(
                "target", F.least(limit, words_per_weight * F.col("weight"))
            )
        words_per_weight = next_words_per_weight
