"""Document-level quality rules, and host blocking based on each host's document failure rate.

A host's raw failure rate is noisy when it has few documents. It is shrunk towards a beta prior
fitted to all hosts, so a host is blocked only on enough evidence. Everything here is Spark SQL.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.text import WORD_PATTERN, words
from shelfcast.operators.skew import skew_left_join
from shelfcast.runtime import materialize

SYMBOL_PATTERN = r"[#*$%&|<>]"
# Lower and upper bounds on the prior's effective sample size, in documents.
PRIOR_STRENGTH_RANGE = (2.0, 10_000.0)


@dataclass(frozen=True)
class QualityRules:
    """A document fails with fewer than `min_words`, or with over `max_repeat_percent` of its words in
    repeated n-grams of `window_words`. A host is blocked if its smoothed failure rate exceeds `max_host_rate`.
    """

    min_words: int = 10
    window_words: int = 5
    max_repeat_percent: int = 20
    max_host_rate: float = 0.5


def evaluate_document_quality(
    documents: DataFrame, host: Column, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute quality metrics for every row, and set `kept` if both the document and its `host` pass.

    Returns the columns of `compute_document_metrics`, `host_rate`, `host_blocked` and `kept`. A row
    with a null host is evaluated on document rules only and has a null rate. Duplicate rows are each
    counted and returned. A value exactly at a threshold passes.
    """
    metrics = materialize(compute_document_metrics(documents, host, rules))
    host_quality = evaluate_host_quality(metrics, rules).select(
        "host", "host_rate", "host_blocked"
    )
    joined = skew_left_join(metrics, host_quality, "host").fillna(
        {"host_blocked": False}
    )
    return joined.withColumn("kept", ~F.col("base_failed") & ~F.col("host_blocked"))


def compute_document_metrics(
    documents: DataFrame, host: Column, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return `doc_id`, `host`, `base_failed` and five counts over the whole text, without a shuffle.

    The counts are `n_words`, `word_chars`, `n_symbols`, `n_dup_lines` (lines that contain a word and
    duplicate an earlier line) and `n_repeat_words` (words covered by a repeated n-gram).
    A null text counts as empty, and so fails. Other columns are ignored.
    """
    texts = documents.select(
        "doc_id", host.alias("host"), F.coalesce("text", F.lit("")).alias("text")
    )
    split_texts = texts.withColumns(
        {
            "words": words("text"),
            "lines": F.filter(
                F.split("text", "\n"), lambda line: line.rlike(WORD_PATTERN)
            ),
        }
    )
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": F.regexp_count("text", F.lit(SYMBOL_PATTERN)),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(F.col("words"), rules.window_words),
    }
    metrics = split_texts.select(
        "doc_id", "host", *(n.cast("long").alias(name) for name, n in counts.items())
    )
    is_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    return metrics.withColumn(
        "base_failed", (F.col("n_words") < rules.min_words) | is_repetitive
    )


def evaluate_host_quality(
    metrics: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return `n_documents`, `n_failed`, the posterior mean `host_rate` and `host_blocked` per `host`."""
    by_host = metrics.where("host IS NOT NULL").groupBy("host")
    hosts = materialize(
        by_host.agg(
            F.count("*").alias("n_documents"),
            F.count_if("base_failed").alias("n_failed"),
        )
    )
    mean, strength = _fit_beta_prior(hosts)
    rate = (F.col("n_failed") + mean * strength) / (F.col("n_documents") + strength)
    return hosts.withColumns(
        {"host_rate": rate, "host_blocked": rate > rules.max_host_rate}
    )


def _fit_beta_prior(hosts: DataFrame) -> tuple[float, float]:
    """Estimate the prior mean and strength (alpha + beta) of host failure rates by the method of moments.

    Hosts are weighted equally, so a very large one does not dominate the prior. Sampling variance
    is subtracted from the variance of the observed rates.
    """
    mean, variance, mean_inverse_count = hosts.selectExpr(
        "avg(n_failed / n_documents)",
        "var_samp(n_failed / n_documents)",
        "avg(1 / n_documents)",
    ).first()
    min_strength, max_strength = PRIOR_STRENGTH_RANGE
    if variance is None or mean_inverse_count == 1 or mean in (0, 1):
        return mean or 0.0, min_strength
    correlation = (variance / (mean * (1 - mean)) - mean_inverse_count) / (
        1 - mean_inverse_count
    )
    return mean, max(1 / max(correlation, 1 / (max_strength + 1)) - 1, min_strength)


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Pass `value` to `func` as a lambda variable, so array functions do not recompute it per element."""
    return F.transform(F.array(value), func)[0]


def _count_repeated_words(words: Column, ngram_size: int) -> Column:
    """Count the words covered by an n-gram of `ngram_size` words that occurs at least twice.

    Sorting makes duplicate n-grams adjacent. The sort is skipped if all n-gram hashes are distinct.
    """
    n_ngrams = F.size(words) - (ngram_size - 1)
    starts = F.sequence(F.lit(0), n_ngrams - 1)

    def get_ngram(start: Column) -> list[Column]:
        return [F.get(words, start + offset) for offset in range(ngram_size)]

    def build_entry(start: Column) -> Column:
        key = F.xxhash64(*get_ngram(start))
        text = F.concat_ws(" ", *get_ngram(start))
        return F.struct(key.alias("key"), text.alias("text"), start.alias("start"))

    def find_repeated_starts(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            return entry["text"].isin(
                F.get(sorted_entries, index - 1)["text"],
                F.get(sorted_entries, index + 1)["text"],
            )

        return F.sort_array(F.filter(sorted_entries, is_duplicate)["start"])

    def count_covered_words(positions: Column) -> Column:
        increments = F.transform(
            positions,
            lambda start, i: F.least(
                start - F.get(positions, i - 1), F.lit(ngram_size)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    hashes = F.transform(starts, lambda start: F.xxhash64(*get_ngram(start)))
    n_repeated = _bind_once(
        _bind_once(
            F.sort_array(F.transform(starts, build_entry)), find_repeated_starts
        ),
        count_covered_words,
    )
    return (
        F.when(n_ngrams < 2, 0)
        .when(F.size(F.array_distinct(hashes)) == n_ngrams, 0)
        .otherwise(n_repeated)
    )
