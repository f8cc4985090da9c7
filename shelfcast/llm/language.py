"""Language identification with an interpolated Kneser-Ney character model per language.

Spark counts the n-grams of all labelled texts and derives the lower orders from them. Each model
is stored as sorted arrays of n-gram hashes. The predicted language is the one with the lowest
cross-entropy per character. A held-out set of labelled texts calibrates both the confidence score
and the cross-entropy threshold above which a text is rejected as an unknown language.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm.text import (
    HASH_MULTIPLIER,
    normalize_texts,
    iter_runs,
    iter_chunks,
    to_utf8_bytes,
)
from shelfcast.runtime import materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 10_000
ALPHABET_SIZE = 1 << 16
CHUNK_BYTES = 1 << 20
SHARPNESS_CHOICES = (0.5, 1.0, 2.0, 4.0, 8.0, 16.0)
_LETTER = r"\p{L}"


@dataclass(frozen=True)
class LanguageSettings:
    """Training and calibration settings for the language models.

    `max_ngrams` caps the total size of all models. Every n-gram is counted, but above the cap the
    rarest are pruned and their probability mass moves to the back-off weight of their context.
    One text in `calibration_one_in` is held out for calibration, and thresholds are set to reject
    `rejection_rate` of those. Rejection is disabled for a language with fewer than
    `min_calibration_texts` held-out texts.
    """

    order: int = 4
    max_ngrams: int = 2_000_000
    calibration_one_in: int = 10
    rejection_rate: float = 0.01
    min_calibration_texts: int = 20


class HashArray(NamedTuple):
    """A hash-to-value lookup table stored as parallel arrays, sorted by ascending hash."""

    hashes: np.ndarray
    values: np.ndarray

    def get(self, keys: np.ndarray, default: float) -> np.ndarray:
        """Look up the hashes in `keys` by binary search, returning `default` for missing ones."""
        if not len(self.hashes):
            return np.full(len(keys), default)
        indices = np.minimum(np.searchsorted(self.hashes, keys), len(self.hashes) - 1)
        return np.where(self.hashes[indices] == keys, self.values[indices], default)


class Level(NamedTuple):
    """One order of a model: P(c | context) = discounted[context c] + backoff[context] * P(c | shorter)."""

    discounted: HashArray
    backoff: HashArray


@dataclass(frozen=True)
class LanguageModels:
    """The n-gram levels (from order 1 up) and cross-entropy threshold of each language in `names`."""

    order: int
    names: list[str]
    levels: list[list[Level]]
    limits: list[float]
    sharpness: float = 1.0

    def probabilities(self, ngrams: np.ndarray) -> np.ndarray:
        """Return P(last code point | preceding code points) for each language and n-gram."""
        result = np.full((len(self.names), len(ngrams)), 1 / ALPHABET_SIZE)
        for length in range(1, self.order + 1):
            suffixes, suffix_indices = np.unique(
                _hash_ngrams(ngrams[:, -length:]), return_inverse=True
            )
            contexts, context_indices = np.unique(
                _hash_ngrams(ngrams[:, -length:-1]), return_inverse=True
            )
            for probability, levels in zip(result, self.levels):
                probability *= levels[length - 1].backoff.get(contexts, 1.0)[
                    context_indices
                ]
                probability += levels[length - 1].discounted.get(suffixes, 0.0)[
                    suffix_indices
                ]
        return result

    def cross_entropies(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return bits per character for each text and language. Each distinct n-gram is looked up once."""
        ngrams, ngram_indices, text_indices = _distinct_ngrams(texts, self.order)
        totals = [
            np.bincount(text_indices, bits[ngram_indices], len(texts))
            for bits in -np.log2(self.probabilities(ngrams))
        ]
        lengths = np.maximum(np.bincount(text_indices, minlength=len(texts)), 1)
        return (np.reshape(totals, (len(self.names), len(texts))) / lengths).T


def fit_language_models(
    labelled: DataFrame, settings: LanguageSettings = LanguageSettings()
) -> LanguageModels:
    """Fit a model for each `lang` on full texts. Rows with no language or no letters are ignored.

    The calibration split uses a hash of the text, so duplicates land in the same split. A language
    with only calibration texts is trained on them instead. Duplicate rows are each counted.
    """
    if settings.order < 2:
        raise ValueError("The order must be at least 2")
    valid_rows = labelled.where(
        F.col("lang").isNotNull() & F.col("text").rlike(_LETTER)
    )
    texts = valid_rows.select("lang", to_utf8_bytes("text").alias("text"))
    is_holdout = F.pmod(F.xxhash64("text"), F.lit(settings.calibration_one_in)) == 0
    languages = texts.groupBy("lang").agg(F.bool_and(is_holdout).alias("scarce"))
    language_rows = languages.limit(MAX_LANGUAGES + 1).collect()
    if len(language_rows) > MAX_LANGUAGES:
        raise ValueError(f"`lang` has more than {MAX_LANGUAGES} values")
    names = sorted(row.lang for row in language_rows)
    if not names:
        return LanguageModels(settings.order, [], [], [])
    is_holdout &= ~F.col("lang").isin([row.lang for row in language_rows if row.scarce])

    max_per_level = settings.max_ngrams // (len(names) * settings.order)
    counts = _kneser_ney_counts(texts.where(~is_holdout), settings.order)
    ngram_table = _discount_ngrams(counts, max_per_level).toArrow()
    levels = [
        [
            _build_ngram_level(ngram_table.filter(pc.field("lang") == name), length)
            for length in range(1, settings.order + 1)
        ]
        for name in names
    ]
    models = LanguageModels(settings.order, names, levels, [math.inf] * len(names))
    return _calibrate(models, texts.where(is_holdout), settings)


def identify_languages(documents: DataFrame, models: LanguageModels) -> DataFrame:
    """Add or replace `lang_pred`, its confidence `score`, its `cross_entropy` and `rejected`.

    Only `text` is read, without truncation. A rejected text keeps its closest language, so callers
    can decide how to handle it. If the text is null or has no letters, or no models were fitted,
    the row is labelled `und` with score 0 and rejected. Ties go to the first language by name.
    Duplicate rows are preserved and get the same prediction.
    """
    is_scorable = F.col("text").rlike(_LETTER) & F.lit(bool(models.names))
    scored = documents.withColumn(
        "cross_entropy",
        F.when(is_scorable, _cross_entropies(models, to_utf8_bytes("text"))),
    )
    entropies = F.col("cross_entropy")
    min_entropy = F.array_min(entropies)
    best_index = F.array_position(entropies, min_entropy).cast("int") - 1
    predictions = scored.withColumns(
        {
            "lang_pred": F.coalesce(
                F.get(F.lit(models.names), best_index), F.lit(UNDETERMINED)
            ),
            "score": F.coalesce(
                1
                / _inverse_softmax_probability(
                    entropies, min_entropy, models.sharpness
                ),
                F.lit(0.0),
            ),
            "rejected": F.coalesce(
                min_entropy > F.get(F.lit(models.limits), best_index), F.lit(True)
            ),
        }
    )
    return predictions.withColumn("cross_entropy", min_entropy)


def _hash_ngrams(ngrams: np.ndarray) -> np.ndarray:
    hashes = np.zeros(len(ngrams), np.uint64)
    for code_points in ngrams.T:
        hashes += code_points
        hashes *= HASH_MULTIPLIER
    return hashes


def _distinct_ngrams(
    texts: Sequence[bytes], order: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct n-grams as rows of code points, and each character's n-gram and text index."""
    code_points, starts = normalize_texts(texts, categories="LM", margin=order - 1)
    windows = np.lib.stride_tricks.sliding_window_view(
        np.append(code_points, code_points[:1]), order
    )
    text_indices = np.repeat(np.arange(len(texts)), np.diff(starts) - (order - 1))
    positions = np.arange(len(text_indices)) + text_indices * (order - 1)
    encoded = pa.array(_hash_ngrams(windows)[positions]).dictionary_encode()
    ngram_indices = encoded.indices.to_numpy().astype(np.intp)
    distinct_positions = np.empty(len(encoded.dictionary), np.intp)
    distinct_positions[ngram_indices] = positions
    return windows[distinct_positions], ngram_indices, text_indices


def _count_ngrams(
    order: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sort_indices = pc.sort_indices(batch["lang"])
        names = batch["lang"].take(sort_indices)
        for language_run in iter_runs(names.to_numpy(zero_copy_only=False)):
            texts = batch["text"].take(sort_indices[language_run])
            partial_counts = []
            for chunk in iter_chunks(texts, CHUNK_BYTES):
                ngrams, ngram_indices, _ = _distinct_ngrams(
                    texts[chunk].to_pylist(), order
                )
                strings = pa.array(ngrams.view(f"U{order}").ravel(), pa.string())
                partial_counts.append(
                    pa.table({"gram": strings, "n": np.bincount(ngram_indices)})
                )
            totals = (
                pa.concat_tables(partial_counts)
                .group_by("gram", use_threads=False)
                .aggregate([("n", "sum")])
            )
            lang_column = pa.repeat(names[language_run.start], len(totals))
            yield from pa.table(
                {"lang": lang_column, "gram": totals["gram"], "n": totals["n_sum"]}
            ).to_batches()


def _kneser_ney_counts(texts: DataFrame, order: int) -> DataFrame:
    """Compute `n` per `lang` and `gram`: raw counts at the highest order, continuation counts below it."""
    partial_counts = texts.mapInArrow(
        partial(_count_ngrams, order), "lang string, gram string, n long"
    )
    top_order_counts = materialize(
        partial_counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    )
    suffixes = top_order_counts.selectExpr(
        "lang", f"explode(transform(sequence(2, {order}), n -> right(gram, n))) AS gram"
    )
    by_suffix = suffixes.distinct().groupBy("lang", F.expr("substr(gram, 2) AS gram"))
    continuation_counts = by_suffix.agg(F.count("*").alias("n"))
    return materialize(top_order_counts.unionByName(continuation_counts))


def _discount_ngrams(counts: DataFrame, max_per_level: int) -> DataFrame:
    """Return the discounted `probability` of at most `max_per_level` n-grams per language and `length`."""
    counts = counts.withColumns(
        {"length": F.length("gram"), "band": F.floor(4 * F.log2("n"))}
    )
    bands = counts.groupBy("lang", "length", "band").agg(
        F.count("*").alias("grams"), F.min("n").alias("n")
    )
    cumulative_ngrams = F.sum("grams").over(
        Window.partitionBy("lang", "length").orderBy(F.desc("band"))
    )
    n1, n2 = (
        F.sum(F.when(F.col("n") == n, F.col("grams")).otherwise(0)) + 1 for n in (1, 2)
    )
    levels = (
        bands.withColumn("fits", cumulative_ngrams <= max_per_level)
        .groupBy("lang", "length")
        .agg(
            (n1 / (n1 + 2 * n2)).alias("discount"),
            F.expr("min(n) FILTER (WHERE fits) AS least"),
        )
    )
    # Window partitions are bounded: a context has at most one row per character of the alphabet.
    context_total = F.sum("n").over(
        Window.partitionBy("lang", F.expr("left(gram, length - 1)"))
    )
    ngram_stats = counts.withColumn("total", context_total).join(
        F.broadcast(levels), ["lang", "length"]
    )
    return ngram_stats.where("n >= least").selectExpr(
        "lang", "length", "gram", "(n - discount) / total AS probability"
    )


def _build_ngram_level(ngram_table: pa.Table, length: int) -> Level:
    rows = ngram_table.filter(pc.field("length") == length)
    ngrams = (
        np.array(rows["gram"].to_pylist(), f"U{length}")
        .view(np.uint32)
        .reshape(-1, length)
    )
    sort_indices = np.argsort(_hash_ngrams(ngrams))
    ngrams = ngrams[sort_indices]
    probabilities = rows["probability"].to_numpy()[sort_indices]
    contexts, context_indices = np.unique(
        _hash_ngrams(ngrams[:, :-1]), return_inverse=True
    )
    backoff_weights = np.maximum(
        1 - np.bincount(context_indices, probabilities), np.finfo(float).eps
    )
    return Level(
        HashArray(_hash_ngrams(ngrams), probabilities),
        HashArray(contexts, backoff_weights),
    )


def _cross_entropies(models: LanguageModels, text: Column) -> Column:
    @F.arrow_udf("array<double>")
    def compute_cross_entropies(texts: pa.Array) -> pa.Array:
        bits = np.empty((len(texts), len(models.names)))
        for chunk in iter_chunks(texts, CHUNK_BYTES):
            bits[chunk] = models.cross_entropies(texts[chunk].to_pylist())
        return pa.ListArray.from_arrays(
            np.arange(len(texts) + 1) * len(models.names), bits.ravel()
        )

    return compute_cross_entropies(text)


def _inverse_softmax_probability(
    entropies: Column, target_entropy: Column, sharpness: float
) -> Column:
    """Return the reciprocal softmax probability of the language with cross-entropy `target_entropy`."""
    return F.aggregate(
        entropies,
        F.lit(0.0),
        lambda acc, bits: acc + F.exp(sharpness * (target_entropy - bits)),
    )


def _calibrate(
    models: LanguageModels, texts: DataFrame, settings: LanguageSettings
) -> LanguageModels:
    """Fit rejection thresholds and sharpness from a held-out cross-entropy histogram with 0.01-bit bins."""
    scored = texts.select(
        "lang", _cross_entropies(models, F.col("text")).alias("entropies")
    )
    label_entropy = F.get(
        "entropies",
        F.array_position(F.lit(models.names), F.col("lang")).cast("int") - 1,
    )
    losses = [
        F.sum(
            F.log(
                _inverse_softmax_probability(
                    F.col("entropies"), label_entropy, sharpness
                )
            )
        ).alias(f"loss_{index}")
        for index, sharpness in enumerate(SHARPNESS_CHOICES)
    ]
    binned = scored.groupBy("lang", (F.ceil(label_entropy * 100) / 100).alias("bits"))
    histogram = (
        binned.agg(F.count("*").alias("texts"), *losses)
        .toArrow()
        .to_pandas()
        .sort_values("bits")
    )
    if histogram.empty:
        return models
    limits = {
        name: float(
            bins["bits"][
                bins["texts"].cumsum() >= (1 - settings.rejection_rate) * total
            ].iloc[0]
        )
        for name, bins in histogram.groupby("lang")
        if (total := bins["texts"].sum()) >= settings.min_calibration_texts
    }
    sharpness = SHARPNESS_CHOICES[
        histogram.filter(like="loss_").sum().round(6).argmin()
    ]
    return replace(
        models,
        limits=[limits.get(name, math.inf) for name in models.names],
        sharpness=sharpness,
    )
