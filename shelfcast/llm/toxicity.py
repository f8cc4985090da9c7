"""A toxicity classifier that applies a linear softmax layer to mean-pooled subword embeddings.

Subwords are a word's character n-grams, with the surrounding spaces as boundary markers
(Bojanowski et al., 2017), so a misspelling unseen in training shares most of its subwords with the
intended word. Spark extracts and counts the subwords. The embeddings and softmax layer are then
trained jointly in NumPy, on at most `max_examples` sparse rows of at most `vocabulary_size` entries.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.text import (
    HASH_MULTIPLIER,
    SPACE,
    normalize_texts,
    iter_chunks,
    to_utf8_bytes,
)
from shelfcast.runtime import materialize

SUBWORD_LENGTHS = range(3, 7)
# Smooth each bag with this many zero vectors so a single subword cannot dominate a very short text.
NEUTRAL_SUBWORDS = 500
BUCKET_BITS = 22
CHUNK_BYTES = 1 << 17
EXAMPLES_PER_TASK = 2500


@dataclass(frozen=True)
class ToxicitySettings:
    """Training hyperparameters for the classifier.

    `max_examples` caps the number of labelled documents used, sampled by a hash of the id.
    The `vocabulary_size` most informative subwords get an embedding of size `dimensions`, and all
    others map to the zero vector. `shrinkage` is the L2 regularization strength.
    """

    max_examples: int = 20_000
    vocabulary_size: int = 2048
    dimensions: int = 16
    steps: int = 200
    learning_rate: float = 0.3
    shrinkage: float = 2e-8
    seed: int = 0


class SubwordBags(NamedTuple):
    """Sparse COO matrix: vocabulary entry `subword[i]` has relative frequency `share[i]` in `text[i]`."""

    text: np.ndarray
    subword: np.ndarray
    share: np.ndarray


@dataclass(frozen=True)
class Vocabulary:
    """The hash buckets of the subwords that have an embedding."""

    buckets: np.ndarray

    @cached_property
    def _known(self) -> np.ndarray:
        in_vocab = np.zeros(1 << BUCKET_BITS, bool)
        in_vocab[self.buckets] = True
        return in_vocab

    def bags(self, texts: Sequence[bytes]) -> SubwordBags:
        """Return the smoothed frequencies of each text's in-vocabulary subwords, ordered by text index."""
        text_idx, bucket = _hash_subwords(texts)
        totals = np.bincount(text_idx, minlength=len(texts)) + NEUTRAL_SUBWORDS
        in_vocab = self._known[bucket]
        packed_keys, counts = np.unique(
            text_idx[in_vocab] << BUCKET_BITS | bucket[in_vocab], return_counts=True
        )
        text_idx, bucket = np.divmod(packed_keys, 1 << BUCKET_BITS)
        return SubwordBags(
            text_idx, np.searchsorted(self.buckets, bucket), counts / totals[text_idx]
        )


@dataclass(frozen=True)
class ToxicityModel:
    """Subword embeddings plus the weights and bias of a two-class (clean, toxic) softmax layer."""

    vocabulary: Vocabulary
    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def probabilities(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return the probability that each text is toxic."""
        text_idx, subword_idx, frequencies = self.vocabulary.bags(texts)
        mean_embeddings = _sparse_product(
            text_idx, subword_idx, frequencies, self.embeddings, len(texts)
        )
        return _softmax(mean_embeddings @ self.weights + self.bias)[:, 1]


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    settings: ToxicitySettings = ToxicitySettings(),
) -> ToxicityModel:
    """Train on the full text of the documents that appear in `labels` (`doc_id`, `toxic` 0 or 1).

    Null labels and ids are ignored, and a document with several labels is toxic if any of them is.
    Identical texts are deduplicated. If the training set has only one class, the model always
    predicts that class. If it is empty, the model always predicts clean.
    """
    examples = _select_training_examples(documents, labels, settings)
    vocabulary = _select_vocabulary(examples, settings.vocabulary_size)
    schema = "key long, toxic int, subwords array<int>, shares array<float>"
    rows = (
        examples.mapInArrow(partial(_vectorize_batches, vocabulary), schema)
        .toArrow()
        .sort_by("key")
    )
    bags = SubwordBags(
        np.repeat(
            np.arange(len(rows)), pc.list_value_length(rows["subwords"]).to_numpy()
        ),
        pc.list_flatten(rows["subwords"]).to_numpy().astype(np.intp),
        pc.list_flatten(rows["shares"]).to_numpy(),
    )
    return _train(vocabulary, bags, rows["toxic"].to_numpy(), settings)


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.3
) -> DataFrame:
    """Add or replace `score` (0 to 1) and `predicted` (1 if the score is at least `threshold`).

    Scoring uses only the `text` column, without truncation. Null texts and texts without words
    are scored from the bias alone. Duplicate rows are preserved and get identical scores.
    """
    scored = documents.withColumn(
        "score", _make_scoring_udf(model)(to_utf8_bytes("text"))
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.3
) -> DataFrame:
    """Return the rows whose toxicity score is below `threshold`, with their columns unchanged."""
    return documents.where(_make_scoring_udf(model)(to_utf8_bytes("text")) < threshold)


def _make_scoring_udf(model: ToxicityModel):
    @F.arrow_udf("double")
    def toxicity(texts: pa.Array) -> pa.Array:
        scores = np.empty(len(texts))
        for chunk in iter_chunks(texts, CHUNK_BYTES):
            scores[chunk] = model.probabilities(texts[chunk].to_pylist())
        return pa.array(scores)

    return toxicity


def _hash_subwords(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash bucket of every subword occurrence."""
    code_points, starts = normalize_texts(texts, categories="LMNS", margin=1)
    char_to_text = np.repeat(np.arange(len(texts)), np.diff(starts))
    hashes = code_points * HASH_MULTIPLIER
    within_word = np.ones(len(code_points), bool)
    text_indices, buckets = [], []
    for length in range(2, SUBWORD_LENGTHS.stop):
        last_chars = code_points[length - 1 :]
        hashes = (hashes[: len(last_chars)] + last_chars) * HASH_MULTIPLIER
        within_word = within_word[: len(last_chars)]
        if length in SUBWORD_LENGTHS:
            subword_starts = np.flatnonzero(within_word)
            text_indices.append(char_to_text[subword_starts])
            buckets.append(hashes[subword_starts] >> np.uint64(64 - BUCKET_BITS))
        within_word = within_word & (last_chars != SPACE)
    return np.concatenate(text_indices), np.concatenate(buckets).view(np.int64)


def _select_training_examples(
    documents: DataFrame, labels: DataFrame, settings: ToxicitySettings
) -> DataFrame:
    """Sample labelled documents and return their distinct texts with a `toxic` label and a sort `key`."""
    doc_labels = (
        labels.where("toxic IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.expr("int(max(toxic) > 0) AS toxic"))
    )
    matched_labels = doc_labels.join(documents.select("doc_id"), "doc_id", "semi")
    sampled = matched_labels.orderBy(F.xxhash64("doc_id", F.lit(settings.seed))).limit(
        settings.max_examples
    )
    texts = documents.select("doc_id", to_utf8_bytes("text").alias("text")).join(
        F.broadcast(sampled), "doc_id"
    )
    deduplicated_docs = texts.groupBy("doc_id", "toxic").agg(
        F.max("text").alias("text")
    )
    distinct_texts = deduplicated_docs.groupBy("text").agg(
        F.max("toxic").alias("toxic")
    )
    n_partitions = settings.max_examples // EXAMPLES_PER_TASK + 1
    return materialize(
        distinct_texts.withColumn("key", F.xxhash64("text")).repartition(n_partitions)
    )


def _select_vocabulary(examples: DataFrame, size: int) -> Vocabulary:
    """Select the `size` subwords most associated with the label, ranked by a G-test of independence."""
    toxic_rate = examples.selectExpr(
        "(count_if(toxic = 1) + 1) / (count(*) + 2)"
    ).first()[0]
    counts = examples.mapInArrow(
        _count_document_frequencies, "bucket long, clean int, toxic int"
    ).groupBy("bucket")
    counts = counts.agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))

    def build_g_term(label: str, rate: float) -> str:
        return (
            f"if({label} = 0, 0, {label} * ln({label} / ((clean + toxic) * {rate}D)))"
        )

    g_score = F.expr(
        f"{build_g_term('toxic', toxic_rate)} + {build_g_term('clean', 1 - toxic_rate)}"
    )
    top_buckets = counts.orderBy(g_score.desc(), "bucket").limit(size).select("bucket")
    return Vocabulary(
        np.array(sorted(row.bucket for row in top_buckets.collect()), np.int64)
    )


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count the clean and toxic texts in a partition that contain each subword."""
    counts = np.zeros((2, 1 << BUCKET_BITS), np.int32)
    for batch in batches:
        for chunk in iter_chunks(batch["text"], CHUNK_BYTES):
            text_idx, bucket = _hash_subwords(batch["text"][chunk].to_pylist())
            packed_keys, _ = np.unique(
                text_idx << BUCKET_BITS | bucket, return_counts=True
            )
            text_idx, bucket = np.divmod(packed_keys, 1 << BUCKET_BITS)
            flat_idx = (
                batch["toxic"][chunk].to_numpy()[text_idx] << BUCKET_BITS | bucket
            )
            np.add.at(counts.ravel(), flat_idx, np.int32(1))
    seen = np.flatnonzero(counts.any(axis=0))
    yield pa.record_batch(
        [seen, counts[0, seen], counts[1, seen]], ["bucket", "clean", "toxic"]
    )


def _vectorize_batches(
    vocabulary: Vocabulary, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in iter_chunks(batch["text"], CHUNK_BYTES):
            rows = batch[chunk]
            text_idx, subword_idx, frequencies = vocabulary.bags(
                rows["text"].to_pylist()
            )
            offsets = np.searchsorted(text_idx, np.arange(len(rows) + 1))
            yield pa.record_batch(
                {
                    "key": rows["key"],
                    "toxic": rows["toxic"],
                    "subwords": pa.ListArray.from_arrays(
                        offsets, subword_idx.astype(np.int32)
                    ),
                    "shares": pa.ListArray.from_arrays(
                        offsets, frequencies.astype(np.float32)
                    ),
                }
            )


def _sparse_product(
    rows: np.ndarray,
    columns: np.ndarray,
    values: np.ndarray,
    dense: np.ndarray,
    n_rows: int,
) -> np.ndarray:
    return np.stack(
        [
            np.bincount(rows, values * dense_col[columns], n_rows)
            for dense_col in dense.T
        ],
        axis=1,
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _embedding_update_scales(
    bags: SubwordBags, targets: np.ndarray, n_subwords: int
) -> np.ndarray:
    """Return an update scale of at most 1 per embedding, highest for subwords seen in only one class.

    Uses the log-count ratio of Wang and Manning (2012) as a prior. This stops a benign subword
    from learning an embedding large enough to classify a very short text as toxic on its own.
    """
    class_priors = (targets.sum(axis=0) + 1) / (len(targets) + 2)
    doc_frequencies = _sparse_product(
        bags.subword, bags.text, np.ones(len(bags.text)), targets, n_subwords
    )
    ratios = np.diff(np.log(doc_frequencies / class_priors + 2)) ** 2 + 1e-3
    return ratios / ratios.max(initial=1e-3)


def _train(
    vocabulary: Vocabulary,
    bags: SubwordBags,
    labels: np.ndarray,
    settings: ToxicitySettings,
) -> ToxicityModel:
    """Jointly fit the embeddings, weights and bias by minimizing cross-entropy with full-batch Adam."""
    embeddings = np.zeros((len(vocabulary.buckets), settings.dimensions))
    weights = np.random.default_rng(settings.seed).normal(size=(settings.dimensions, 2))
    targets = np.eye(2)[labels]
    bias = np.log(targets.sum(axis=0) + (0.9, 0.1))
    update_scales = _embedding_update_scales(bags, targets, len(embeddings))
    parameters = (embeddings, weights, bias)
    moments = [(np.zeros_like(param), np.zeros_like(param)) for param in parameters]
    for step in range(1, settings.steps + 1 if targets.any(axis=0).all() else 0):
        # Mean pooling is linear, so the embeddings can be projected down to two columns first.
        logits = _sparse_product(
            bags.text, bags.subword, bags.share, embeddings @ weights, len(labels)
        )
        logit_grads = (_softmax(logits + bias) - targets) / len(labels)
        subword_grads = _sparse_product(
            bags.subword, bags.text, bags.share, logit_grads, len(embeddings)
        )
        gradients = (
            subword_grads @ weights.T
            + settings.shrinkage * embeddings / update_scales**2,
            embeddings.T @ subword_grads + settings.shrinkage * weights,
            logit_grads.sum(axis=0),
        )
        for param, grad, (exp_avg, exp_avg_sq), lr_scale in zip(
            parameters, gradients, moments, (update_scales, 1, 1)
        ):
            exp_avg += 0.1 * (grad - exp_avg)
            exp_avg_sq += 0.01 * (grad**2 - exp_avg_sq)
            denominator = np.sqrt(exp_avg_sq / (1 - 0.99**step)) + 1e-12
            param -= (
                settings.learning_rate
                * lr_scale
                * exp_avg
                / (1 - 0.9**step)
                / denominator
            )
    return ToxicityModel(vocabulary, embeddings, weights, bias)
