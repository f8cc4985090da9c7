"""Jobs that run each corpus operator on a full input table with production settings."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm import (
    language,
    mixing,
    packing,
    quality,
    search,
    simhash,
    substrings,
    toxicity,
    urls,
    warc,
)
from shelfcast.llm.text import words
from shelfcast.llm.tokens import TokenizerConfig
from shelfcast.runtime import resolve_work_dir

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
SOURCE_WEIGHT_CYCLE = (5, 2, 1)
QUERY_SAMPLE_INTERVAL = 100
# Each rule is a (host, path, verdict) tuple.
URL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table `<name>.parquet` from `folder`."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def load_word_tokenizer_config(tokenizer_dir: str | None = None) -> TokenizerConfig:
    """Load the word-level tokenizer config from `tokenizer_dir`, which defaults to `$TOKENIZER_DIR`."""
    path = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return TokenizerConfig.from_file(path, END_OF_DOCUMENT_ID, by_word=True)


def train_toxicity_model(
    documents: DataFrame, labels: DataFrame
) -> toxicity.ToxicityModel:
    """Train a toxicity classifier, excluding the labels of the 25% holdout set."""
    return toxicity.fit_toxicity_model(documents, labels.where(~_is_toxicity_holdout()))


def simhash_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose SimHash fingerprints (3-word shingles) are within Hamming distance 3."""
    clusters_df = simhash.cluster_near_duplicates(
        read_table(spark, data_dir, "documents")
    )
    return clusters_df.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity and flag those in the holdout set."""
    documents = read_table(spark, data_dir, "documents")
    model = train_toxicity_model(documents, read_table(spark, data_dir, "labels"))
    scored_df = toxicity.score_toxicity(documents, model)
    return scored_df.select(
        "doc_id", _is_toxicity_holdout().alias("held_out"), "score", "predicted"
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 2048-token sequences and return each segment with a token id checksum."""
    segments_df = packing.pack_documents(
        read_table(spark, data_dir, "documents"),
        load_word_tokenizer_config(tokenizer_dir),
    )
    return segments_df.selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def host_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate document quality by length, repetition and host failure rate, using `source` as the host."""
    quality_df = quality.evaluate_document_quality(
        read_table(spark, data_dir, "documents"), host=F.col("source")
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return quality_df.select("doc_id", *count_cols, "base_failed", "kept", "host_rate")


def warc_round_trip(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC, read them back through the capture index and return the record metadata."""
    pages = read_table(spark, data_dir, "pages")
    archive_dir = resolve_work_dir(spark, work_dir)
    warc.write_archive(pages, archive_dir)
    return warc.read_urls(pages, archive_dir).selectExpr(
        "page_id",
        "bigint(length(payload)) AS payload_bytes",
        "sha1(payload) AS payload_digest",
        "record_type",
        "refers_to",
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 10 nearest neighbours of every 100th embedding by quantized inner product, excluding itself."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", search.quantize("embedding").alias("vector"))
    return search.top_k(
        vectors.where(F.col("vec_id") % QUERY_SAMPLE_INTERVAL == 0), vectors
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply URL allow/block rules to every page, propagating blocks along redirects and canonical links."""
    rules = spark.createDataFrame(
        list(URL_RULES), "host string, path string, verdict string"
    )
    verdicts_df = urls.filter_urls(read_table(spark, data_dir, "pages"), rules)
    return verdicts_df.select(
        "page_id", "host", "path", "rule", "verdict", "blocked_by"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, holding out 20% of them from training."""
    documents = read_table(spark, data_dir, "documents")
    is_holdout = _fold_id(5) == 0
    scored_df = language.identify_languages(
        documents, language.fit_language_models(documents.where(~is_holdout))
    )
    return scored_df.select(
        "doc_id",
        is_holdout.alias("held_out"),
        "lang_pred",
        "score",
        "cross_entropy",
        "rejected",
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word spans that also appear in an earlier document, and hash the remaining words."""
    deduped_df = substrings.remove_repeated_spans(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    text_hash = F.sha2(F.array_join(words("text"), " "), 256)
    return deduped_df.select(
        "doc_id", "n_words", "n_removed", text_hash.alias("kept_sha256")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a mix of 150% of the corpus, with sources weighted 5, 2, 1 cyclically and repeated at most twice."""
    plan_df = mixing.plan_mix(
        read_table(spark, data_dir, "documents"),
        mixing.cyclic_weights(SOURCE_WEIGHT_CYCLE),
    )
    return plan_df.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def _fold_id(n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_folds


def _is_toxicity_holdout() -> Column:
    return _fold_id(4) == 2
