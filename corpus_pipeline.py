"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one. All stages except the last preserve their input
columns. Null text is treated as empty, and every stage accepts an empty DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm import jobs, mixing, packing, simhash, substrings, toxicity
from shelfcast.runtime import resolve_work_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the labels in `sf_dir` and drop the documents it flags as toxic."""
    return toxicity.drop_toxic(
        docs, jobs.train_toxicity_model(docs, jobs.read_table(spark, sf_dir, "labels"))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster."""
    return simhash.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove spans that appear in an earlier document, and drop documents that lose every word.

    `n_chars` is updated to match the deduplicated text.
    """
    metadata = F.struct("*").withField("text", F.lit("")).alias("others")
    deduped_df = substrings.remove_repeated_spans(
        docs.select("doc_id", "text", metadata)
    )
    row = F.col("others").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars", F.expr("if(n_removed = 0, others.n_chars, length(text))")
        )
    return (
        deduped_df.where("n_removed = 0 OR n_removed < n_words")
        .select(row.alias("row"))
        .select("row.*")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights. A document sampled twice yields two rows with the same id."""
    return mixing.apply_mix(
        docs, mixing.plan_mix(docs, mixing.cyclic_weights(jobs.SOURCE_WEIGHT_CYCLE))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, and return packed segments with token ids and a checksum."""
    return packing.pack_documents(docs, jobs.load_word_tokenizer_config()).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, *, work_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, writing each output to a new table in `work_dir`."""
    output_dir = resolve_work_dir(spark, work_dir)
    docs = jobs.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs
