"""Word- and character-level text utilities for Spark columns and for NumPy arrays within tasks."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Matches the behaviour of `bytes.split()`, so Spark and Python split text into the same words.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SPACE = ord(" ")
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
ROW_OVERHEAD_BYTES = 64
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20


def words(text: str | Column) -> Column:
    """Split text into words on ASCII whitespace. Null text yields an empty array."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN), 0)


def to_utf8_bytes(text: str | Column) -> Column:
    """Cast text to UTF-8 bytes, treating null as an empty string."""
    return F.coalesce(text, F.lit("")).cast("binary")


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Lower the session's Arrow batch size unless it is already configured, and return `df` unchanged.

    With Spark's default, batches of wide rows can reach 64 MB, and the JVM and Python each hold
    several copies.
    """
    if df.sparkSession.conf.get(BATCH_BYTES_SETTING, None) is None:
        df.sparkSession.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)
    return df


def estimate_shard_count(documents: DataFrame, shard_bytes: int) -> int:
    """Estimate the number of shards of about `shard_bytes` needed to hold all texts."""
    total_bytes = documents.select(
        F.sum(F.length(to_utf8_bytes("text")) + ROW_OVERHEAD_BYTES)
    ).first()[0]
    return (total_bytes or 0) // shard_bytes + 1


def iter_runs(keys: np.ndarray) -> Iterator[slice]:
    """Yield a slice for each run of consecutive equal values in `keys`."""
    if len(keys):
        boundaries = np.flatnonzero(keys[1:] != keys[:-1]) + 1
        yield from (
            slice(start, end)
            for start, end in pairwise([0, *boundaries.tolist(), len(keys)])
        )


def iter_chunks(texts: pa.Array, chunk_bytes: int) -> Iterator[slice]:
    """Slice a batch into chunks of whole texts, each exceeding `chunk_bytes` by at most one text."""
    return iter_runs(
        np.cumsum(pc.binary_length(texts).to_numpy() + ROW_OVERHEAD_BYTES)
        // chunk_bytes
    )


class NormalizedTexts(NamedTuple):
    """Concatenated code points of normalized texts. Text i is `points[starts[i]:starts[i + 1]]`."""

    points: np.ndarray
    starts: np.ndarray


def normalize_texts(
    texts: Sequence[bytes], categories: str, margin: int
) -> NormalizedTexts:
    """Lowercase characters in the given Unicode `categories` and collapse runs of others to one space.

    Each text is left-padded with `margin` spaces and has one space after its last word.
    """
    padded = [" " * margin + text.decode(errors="replace") + " " for text in texts]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    translation_table = np.full(code_points.max() + 1, SPACE, np.uint32)
    for code_point in np.flatnonzero(np.bincount(code_points)):
        if unicodedata.category(chr(code_point))[0] in categories:
            translation_table[code_point] = ord(chr(code_point).lower()[0])
    code_points = translation_table[code_points]

    # Temporarily mark the padding with zeros so it is preserved when spaces are collapsed.
    starts = np.cumsum([0, *map(len, padded[:-1])])
    code_points[starts[:, None] + np.arange(margin)] = 0
    code_points = code_points[
        (code_points != SPACE) | (np.roll(code_points, 1) > SPACE)
    ]
    padding_indices = np.flatnonzero(code_points == 0)
    code_points[padding_indices] = SPACE
    return NormalizedTexts(
        code_points, np.append(padding_indices[::margin], len(code_points))
    )
