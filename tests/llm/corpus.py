"""Helpers for building small test corpora from synthetic words."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.builders import frame

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "Two WORDS",
    "É é\x1c\x00 ÀB 抹茶 🍋",
    "same " * 40,
]


def make_random_text(
    seed: int, n_words: int, alphabet: str = "abdeghiklmnoprstu"
) -> str:
    """Generate `n_words` random words, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(n_words)
    )


def words_of(text: str | None) -> list[str]:
    """Split `text` into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_documents(
    spark: SparkSession, rows: Iterable[tuple], conflicting_columns: Sequence[str] = ()
) -> DataFrame:
    """Build a three-partition DataFrame of `doc_id`, `text` and a string column per conflicting name."""
    return with_conflicting_columns(
        frame(spark, "doc_id long, text string", list(rows)), conflicting_columns
    )


def with_conflicting_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Add columns that may collide with an operator's own, and repartition into three partitions."""
    return df.select("*", *(F.lit("clash").alias(name) for name in names)).repartition(
        3
    )


def find_component_roots(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return {node: min(members) for node, members in components.items()}
