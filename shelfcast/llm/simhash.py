"""Near-duplicate clustering of SimHash fingerprints, using exact tiled comparisons.

Flipping a bit changes the popcount by one, so two fingerprints within Hamming distance `radius`
have total popcounts within `radius`, and all their segment popcounts match in at least one of
`radius + 1` bands. Distinct fingerprints are grouped into tiles by these popcounts. Tile pairs
whose popcounts differ by more than the radius are pruned, and the rest are compared with XOR and
popcount.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.components import connected_components
from shelfcast.llm.text import limit_arrow_batch_size, to_utf8_bytes
from shelfcast.operators.skew import skew_left_join
from shelfcast.runtime import materialize

FINGERPRINT_BITS = 64
SHINGLE_SEED = 42
TILES_PER_PROFILE = 16


def fingerprint(text: str | Column, shingle_words: int = 3) -> Column:
    """Compute a text's SimHash as a long. A bit is set if over half the shingle hashes have it set.

    Only A-Z is lowercased, and every occurrence of a shingle counts. A text with fewer than
    `shingle_words` words forms a single shingle. Null texts and texts without words hash to zero.
    """

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    return simhash(to_utf8_bytes(text))


def cluster_near_duplicates(
    documents: DataFrame,
    *,
    shingle_words: int = 3,
    radius: int = 3,
    tile_size: int = 1024,
) -> DataFrame:
    """Assign each row a `fingerprint` and a `component_id`, the smallest `doc_id` in its cluster.

    Clusters are the connected components of fingerprints within Hamming distance `radius`.
    Texts without words all have fingerprint zero, so they share a cluster. Duplicate rows are
    preserved, null ids are ignored when choosing `component_id`, and only the `doc_id` and `text`
    columns are used.
    """
    fingerprints = limit_arrow_batch_size(documents).select(
        "doc_id", fingerprint("text", shingle_words).alias("fingerprint")
    )
    return cluster_fingerprints(materialize(fingerprints), radius, tile_size)


def drop_near_duplicates(
    documents: DataFrame, *, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Keep the document with the smallest id in each cluster, preserving all columns.

    The result is deduplicated on `doc_id`. Rows with a null id are dropped.
    """
    clusters = cluster_near_duplicates(
        documents, shingle_words=shingle_words, radius=radius
    )
    representative_ids = clusters.where("doc_id = component_id").select("doc_id")
    return documents.join(representative_ids, "doc_id", "semi").dropDuplicates(
        ["doc_id"]
    )


def cluster_fingerprints(
    fingerprints: DataFrame, radius: int, tile_size: int
) -> DataFrame:
    """Add `component_id` to (`doc_id`, `fingerprint`) rows, comparing only distinct fingerprints."""
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    tile_pairs = _candidate_tile_pairs(
        distinct.select("fingerprint"), radius, tile_size
    )
    roots = connected_components(
        tile_pairs.mapInArrow(partial(_compare_tile_pairs, radius), "a long, b long")
    )
    with_roots = distinct.join(roots, F.col("fingerprint") == F.col("node"), "left")
    with_roots = materialize(
        with_roots.selectExpr(
            "fingerprint", "first_id", "coalesce(component, fingerprint) AS root"
        )
    )
    component_ids = with_roots.groupBy("root").agg(
        F.min("first_id").alias("component_id")
    )
    clusters = materialize(
        skew_left_join(with_roots, component_ids, "root").select(
            "fingerprint", "component_id"
        )
    )
    return skew_left_join(fingerprints, clusters, "fingerprint")


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join, zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(SHINGLE_SEED)), np.uint64
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, FINGERPRINT_BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view(np.int64)[0])


def _popcount_profile(band: np.ndarray, target_collision_rate: float) -> Column:
    """Split a band into segments and hash their popcounts into a blocking key.

    Uses the fewest segments for which random fingerprints share a key with probability at most
    `target_collision_rate`. This keeps the number of comparisons per fingerprint roughly constant
    until the segments shrink to single bits.
    """
    for n_segments in range(1, len(band) + 1):
        segments = np.array_split(band, n_segments)
        if (
            math.prod(math.comb(2 * len(s), len(s)) / 4 ** len(s) for s in segments)
            <= target_collision_rate
        ):
            break
    masks = (int(np.bitwise_or.reduce(np.int64(1) << segment)) for segment in segments)
    popcounts = (F.bit_count(F.col("fingerprint").bitwiseAND(mask)) for mask in masks)
    return F.xxhash64(F.lit(int(band[0])), *popcounts)


def _candidate_tile_pairs(
    fingerprints: DataFrame, radius: int, tile_size: int
) -> DataFrame:
    """Return the (`left`, `right`) tile pairs that remain after pruning by popcount."""
    if not 0 <= radius < FINGERPRINT_BITS:
        raise ValueError(
            f"The radius must be from 0 to {FINGERPRINT_BITS - 1}, not {radius}"
        )
    target_rate = TILES_PER_PROFILE * tile_size / max(fingerprints.count(), 1)
    profiles = [
        _popcount_profile(band, target_rate)
        for band in np.array_split(np.arange(FINGERPRINT_BITS), radius + 1)
    ]
    with_cells = fingerprints.select(
        "fingerprint", F.explode(F.array(*profiles)).alias("profile")
    ).selectExpr(
        "fingerprint", "struct(profile, bit_count(fingerprint) AS ones) AS cell"
    )
    tile_counts = materialize(
        with_cells.groupBy("cell").agg(
            F.ceil(F.count("*") / tile_size).alias("n_tiles")
        )
    )
    tiles = materialize(
        skew_left_join(with_cells, tile_counts, "cell")
        .groupBy(
            F.expr("struct(cell, pmod(xxhash64(fingerprint), n_tiles) AS part)").alias(
                "tile"
            )
        )
        .agg(F.collect_list("fingerprint").alias("members"))
    )

    def select_tile_keys(side: str) -> DataFrame:
        return tiles.selectExpr("tile.cell.profile", f"tile AS {side}_tile")

    def select_members(side: str) -> DataFrame:
        return tiles.toDF(f"{side}_tile", side)

    candidates = (
        select_tile_keys("left")
        .join(select_tile_keys("right"), "profile")
        .where(
            f"left_tile <= right_tile AND right_tile.cell.ones - left_tile.cell.ones <= {radius}"
        )
    )
    pairs = candidates.join(select_members("left"), "left_tile").join(
        select_members("right"), "right_tile"
    )
    return limit_arrow_batch_size(pairs).select("left", "right")


def _compare_tile_pairs(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compare each tile pair by Hamming distance and yield a spanning forest of its matches."""
    for batch in batches:
        for left, right in zip(batch["left"], batch["right"]):
            left, right = (tile.values.to_numpy() for tile in (left, right))
            distances = np.bitwise_count((left[:, None] ^ right).view(np.uint64))
            rows, columns = np.divmod(np.flatnonzero(distances <= radius), len(right))
            nodes, node_indices = np.unique(
                np.concatenate([left, right]), return_inverse=True
            )
            edges = np.stack(
                [node_indices[rows], node_indices[len(left) + columns]]
            ).astype(np.int32)
            if (edges[0] != edges[1]).any():
                yield pa.record_batch(_to_star_edges(nodes, edges), ["a", "b"])


def _to_star_edges(nodes: np.ndarray, edges: np.ndarray) -> list[np.ndarray]:
    """Link each non-root node to the smallest node in its component. `nodes` must be sorted."""
    root = np.arange(len(nodes), dtype=np.int32)
    while (root[edges[0]] != root[edges[1]]).any():
        np.minimum.at(root, root[edges].max(axis=0), root[edges].min(axis=0))
        while (root != root[root]).any():
            root = root[root]
    is_leaf = root != np.arange(len(nodes))
    return [nodes[is_leaf], nodes[root[is_leaf]]]
