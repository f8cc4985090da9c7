"""Exact top-k inner product search by the three-phase uniform threshold algorithm (Cao and Wang, 2004).

The dimensions are split round-robin into m lists, and a row's score is the sum of its m partial scores.

1. Collect the top candidates of every local list. The k-th best of their scores is a safe cutoff.
2. Send the cutoff to all tiles with its query. A row can reach it only if one of its partial
   scores reaches cutoff / m, so only entries that meet this uniform threshold are needed.
3. Look up the remaining partial scores of those rows and rank the exact sums.

Queries and rows are cogrouped into tiles of bounded size, so neither is collected on one machine.
All lists of a row are in the same tile, so phase 3 runs locally and each tile emits at most k rows
per query.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.runtime import materialize

MAX_SCORES_PER_BATCH = 1 << 20
_LOWEST, _HIGHEST = -(2**63), 2**63 - 1

# Maps partial scores (list, query, row) and per-query cutoffs to a (query, row) mask of candidates.
CandidateSelector = Callable[[np.ndarray, np.ndarray], np.ndarray]


def quantize(vector: str | Column, scale: int = 1024) -> Column:
    """Quantize each component x to floor(scale * x). Return null if any component is null or not finite."""
    all_finite = F.forall(vector, lambda x: F.abs(x.cast("double")) < float("inf"))
    return F.when(
        all_finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    )


def top_k(
    queries: DataFrame,
    rows: DataFrame,
    k: int = 10,
    *,
    n_lists: int = 2,
    block_size: int = 8192,
) -> DataFrame:
    """Return the top `k` rows by inner product for each query: `query_id`, `rank`, `vec_id`, `score`.

    Both inputs have `vec_id` and an integer `vector`. A query never matches the row with its own id,
    and matches all other rows if there are fewer than `k`. Ties go to the smaller id. Rows with a
    null id, vector or component are dropped. Rows are deduplicated by id, keeping the greatest
    vector. Shorter vectors are zero-padded, and scores are clamped to the signed 64-bit range.
    Other columns are ignored.
    """
    queries, n_query_blocks = _assign_blocks(queries, "query_block", block_size)
    rows, n_row_blocks = _assign_blocks(rows, "row_block", block_size)

    def group_by_tile(df: DataFrame, other_block_col: str, n_other_blocks: int):
        replicated = df.withColumn(
            other_block_col, F.explode(F.sequence(F.lit(0), F.lit(n_other_blocks - 1)))
        )
        return replicated.groupBy("query_block", "row_block")

    def search(query_df: DataFrame, selector: CandidateSelector) -> DataFrame:
        def search_tile(tile_queries: pa.Table, tile_rows: pa.Table) -> pa.Table:
            return _search_tile(tile_queries, tile_rows, selector, k, n_lists)

        cogrouped = group_by_tile(query_df, "row_block", n_row_blocks).cogroup(
            group_by_tile(rows, "query_block", n_query_blocks)
        )
        hits = cogrouped.applyInArrow(
            search_tile, "query_id long, vec_id long, score long"
        )
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        )
        return hits.select("query_id", rank.alias("rank"), "vec_id", "score").where(
            F.col("rank") <= k
        )

    # Select k + 1 candidates, since the query's own row may be among them.
    candidates = search(
        queries.withColumn("cutoff", F.lit(_LOWEST)),
        lambda lists, _: _select_top_candidates(lists, k + 1),
    )
    cutoffs = candidates.where(F.col("rank") == k).selectExpr(
        "query_id AS vec_id", "score AS cutoff"
    )
    queries_with_cutoffs = queries.join(materialize(cutoffs), "vec_id", "left")
    return search(
        queries_with_cutoffs.withColumn("cutoff", F.coalesce("cutoff", F.lit(_LOWEST))),
        _select_above_threshold,
    )


def _assign_blocks(
    vectors: DataFrame, block_col: str, block_size: int
) -> tuple[DataFrame, int]:
    typed = vectors.selectExpr("CAST(vec_id AS long)", "CAST(vector AS array<long>)")
    valid_rows = typed.where(
        "vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)"
    )
    deduplicated = materialize(
        valid_rows.groupBy("vec_id").agg(F.max("vector").alias("vector"))
    )
    n_blocks = deduplicated.count() // block_size + 1
    return (
        deduplicated.withColumn(
            block_col, F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks)).cast("int")
        ),
        n_blocks,
    )


def _select_top_candidates(lists: np.ndarray, count: int) -> np.ndarray:
    """Phase 1: select the rows in the top `count` of any list."""
    count = min(count, lists.shape[2])
    mask = np.zeros(lists.shape, bool)
    np.put_along_axis(mask, np.argpartition(lists, -count)[..., -count:], True, axis=2)
    return mask.any(axis=0)


def _select_above_threshold(lists: np.ndarray, cutoffs: np.ndarray) -> np.ndarray:
    """Phase 2: select the rows that meet the uniform threshold (cutoff / m) in any list."""
    return (lists >= cutoffs[:, None] // len(lists)).any(axis=0) | (cutoffs == _LOWEST)[
        :, None
    ]


def _compute_exact_scores(
    lists: np.ndarray, query_indices: np.ndarray, row_indices: np.ndarray
) -> np.ndarray:
    """Phase 3: compute the candidates' exact scores by random access into every list."""
    return np.clip(
        lists[:, query_indices, row_indices].sum(axis=0), _LOWEST, _HIGHEST
    ).astype(np.int64)


def _to_padded_matrices(*tables: pa.Table) -> list[np.ndarray]:
    """Convert each table's vectors to a matrix, padded to a common width, in a dtype with exact inner products."""
    lengths = [pc.list_value_length(table["vector"]).to_numpy() for table in tables]
    width = max(int(length.max(initial=0)) for length in lengths)
    matrices, score_bound = [], width
    for table, length in zip(tables, lengths):
        matrix = np.zeros((len(table), width), np.int64)
        matrix[np.arange(width) < length[:, None]] = pc.list_flatten(
            table["vector"]
        ).to_numpy()
        score_bound *= max(int(matrix.max(initial=0)), -int(matrix.min(initial=0)))
        matrices.append(matrix)
    return [
        matrix.astype(np.float64 if score_bound < 2**53 else object)
        for matrix in matrices
    ]


def _search_tile(
    queries: pa.Table, rows: pa.Table, selector: CandidateSelector, k: int, n_lists: int
) -> pa.Table:
    query_ids = queries["vec_id"].to_numpy()
    row_ids = rows["vec_id"].to_numpy()
    cutoffs = queries["cutoff"].to_numpy()
    query_matrix, row_matrix = _to_padded_matrices(queries, rows)
    results = [np.empty((3, 0), np.int64)]
    batch_size = MAX_SCORES_PER_BATCH // (n_lists * len(rows) + 1) + 1
    for start in range(0, len(queries) if len(rows) else 0, batch_size):
        batch = slice(start, start + batch_size)
        lists = np.stack(
            [
                query_matrix[batch, i::n_lists] @ row_matrix[:, i::n_lists].T
                for i in range(n_lists)
            ]
        )
        query_indices, row_indices = np.nonzero(
            selector(lists, cutoffs[batch]) & (query_ids[batch, None] != row_ids)
        )
        scores = _compute_exact_scores(lists, query_indices, row_indices)
        hits = np.stack(
            [query_ids[batch][query_indices], row_ids[row_indices], scores]
        )[:, scores >= cutoffs[batch][query_indices]]
        hits = hits[:, np.lexsort((hits[1], ~hits[2], hits[0]))]
        results.append(
            hits[:, np.arange(hits.shape[1]) - np.searchsorted(hits[0], hits[0]) < k]
        )
    return pa.table(
        list(np.concatenate(results, axis=1)), ["query_id", "vec_id", "score"]
    )
