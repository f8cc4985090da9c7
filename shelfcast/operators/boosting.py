"""Fit boosted regression trees for all stores and candidate settings in shared Spark jobs.

Rows are binned once. Each tree level then takes one aggregation: tasks build partial histograms,
which are shuffled by store and candidate and merged to find the best splits. A store can therefore
span any number of tasks, and the job count is independent of the number of stores and candidates.
MLlib would run a separate sequence of jobs, and rebin the rows, for each (store, candidate) pair.

Only the first root histogram is aggregated from all rows. After that, tasks aggregate the smaller
child of each split, and all other histograms are derived exactly from those of the previous level.
"""

import math
import sys
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import partial
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.arrays import array_of
from shelfcast.functions.scalars import model_input
from shelfcast.kernels.blocks import (
    PACKED_COLUMN_TYPE,
    lists_to_column_matrix,
    compress,
    decompress,
    iter_blocks,
    coalesce_batches,
    pack,
    unpack,
)
from shelfcast.kernels.histograms import (
    LEAF,
    NODE,
    histogram,
    new_tree,
    root_after,
    rounded,
    rows_to_add,
    shrink,
    split_level,
    subtract,
    with_level,
)
from shelfcast.operators.features import NUMERIC_FEATURES
from shelfcast.operators.frames import summarize
from shelfcast.runtime import materialize

cloudpickle.register_pickle_by_value(sys.modules[__name__])

CALENDAR_FEATURES = ("dayofweek", "dayofmonth", "month", "snap")
TREE_FEATURES = (*CALENDAR_FEATURES, *NUMERIC_FEATURES)
MAX_DEPTH = 10
# Earlier trees are applied only to the rows being aggregated, so frequent residual checkpoints rarely pay off.
TREES_PER_CHECKPOINT = 10
BLOCKS_PER_TASK = 200
# Candidate thresholds are feature values rounded up to this many significant bits.
THRESHOLD_BITS = 6

PACKED_ROWS_SCHEMA = f"store_id string, sales {PACKED_COLUMN_TYPE}, features array<{PACKED_COLUMN_TYPE}>, checksum long"
# There is one residual column per candidate, or a single shared column while they are all identical.
_BLOCK_SCHEMA = (
    f"store_id string, n_rows long, bins binary, residuals array<{PACKED_COLUMN_TYPE}>"
)


@dataclass(frozen=True)
class BoostingSettings:
    """Features and hyperparameters for the per-store boosted tree models.

    A model starts from the mean, and each tree is scaled by the learning rate `step_size`. `depth_by_store`
    overrides `max_depth` for individual stores. Use the `error_by_tree_count` job to tune `n_trees`.
    """

    features: Sequence[str] = TREE_FEATURES
    n_trees: int = 10
    max_depth: int = 5
    step_size: float = 0.3
    max_bins: int = 64
    min_rows_per_leaf: int = 40
    depth_by_store: Mapping[str, int] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if not all(
            1 <= depth <= MAX_DEPTH
            for depth in (self.max_depth, *self.depth_by_store.values())
        ):
            raise ValueError(f"Depths must be from 1 to {MAX_DEPTH}")
        if not (
            self.features
            and self.n_trees > 0
            and self.min_rows_per_leaf > 0
            and 4 <= self.max_bins <= 256
        ):
            raise ValueError(
                "A model needs a feature, a tree, a row per leaf and from 4 to 256 bins"
            )

    def for_store(self, store: str) -> "BoostingSettings":
        """Return the settings for one store, with any depth override applied."""
        return replace(
            self,
            max_depth=self.depth_by_store.get(store, self.max_depth),
            depth_by_store={},
        )


class TreeNode(NamedTuple):
    """A row of a saved model. Node n has children 2n and 2n+1; a leaf has no feature."""

    tree_no: int
    node_no: int
    feature: str | None
    threshold: float
    missing_left: bool
    node_value: float


class _TreeGrowthState(NamedTuple):
    """State needed to grow one tree. `unsettled` holds earlier trees not yet applied to the stored residuals."""

    tree: np.ndarray
    previous: np.ndarray | None
    unsettled: list[np.ndarray]
    columns: np.ndarray
    depth: int
    min_rows: int


def fit_store_trees(
    rows: DataFrame, candidates: Sequence[BoostingSettings]
) -> list[dict[str, list[TreeNode]]]:
    """Fit a `sales` model for each candidate and each `store_id` in `rows`, and return the tree nodes.

    All rows are used, including those with null features. The trees do not depend on row order or
    partitioning, but fitting is faster when the rows are clustered by store.
    """
    return fit_packed_rows(pack_store_rows(rows, candidates), candidates)


def pack_store_rows(
    rows: DataFrame, candidates: Sequence[BoostingSettings], digest: str = "0L"
) -> DataFrame:
    """Pack the columns that `candidates` need into checkpointed per-store blocks, scanning `rows` once.

    The `checksum` of a block is the XOR of the SQL expression `digest` over its rows.
    """
    inputs_expr = array_of(
        map(model_input, ["sales", *get_required_features(candidates)])
    )
    inputs = rows.selectExpr(
        "store_id", f"{inputs_expr} AS inputs", f"{digest} AS digest"
    )
    return materialize(inputs.mapInArrow(_pack_rows, PACKED_ROWS_SCHEMA))


def fit_packed_rows(
    packed: DataFrame, candidates: Sequence[BoostingSettings]
) -> list[dict[str, list[TreeNode]]]:
    """Fit models like `fit_store_trees`, from blocks in the `pack_store_rows` format for the same `candidates`."""
    features = get_required_features(candidates)
    columns = packed.drop("checksum")
    n_bins = max(settings.max_bins for settings in candidates)
    edges = _bin_edges(columns, len(features), n_bins)
    blocks = _rebalance_blocks(
        materialize(columns.mapInArrow(partial(_bin_rows, edges), _BLOCK_SCHEMA))
    )

    model_settings = {
        (store, candidate): settings.for_store(store)
        for store in edges
        for candidate, settings in enumerate(candidates)
    }
    trees = {key: [] for key in model_settings}
    n_checkpointed, histograms = 0, None
    for tree_no in range(max(settings.n_trees for settings in candidates)):
        if tree_no == n_checkpointed + TREES_PER_CHECKPOINT:
            pending_trees = {
                key: fitted_trees[n_checkpointed:]
                for key, fitted_trees in trees.items()
            }
            blocks, n_checkpointed = (
                materialize(
                    blocks.mapInArrow(
                        partial(_update_residuals, pending_trees), _BLOCK_SCHEMA
                    )
                ),
                tree_no,
            )
        states = {
            key: _TreeGrowthState(
                new_tree(settings.max_depth),
                trees[key][-1] if tree_no else None,
                trees[key][n_checkpointed:],
                np.array([features.index(name) for name in settings.features]),
                settings.max_depth,
                settings.min_rows_per_leaf,
            )
            for key, settings in model_settings.items()
            if tree_no < settings.n_trees
        }
        for level in range(MAX_DEPTH):
            if active_states := {
                key: states[key]
                for key in states
                if level < model_settings[key].max_depth
            }:
                updated_states, histograms = _grow_level(
                    blocks, histograms, active_states, level, n_bins
                )
                states |= updated_states
        for key, state in states.items():
            trees[key].append(shrink(state.tree, model_settings[key].step_size))

    return [
        {
            store: list(_nodes(trees[store, candidate], features, edges[store]))
            for store in edges
        }
        for candidate in range(len(candidates))
    ]


def get_required_features(candidates: Sequence[BoostingSettings]) -> list[str]:
    """Return the distinct features used by `candidates`, in block column order."""
    return list(
        dict.fromkeys(name for settings in candidates for name in settings.features)
    )


def _pack_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack the sales and feature columns of each store one block at a time, encoding nulls as NaN."""
    for batch in coalesce_batches(batches):
        stores = pc.unique(batch["store_id"])
        for store in stores:
            store_rows = (
                batch
                if len(stores) == 1
                else batch.filter(pc.equal(batch["store_id"], store))
            )
            sales, *features = map(pack, lists_to_column_matrix(store_rows["inputs"]))
            block = {
                "store_id": [store.as_py()],
                "sales": [sales],
                "features": [features],
            }
            yield pa.record_batch(
                {
                    **block,
                    "checksum": [
                        np.bitwise_xor.reduce(store_rows["digest"].to_numpy())
                    ],
                }
            )


def _count_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for store, _, features in iter_blocks(batches):
        value_counts = []
        for column, (dictionary, codes) in enumerate(map(unpack, features)):
            mantissa, exponent = np.frexp(dictionary)
            quantized = np.ldexp(
                np.ceil(mantissa * 2**THRESHOLD_BITS), exponent - THRESHOLD_BITS
            )
            unique_values, inverse = np.unique(quantized.round(9), return_inverse=True)
            counts = np.bincount(
                inverse, np.bincount(codes, minlength=len(dictionary))
            ).astype(np.int64)
            nonzero = np.flatnonzero(counts)
            value_counts.append(
                (np.full(len(nonzero), column), unique_values[nonzero], counts[nonzero])
            )
        column, value, n = map(np.concatenate, zip(*value_counts))
        yield pa.record_batch(
            {
                "store_id": pa.repeat(store, len(n)),
                "column": column,
                "value": value,
                "n": n,
            }
        )


def _bin_edges(
    columns: DataFrame, n_columns: int, n_bins: int
) -> dict[str, list[np.ndarray]]:
    """Compute the upper bin edges for each column in each store.

    Binning weights row counts and distinct values equally, which preserves resolution in the long
    tail of best sellers that dominates the squared error. Edges are offset slightly above the counted
    values, so floating-point noise in a feature cannot move a row into another bin.
    """

    def compute_store_edges(value_counts: pa.Table) -> pa.Table:
        non_missing = value_counts.filter(~pc.is_nan(pc.field("value"))).sort_by(
            "value"
        )
        column, value, n = (
            non_missing[name].to_numpy() for name in ("column", "value", "n")
        )
        edges = []
        for mask in (column == column_no for column_no in range(n_columns)):
            quantiles = (
                np.cumsum(n[mask] / max(n[mask].sum(), 1) + 1 / max(mask.sum(), 1)) / 2
            )
            edges.append(
                value[mask][np.diff(np.floor(quantiles * (n_bins - 2)), prepend=0) > 0]
                + 1e-9
            )
        return pa.table({"store_id": value_counts["store_id"][:1], "edges": [edges]})

    counts = columns.mapInArrow(
        _count_values, "store_id string, column long, value double, n long"
    )
    counts = summarize(counts, ["store_id", "column", "value"], {"n": "sum(n)"})
    store_edges = counts.groupBy("store_id").applyInArrow(
        compute_store_edges, "store_id string, edges array<array<double>>"
    )
    return {
        store: list(map(np.array, edges))
        for store, edges in sorted(store_edges.collect())
    }


def _build_block(
    store: str, bins: np.ndarray, residuals: Sequence[Mapping[str, bytes]]
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "store_id": [store],
            "n_rows": [bins.shape[1]],
            "bins": [compress(bins)],
            "residuals": [residuals],
        }
    )


def _read_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, np.ndarray, list[tuple]]]:
    for store, n_rows, bins, residuals in iter_blocks(batches):
        yield store, decompress(bins, np.uint8).reshape(-1, n_rows), list(
            map(unpack, residuals)
        )


def _decode_residuals(
    encoded_residuals: Sequence[tuple],
    candidate: int,
    rows: np.ndarray | slice = slice(None),
) -> np.ndarray:
    dictionary, codes = encoded_residuals[
        candidate if len(encoded_residuals) > 1 else 0
    ]
    return rounded(dictionary).take(codes[rows])


def _bin_rows(
    edges: Mapping[str, list[np.ndarray]], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for store, sales, features in iter_blocks(batches):
        bins = [
            np.where(
                np.isnan(dictionary), 0, np.searchsorted(feature_edges, dictionary) + 1
            )
            .astype(np.uint8)
            .take(codes)
            for (dictionary, codes), feature_edges in zip(
                map(unpack, features), edges[store]
            )
        ]
        yield _build_block(store, np.array(bins), [sales])


def _rebalance_blocks(blocks: DataFrame) -> DataFrame:
    """Range-partition the blocks evenly, in store order, so that every pass uses all cores."""
    cores = blocks.sparkSession.sparkContext.defaultParallelism
    n_partitions = cores * max(math.ceil(blocks.count() / BLOCKS_PER_TASK / cores), 1)
    indexed_blocks = blocks.withColumn("position", F.monotonically_increasing_id())
    repartitioned = indexed_blocks.repartitionByRange(
        n_partitions, "store_id", "position"
    ).drop("position")
    return materialize(repartitioned.sortWithinPartitions("store_id"))


def _update_residuals(
    trees: Mapping[tuple, list], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    candidates = sorted({candidate for _, candidate in trees})
    for store, bins, encoded_residuals in _read_blocks(batches):
        residuals = (
            subtract(
                _decode_residuals(encoded_residuals, candidate),
                trees[store, candidate],
                bins,
            )
            for candidate in candidates
        )
        yield _build_block(store, bins, list(map(pack, residuals)))


def _compute_block_histograms(
    state: _TreeGrowthState,
    candidate: int,
    level: int,
    bins: np.ndarray,
    encoded_residuals: Sequence[tuple],
    n_bins: int,
) -> np.ndarray:
    """Compute one block's partial histograms for the smaller node of each sibling pair at `level`.

    After the first tree, a root needs only the row counts of the previous tree's last level.
    """
    if level == 0 and state.previous is not None:
        bins = bins.take(rows_to_add(state.previous, state.depth, bins), axis=1)
        return histogram(
            state.previous,
            state.depth,
            bins,
            np.zeros(bins.shape[1]),
            state.columns,
            n_bins,
        )
    row_indices = rows_to_add(state.tree, level, bins)
    bins = bins.take(row_indices, axis=1)
    residuals = subtract(
        _decode_residuals(encoded_residuals, candidate, row_indices),
        state.unsettled,
        bins,
    )
    return histogram(state.tree, level, bins, residuals, state.columns, n_bins)


def _complete(
    state: _TreeGrowthState,
    level: int,
    added: np.ndarray,
    previous_histograms: np.ndarray | None,
) -> np.ndarray:
    """Derive the histograms of all nodes down to `level`, indexed by node number."""
    if level:
        return with_level(state.tree, previous_histograms, added)
    if state.previous is not None:
        added = root_after(
            state.previous, with_level(state.previous, previous_histograms, added)
        )
    return np.concatenate([np.zeros_like(added), added], axis=2)


def _grow_level(
    blocks: DataFrame,
    histograms: DataFrame | None,
    states: Mapping[tuple, _TreeGrowthState],
    level: int,
    n_bins: int,
) -> tuple[dict[tuple, _TreeGrowthState], DataFrame]:
    """Split the nodes of one level in the trees of all stores and candidates.

    Also returns the `histograms` for the next call. They stay distributed; only the trees are collected.
    """
    candidates = sorted({candidate for _, candidate in states})

    def build_partial_histograms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for store, store_blocks in groupby(
            _read_blocks(batches), key=lambda block: block[0]
        ):
            totals = {}
            for _, bins, encoded_residuals in store_blocks:
                for candidate in candidates:
                    if state := states.get((store, candidate)):
                        totals[candidate] = totals.get(
                            candidate, 0
                        ) + _compute_block_histograms(
                            state, candidate, level, bins, encoded_residuals, n_bins
                        )
            for candidate, total in totals.items():
                yield pa.record_batch(
                    {
                        "store_id": [store],
                        "candidate": [candidate],
                        "added": [compress(total)],
                    }
                )

    def merge_and_split(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        store, candidate = (value.as_py() for value in key)
        merged, cached, tree = 0, None, b""
        for partial_bytes, cached_bytes in iter_blocks(
            batch.select(["added", "kept"]) for batch in batches
        ):
            merged = merged + (decompress(partial_bytes) if partial_bytes else 0)
            cached = cached_bytes or cached
        if state := states.get((store, candidate)):
            shape = 2, len(state.columns), -1, n_bins
            totals = _complete(
                state,
                level,
                merged.reshape(shape),
                cached and decompress(cached).reshape(shape),
            )
            level_histograms = totals[:, :, 1 << level :]
            cached = compress(totals)
            tree = split_level(
                state.tree, level_histograms, state.columns, state.min_rows
            ).tobytes()
        yield pa.record_batch(
            {
                "store_id": [store],
                "candidate": [candidate],
                "tree": [tree],
                "kept": [cached],
            }
        )

    partials = blocks.mapInArrow(
        build_partial_histograms, "store_id string, candidate long, added binary"
    )
    partials = partials.selectExpr("*", "binary(NULL) AS kept")
    if histograms is not None:
        partials = partials.unionByName(
            histograms.drop("tree"), allowMissingColumns=True
        )
    histograms = materialize(
        partials.groupBy("store_id", "candidate").applyInArrow(
            merge_and_split, "store_id string, candidate long, tree binary, kept binary"
        )
    )
    updated_states = {
        (store, candidate): states[store, candidate]._replace(
            tree=np.frombuffer(tree, NODE)
        )
        for store, candidate, tree in histograms.drop("kept").collect()
        if (store, candidate) in states
    }
    return updated_states, histograms


def _nodes(
    trees: Sequence[np.ndarray], features: Sequence[str], edges: Sequence[np.ndarray]
) -> Iterator[TreeNode]:
    for tree_no, tree in enumerate(trees):
        node_queue = [1]
        for node_no in node_queue:
            column, split_bin, missing_left, value, _ = tree[node_no].tolist()
            if column == LEAF:
                yield TreeNode(tree_no, node_no, None, 0.0, True, value)
            else:
                node_queue += [2 * node_no, 2 * node_no + 1]
                threshold = [
                    -sys.float_info.max,
                    *edges[column].tolist(),
                    sys.float_info.max,
                ][split_bin]
                yield TreeNode(
                    tree_no, node_no, features[column], threshold, missing_left, 0.0
                )
