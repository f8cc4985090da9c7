"""Vectorized batch inference for per-store boosted tree ensembles."""

from collections.abc import Iterator, Mapping, Sequence
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def flatten_trees(nodes: pa.Table, features: Sequence[str]) -> SimpleNamespace:
    """Convert a node table, where node n has children 2n and 2n+1, into flat arrays.

    Leaves point to themselves, so every row can take the same number of steps. A sentinel leaf
    with value 0 pads the ensembles of stores that have fewer trees than the others.
    """
    nodes = nodes.sort_by(
        [(key, "ascending") for key in ("store_id", "tree_no", "node_no")]
    )
    stores = pc.unique(nodes["store_id"])
    store_idx = pc.index_in(nodes["store_id"], stores).to_numpy()
    tree_no = nodes["tree_no"].to_numpy()
    node_no = nodes["node_no"].to_numpy()
    is_split = nodes["feature"].is_valid().to_numpy()

    is_tree_start = (np.diff(store_idx, prepend=-1) != 0) | (
        np.diff(tree_no, prepend=0) != 0
    )
    node_numbers = np.unique(
        np.concatenate([node_no, 2 * node_no[is_split], 2 * node_no[is_split] + 1])
    )
    tree_offset = np.cumsum(is_tree_start) * len(node_numbers)
    node_key = tree_offset + np.searchsorted(node_numbers, node_no)
    left_key = (tree_offset + np.searchsorted(node_numbers, 2 * node_no))[is_split]
    if (node_no[is_tree_start] != 1).any() or not np.isin(
        [left_key, left_key + 1], node_key
    ).all():
        raise ValueError("A saved tree lacks its root or a child of one of its splits")
    left = np.arange(len(nodes) + 1)
    left[:-1][is_split] = np.searchsorted(node_key, left_key)

    root_store_idx = store_idx[is_tree_start]
    tree_idx = np.arange(len(root_store_idx)) - np.searchsorted(
        root_store_idx, root_store_idx
    )
    roots = np.full((tree_idx.max(initial=0) + 1, len(stores) + 1), len(nodes))
    roots[tree_idx, root_store_idx] = np.flatnonzero(is_tree_start)

    feature_idx = (
        pc.index_in(nodes["feature"], pa.array(features, pa.string()))
        .fill_null(0)
        .to_numpy()
    )
    return SimpleNamespace(
        keys=nodes.select(["store_id", "tree_no", "node_no"]),
        stores=stores,
        roots=roots,
        n_features=len(features),
        depth=int(node_no.max(initial=1)).bit_length() - 1 if is_split.any() else 0,
        left=left,
        column=np.append(2 * feature_idx + ~nodes["missing_left"].to_numpy(), 0),
        threshold=np.append(
            np.where(is_split, nodes["threshold"].to_numpy(), np.inf), np.inf
        ),
        value=np.append(nodes["node_value"].to_numpy(), 0.0),
    )


def _traverse_trees(
    trees: SimpleNamespace, store_ids: pa.Array, inputs: np.ndarray
) -> Iterator[list[np.ndarray]]:
    """Yield each tree's decision paths: the node index of every row at each depth, from root to leaf."""
    store_idx = (
        pc.index_in(store_ids, trees.stores.cast(store_ids.type))
        .fill_null(len(trees.stores))
        .to_numpy()
    )

    # Store each value twice, with missing values as -inf and as +inf. Each split reads the copy
    # that matches its default direction, which avoids a NaN check at every step.
    expanded = inputs[:, :, None]
    values = np.where(np.isnan(expanded), [-np.inf, np.inf], expanded).ravel()
    row_start = np.arange(len(inputs)) * 2 * trees.n_features

    for roots in trees.roots:
        path = [node := roots[store_idx]]
        for _ in range(trees.depth):
            goes_right = values[row_start + trees.column[node]] > trees.threshold[node]
            path.append(node := trees.left[node] + goes_right)
        yield path


def _walk(
    trees: SimpleNamespace, store_ids: pa.Array, inputs: np.ndarray
) -> np.ndarray:
    """Sum the leaf values for each row of `inputs`, returning NaN for stores without trees."""
    total = np.where(
        pc.is_in(store_ids, trees.stores.cast(store_ids.type)), 0.0, np.nan
    )
    for path in _traverse_trees(trees, store_ids, inputs):
        total += trees.value[path[-1]]
    return total


def _lists_to_matrix(lists: pa.Array, width: int) -> np.ndarray:
    return np.array(pc.list_flatten(lists), dtype=float).reshape(len(lists), width)


def _lists(matrix: np.ndarray) -> pa.Array:
    offsets = np.arange(len(matrix) + 1) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, pa.array(matrix.ravel(), from_pandas=True))


def predict_rows(trees: SimpleNamespace, rows: pa.RecordBatch) -> pa.RecordBatch:
    """Add `predictions` to rows that have a `store_id` and an `inputs` feature vector."""
    predictions = _walk(
        trees, rows["store_id"], _lists_to_matrix(rows["inputs"], trees.n_features)
    )
    return rows.append_column("predictions", pa.array(predictions, from_pandas=True))


def predict_stages(trees: SimpleNamespace, rows: pa.RecordBatch) -> pa.RecordBatch:
    """Add `stages`, the cumulative prediction after each boosting round."""
    paths = _traverse_trees(
        trees, rows["store_id"], _lists_to_matrix(rows["inputs"], trees.n_features)
    )
    return rows.append_column(
        "stages", _lists(np.cumsum([trees.value[path[-1]] for path in paths], axis=0).T)
    )


def count_leaves(trees: SimpleNamespace, rows: pa.RecordBatch) -> pa.RecordBatch:
    """Return the key columns and row count (`n_rows`) of each leaf reached by `rows`."""
    paths = _traverse_trees(
        trees, rows["store_id"], _lists_to_matrix(rows["inputs"], trees.n_features)
    )
    counts = np.bincount(np.concatenate([path[-1] for path in paths]))[
        : len(trees.keys)
    ]
    leaf_idx = np.flatnonzero(counts)
    keys = {
        name: trees.keys[name].take(leaf_idx).combine_chunks()
        for name in trees.keys.schema.names
    }
    return pa.record_batch({**keys, "n_rows": counts[leaf_idx]})


def with_expectations(nodes: pa.Table) -> pa.Table:
    """Set each split's `node_value` to the mean of its descendant leaves, weighted by `n_rows`.

    Splits that no row reaches use the unweighted mean of their two children.
    """
    nodes = nodes.sort_by(
        [(key, "ascending") for key in ("store_id", "tree_no", "node_no")]
    )
    trees = flatten_trees(nodes, [])
    splits = np.flatnonzero(nodes["feature"].is_valid())
    children = trees.left[splits] + np.array([[0], [1]])
    n_rows = nodes["n_rows"].to_numpy().copy()
    value = trees.value[:-1]
    for _ in range(trees.depth):
        n_rows[splits] = n_rows[children].sum(axis=0)
        weights = n_rows[children] + (n_rows[children].sum(axis=0) == 0)
        value[splits] = np.average(value[children], axis=0, weights=weights)
    return nodes.drop_columns(["node_value", "n_rows"]).append_column(
        "node_value", [value]
    )


def explain_rows(trees: SimpleNamespace, rows: pa.RecordBatch) -> pa.RecordBatch:
    """Add `credits`: the per-feature contributions, followed by the bias (the sum of the root values).

    A contribution is null if no split on the row's decision paths uses that feature.
    """
    contributions = np.full((len(rows), trees.n_features + 1), np.nan)
    contributions[:, -1] = 0
    for path in _traverse_trees(
        trees, rows["store_id"], _lists_to_matrix(rows["inputs"], trees.n_features)
    ):
        contributions[:, -1] += trees.value[path[0]]
        for node, child in zip(path, path[1:]):
            active_rows = np.flatnonzero(node != child)
            indices = active_rows, trees.column[node[active_rows]] // 2
            delta = trees.value[child[active_rows]] - trees.value[node[active_rows]]
            contributions[indices] = np.nan_to_num(contributions[indices]) + delta
    return rows.append_column("credits", _lists(contributions))


def predict_with_feedback(
    trees: SimpleNamespace,
    series: pa.RecordBatch,
    weeks: range,
    means: Mapping[int, tuple[range, int]],
) -> pa.RecordBatch:
    """Recursively forecast the `days` of each series one week at a time, and return them as rows.

    `weeks` contains the first day of each week. `means` maps a feature index to the lags and
    minimum observation count of the rolling mean that replaces it. The `inputs` of the returned
    rows are the feature values used for prediction.
    """
    series_idx = pc.list_parent_indices(series["days"])
    days = pa.RecordBatch.from_struct_array(pc.list_flatten(series["days"]))
    for name in ("id", "store_id"):
        days = days.append_column(name, series[name].take(series_idx))
    series_idx = series_idx.to_numpy()
    day = days["d"].to_numpy()

    first_day = weeks.start - max((lags[-1] for lags, _ in means.values()), default=0)
    history = np.full((len(series), weeks.stop - first_day), np.nan)
    in_lookback = (day >= first_day) & (day < weeks.start)
    history[series_idx[in_lookback], day[in_lookback] - first_day] = days[
        "sales"
    ].filter(in_lookback)

    used_inputs = np.full((len(days), trees.n_features), np.nan)
    for week_start in weeks:
        row_idx = np.flatnonzero((day >= week_start) & (day < week_start + weeks.step))
        inputs = _lists_to_matrix(days["inputs"].take(row_idx), trees.n_features)
        for feature_idx, (lags, min_values) in means.items():
            lagged = history[
                series_idx[row_idx, None],
                day[row_idx, None] - first_day - np.array(lags),
            ]
            count = np.count_nonzero(~np.isnan(lagged), axis=1)
            inputs[:, feature_idx] = np.nansum(lagged, axis=1) / np.where(
                count >= min_values, count, np.nan
            )
        history[series_idx[row_idx], day[row_idx] - first_day] = _walk(
            trees, days["store_id"].take(row_idx), inputs
        )
        used_inputs[row_idx] = inputs

    in_horizon = day >= weeks.start
    predictions = pa.array(
        history[series_idx[in_horizon], day[in_horizon] - first_day], from_pandas=True
    )
    rows = (
        days.drop_columns("inputs")
        .filter(in_horizon)
        .append_column("inputs", _lists(used_inputs[in_horizon]))
    )
    return rows.append_column("predictions", predictions)
