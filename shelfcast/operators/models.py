"""Models that predict daily sales from feature rows."""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from types import SimpleNamespace
from typing import Protocol

import pyarrow as pa
from pyspark.ml import Transformer
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from shelfcast.functions.arrays import array_of
from shelfcast.functions.scalars import feature_of, is_in, model_input, text
from shelfcast.kernels.blocks import as_lists
from shelfcast.kernels.trees import (
    count_leaves,
    explain_rows,
    flatten_trees,
    predict_rows,
    predict_stages,
    predict_with_feedback,
    with_expectations,
)
from shelfcast.operators.frames import derive, join_by_store, summarize
from shelfcast.operators.rolling import LaggedMean
from shelfcast.runtime import default_setting, materialize
from shelfcast.timeline import DAYS_PER_WEEK, Days

MAX_BROADCAST_NODES = 2_000_000
ROWS_PER_SHARD = 200_000
# Kernels hold several copies of their input, so limit the number of predicted days per batch.
ROWS_PER_BATCH = 10_000
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
# Rolling means of training rows read full histories; without a cap, an Arrow batch would hold thousands.
TRAINING_BATCH_BYTES = 4 << 20

Kernel = Callable[[SimpleNamespace, pa.RecordBatch], pa.RecordBatch]

log = logging.getLogger(__name__)


class Model(Protocol):
    """Interface for row-wise prediction from the `features` columns, any of which may be null."""

    features: Sequence[str]

    def predict(self, rows: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Return one row per input row, with the `keep` columns followed by `predictions`."""


@dataclass(frozen=True)
class ExpressionModel:
    """A model defined by a SQL expression over its `features`."""

    expression: str
    features: Sequence[str]

    def predict(self, rows: DataFrame, keep: Sequence[str]) -> DataFrame:
        """See `Model.predict`."""
        return rows.selectExpr(*keep, f"double({self.expression}) AS predictions")


@dataclass(frozen=True)
class FittedModel:
    """A fitted MLlib model that adds the column `prediction`."""

    transformer: Transformer
    features: Sequence[str]

    def predict(self, rows: DataFrame, keep: Sequence[str]) -> DataFrame:
        """See `Model.predict`."""
        return self.transformer.transform(rows).selectExpr(
            *keep, "prediction AS predictions"
        )


def require_features(features: Sequence[str], available: Collection[str]) -> None:
    """Raise a `LookupError` listing any `features` missing from `available`."""
    if missing := [name for name in features if name not in available]:
        raise LookupError(f"There are no features named {missing}")


def get_store_ids(rows: DataFrame) -> list[str]:
    """Return the sorted, distinct store IDs in `rows`."""
    return sorted(
        store_id for (store_id,) in rows.selectExpr("store_id").distinct().collect()
    )


class StoreTrees:
    """One boosted-tree model per store, loaded from a table with one row per tree node.

    A prediction is the sum of a row's leaf values across its store's trees, or null if the store
    has no model. Models with at most `max_broadcast_nodes` nodes in total are broadcast, so rows
    are scored without a shuffle. Larger models are cogrouped with their rows, with each store
    sharded across many tasks.
    """

    def __init__(
        self,
        nodes: DataFrame,
        stores: Collection[str],
        max_broadcast_nodes: int = MAX_BROADCAST_NODES,
    ) -> None:
        self.nodes = nodes.where(is_in("store_id", stores))
        agg_exprs = {"n_nodes": "count(*)", "features": "collect_set(feature)"}
        models = summarize(self.nodes, ["store_id"], agg_exprs).collect()
        self.stores = sorted(model.store_id for model in models)
        self.inputs = sorted({name for model in models for name in model.features})
        self.features = sorted(set(map(feature_of, self.inputs)))
        self.stores_without_model = sorted(set(stores) - set(self.stores))
        if self.stores_without_model:
            log.warning(
                "Stores that have series but no model: %s", self.stores_without_model
            )

        self._max_broadcast_nodes = max_broadcast_nodes
        self._linked = None
        if sum(model.n_nodes for model in models) <= max_broadcast_nodes:
            flat_trees = flatten_trees(self.nodes.toArrow(), self.inputs)
            self._linked = nodes.sparkSession.sparkContext.broadcast(flat_trees)

    @property
    def has_model(self) -> str:
        """SQL predicate that is true if the row's store has a model."""
        return is_in("store_id", self.stores)

    def predict(self, rows: DataFrame, keep: Sequence[str]) -> DataFrame:
        """See `Model.predict`."""
        return self._add_to_rows(
            predict_rows, rows, keep, "double(NULL) AS predictions"
        )

    def predict_stages(self, rows: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Return the `keep` columns and `stages`, the cumulative prediction after each tree."""
        return self._add_to_rows(
            predict_stages, rows, keep, "CAST(NULL AS array<double>) AS stages"
        )

    def predict_weeks(
        self, rows: DataFrame, horizon: Days, means: Mapping[str, LaggedMean]
    ) -> DataFrame:
        """Predict `horizon` week by week, recomputing `means` from earlier sales and predictions.

        Series are independent, so each is collected into one row holding all its days in `rows`,
        and all its weeks are predicted in a single Python UDF call.
        """
        kernel, entries = self._with_feedback(rows, horizon, means)
        output_schema = rows.selectExpr(
            "id", "d", "store_id", "sales", "double(NULL) AS predictions"
        ).schema
        return self._apply_by_series(kernel, entries, output_schema, len(horizon))

    def explain_weeks(
        self, rows: DataFrame, horizon: Days, means: Mapping[str, LaggedMean]
    ) -> DataFrame:
        """Decompose each `predict_weeks` prediction into a `base` value and a `contribution` per `feature`.

        Along each decision path, the change in node value is attributed to the split feature, so
        the trees should come from `with_expectations`.
        """
        forecast_kernel, entries = self._with_feedback(rows, horizon, means)

        def explain_batch(
            trees: SimpleNamespace, batch: pa.RecordBatch
        ) -> pa.RecordBatch:
            return explain_rows(trees, forecast_kernel(trees, batch))

        output_schema = rows.selectExpr(
            "id", "d", "store_id", "CAST(NULL AS array<double>) AS credits"
        ).schema
        explained_df = self._apply_by_series(
            explain_batch, entries, output_schema, len(horizon)
        )
        map_expr = (
            f"map_from_arrays({array_of(map(text, [*self.inputs, 'base']))}, credits)"
        )
        contributions_df = explained_df.selectExpr(
            "id", "d", "store_id", f"explode({map_expr}) AS (feature, contribution)"
        )
        return contributions_df.where("contribution IS NOT NULL")

    def with_expectations(self, training_df: DataFrame) -> StoreTrees:
        """Return a copy with each split's value set to the mean leaf value of the training rows that reach it."""
        node_keys = ["store_id", "tree_no", "node_no"]
        inputs_df = training_df.selectExpr("store_id", f"{self._inputs} AS inputs")
        leaf_counts_df = self._apply(
            count_leaves,
            inputs_df,
            self.nodes.selectExpr(*node_keys, "0L AS n_rows").schema,
        )
        nodes_df = self.nodes.join(
            summarize(leaf_counts_df, node_keys, {"n_rows": "sum(n_rows)"}),
            node_keys,
            "left",
        )
        updated_nodes_df = (
            nodes_df.fillna({"n_rows": 0})
            .groupBy("store_id")
            .applyInArrow(with_expectations, self.nodes.schema)
        )
        with default_setting(
            training_df.sparkSession, BATCH_BYTES_SETTING, str(TRAINING_BATCH_BYTES)
        ):
            updated_nodes_df = materialize(updated_nodes_df)
        return StoreTrees(updated_nodes_df, self.stores, self._max_broadcast_nodes)

    def _add_to_rows(
        self, kernel: Kernel, rows: DataFrame, keep: Sequence[str], added: str
    ) -> DataFrame:
        require_features(self.features, rows.columns)
        inputs_df = rows.selectExpr(
            *dict.fromkeys([*keep, "store_id"]), f"{self._inputs} AS inputs"
        )
        return self._apply(kernel, inputs_df, rows.selectExpr(*keep, added).schema)

    def _with_feedback(
        self, rows: DataFrame, horizon: Days, means: Mapping[str, LaggedMean]
    ) -> tuple[Kernel, DataFrame]:
        day_struct = f"named_struct('d', d, 'sales', sales, 'inputs', if({horizon.covers()}, {self._inputs}, NULL))"
        entries = derive(rows, dict.fromkeys(means, "NULL")).selectExpr(
            "id", "store_id", f"{day_struct} AS days"
        )
        mean_specs = {
            index: (means[name].lags, means[name].min_values)
            for index, name in enumerate(self.inputs)
            if name in means
        }
        week_starts = range(horizon.first, horizon.last + 1, DAYS_PER_WEEK)
        kernel = partial(predict_with_feedback, weeks=week_starts, means=mean_specs)
        return kernel, entries

    @property
    def _inputs(self) -> str:
        return f"CAST({array_of(map(model_input, self.inputs))} AS array<double>)"

    def _apply_by_series(
        self, kernel: Kernel, entries: DataFrame, output_schema: StructType, n_days: int
    ) -> DataFrame:
        """Run `_apply` on one row per series, with its `days` collected into a list.

        Spark sizes Arrow batches by row count, so daily rows are sent individually and grouped
        in Python. A batch of whole series would be about 70 times larger.
        """
        series_keys = ["id", "store_id"]
        if self._linked is None:
            series_df = summarize(entries, series_keys, {"days": "collect_list(days)"})
            return self._apply(kernel, series_df, output_schema, n_days)
        sorted_df = entries.repartition(*series_keys).sortWithinPartitions(*series_keys)
        return self._apply(
            kernel,
            sorted_df,
            output_schema,
            n_days,
            partial(as_lists, keys=series_keys, name="days"),
        )

    def _apply(
        self,
        kernel: Kernel,
        rows: DataFrame,
        output_schema: StructType,
        days_per_row: int = 1,
        regroup: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]] = iter,
    ) -> DataFrame:
        """Apply `kernel` to small batches of `rows`, passing in the trees for their stores."""
        features = self.inputs
        broadcast_trees = self._linked
        batch_size = max(ROWS_PER_BATCH // days_per_row, 1)

        def score_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in regroup(batches):
                for start in range(0, len(batch), batch_size):
                    yield kernel(
                        broadcast_trees.value, batch.slice(start, batch_size)
                    ).select(output_schema.names)

        def score_shard(shard: pa.Table, nodes: pa.Table) -> pa.Table:
            trees = flatten_trees(nodes, features)
            batches = shard.to_batches(batch_size) or [
                pa.RecordBatch.from_pylist([], shard.schema)
            ]
            return pa.Table.from_batches(
                kernel(trees, batch).select(output_schema.names) for batch in batches
            )

        if broadcast_trees is not None:
            return rows.mapInArrow(score_partition, output_schema)
        sharded_df, replicated_nodes_df = self._shard(
            rows, ROWS_PER_SHARD // days_per_row
        )
        cogrouped = sharded_df.groupBy("store_id", "shard").cogroup(
            replicated_nodes_df.groupBy("store_id", "shard")
        )
        return cogrouped.applyInArrow(score_shard, output_schema)

    def _shard(
        self, rows: DataFrame, rows_per_shard: int
    ) -> tuple[DataFrame, DataFrame]:
        """Hash each store's rows into shards of about `rows_per_shard` and replicate its nodes to each shard."""
        rows = materialize(rows)
        shard_counts_df = summarize(
            rows, ["store_id"], {"n_shards": f"ceil(count(*) / {rows_per_shard})"}
        )
        shard_expr = "pmod(xxhash64(*), n_shards) AS shard"
        all_shards_expr = "explode(sequence(0, n_shards - 1)) AS shard"
        return (
            join_by_store(rows, shard_counts_df).selectExpr("*", shard_expr),
            join_by_store(self.nodes, shard_counts_df).selectExpr("*", all_shards_expr),
        )
