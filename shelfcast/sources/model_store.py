"""Persistence for the per-store boosted tree models and the count model pooled across all stores."""

from __future__ import annotations

import json
from collections.abc import Collection, Iterable, Mapping
from dataclasses import asdict
from typing import Any
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators.boosting import TreeNode
from shelfcast.operators.counts import CountModel
from shelfcast.operators.models import StoreTrees
from shelfcast.sources import files, schemas

STORE_MODELS = "models"
POOLED_MODEL = "pooled_model"


def build_tree_node_table(
    spark: SparkSession, models: Mapping[str, Iterable[TreeNode]]
) -> DataFrame:
    """Build a DataFrame of each store's tree nodes for scoring with `StoreTrees`."""
    rows = [(store, *node) for store, nodes in models.items() for node in nodes]
    columns = {name: [row[i] for row in rows] for i, name in enumerate(schemas.TREES)}
    return spark.createDataFrame(pa.table(columns), schemas.to_ddl(schemas.TREES))


class ModelStore:
    """Model storage with one directory per store, holding tree nodes as Parquet and metadata as JSON.

    The metadata lists the features and settings. It is written last and acts as a commit marker,
    so a partially written model is never treated as saved.
    """

    def __init__(self, spark: SparkSession, model_dir: str) -> None:
        self._spark = spark
        self._folder = model_dir

    @classmethod
    def open(cls, spark: SparkSession, model_dir: str) -> ModelStore:
        """Open the existing models in `model_dir`, which may also be the `work_dir` of a training run."""
        nested_dir = (
            f"{files.require_path(spark, model_dir, 'The model folder')}/{STORE_MODELS}"
        )
        return cls(spark, nested_dir if files.exists(spark, nested_dir) else model_dir)

    def _path(self, store: str, name: str) -> str:
        return f"{self._folder}/{quote(store, safe='')}/{name}"

    def save(
        self, store: str, nodes: Iterable[TreeNode], metadata: Mapping[str, Any]
    ) -> None:
        """Save the model for `store`, overwriting any existing one."""
        self.withdraw(store)
        nodes_df = build_tree_node_table(self._spark, {store: nodes}).coalesce(1)
        files.write_over(nodes_df, self._path(store, "trees"))
        files.write_text(
            self._spark, self._path(store, "model.json"), json.dumps(metadata)
        )

    def withdraw(self, store: str) -> None:
        """Invalidate the saved model for `store`, if any, by clearing its metadata."""
        if self.describe(store):
            files.write_text(self._spark, self._path(store, "model.json"), "")

    def describe(self, store: str) -> dict[str, Any] | None:
        """Return the model metadata for `store`, or None if it has no committed model."""
        metadata_json = files.read_text(self._spark, self._path(store, "model.json"))
        return json.loads(metadata_json) if metadata_json else None

    def stores(self) -> list[str]:
        """List the stores that have a committed model."""
        return list(
            filter(
                self.describe, map(unquote, files.list_names(self._spark, self._folder))
            )
        )

    def nodes(self, stores: Collection[str]) -> DataFrame:
        """Read the tree nodes for `stores`. Raise FileNotFoundError if any store has no model."""
        if missing := sorted(store for store in stores if self.describe(store) is None):
            raise FileNotFoundError(
                f"There is no saved model in {self._folder} for {missing}"
            )
        if not stores:
            return build_tree_node_table(self._spark, {})
        reader = self._spark.read.schema(schemas.to_ddl(schemas.TREES))
        return reader.parquet(*(self._path(store, "trees") for store in stores))

    def load(self, stores: Collection[str]) -> StoreTrees:
        """Load the models for `stores`. Raise FileNotFoundError if any store has no model."""
        return StoreTrees(self.nodes(stores), stores)


def save_count_model(spark: SparkSession, model_dir: str, model: CountModel) -> None:
    """Save the pooled model with its feature list."""
    files.write_text(spark, f"{model_dir}/model.json", json.dumps(asdict(model)))


def load_count_model(spark: SparkSession, model_dir: str) -> CountModel:
    """Load the pooled model from `model_dir`."""
    model_data = json.loads(
        files.read_text(
            spark,
            files.require_path(spark, f"{model_dir}/model.json", "The pooled model"),
        )
    )
    return CountModel(
        model_data["weights"], model_data["record"], tuple(model_data["features"])
    )
