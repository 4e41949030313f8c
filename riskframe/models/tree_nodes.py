"""Read and write tree nodes in the Parquet format that MLlib uses to persist ensembles."""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import SparkSession

from riskframe.sources import files
from riskframe.sources.scratch import create_scratch_folder
from riskframe.sources.tables import create_local_dataframe

_TREE_SCHEMA = "treeID int, metadata string, weights double"
_NODE_SCHEMA = """
    treeID int, nodeData struct<
        id: int, prediction: double, impurity: double, impurityStats: array<double>,
        rawCount: bigint, gain: double, leftChild: int, rightChild: int,
        split: struct<
            featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>>
"""


class Node(NamedTuple):
    """A decision tree node: either a leaf with a prediction or a split.

    A numeric value goes left if it is at most ``bounds[0]``, and a category if it is in ``bounds``.
    """

    prediction: float
    feature: int
    bounds: list[float]
    left: int
    right: int
    gain: float = -1.0

    @property
    def is_leaf(self) -> bool:
        """Whether the node has no children."""
        return self.left < 0


def read_nodes(spark: SparkSession, model: GBTClassificationModel) -> list[list[Node]]:
    """Return each tree's nodes in pre-order, matching MLlib's node and leaf numbering."""
    model_dir = files.join_path(create_scratch_folder(spark, "trees"), "model")
    model.save(model_dir)
    nodes_df = spark.read.parquet(files.join_path(model_dir, "data")).select(
        "treeID", "nodeData.*"
    )
    fields = [
        "split.featureIndex",
        "split.leftCategoriesOrThreshold",
        "leftChild",
        "rightChild",
    ]
    nodes = [[] for _ in range(model.getNumTrees)]
    rows = nodes_df.select("treeID", "id", "prediction", *fields, "gain").collect()
    for tree_id, _, *node_values in sorted(rows):
        nodes[tree_id].append(Node(*node_values))
    return nodes


def build_ensemble(
    spark: SparkSession, trees: Sequence[Sequence[Node]], n_features: int
) -> GBTClassificationModel:
    """Build a GBT model that sums ``trees``, each given in pre-order with numeric splits only."""

    def build_metadata(class_name: str) -> str:
        metadata = {
            "class": f"org.apache.spark.ml.{class_name}",
            "timestamp": 0,
            "sparkVersion": spark.version,
            "uid": uuid.uuid4().hex,
            "paramMap": {"impurity": "variance"},
            "defaultParamMap": {},
            "numFeatures": n_features,
            "numTrees": len(trees),
        }
        return json.dumps(metadata)

    def to_record(i: int, node: Node) -> tuple:
        split = (node.feature, node.bounds, -1)
        return (
            i,
            node.prediction,
            0.0,
            [1.0, 0.0, 0.0],
            1,
            node.gain,
            node.left,
            node.right,
            split,
        )

    model_dir = create_scratch_folder(spark, "trees")
    tree_metadata = build_metadata("regression.DecisionTreeRegressionModel")
    tree_rows = [(tree_id, tree_metadata, 1.0) for tree_id in range(len(trees))]
    node_rows = [
        (i, to_record(*entry))
        for i, tree in enumerate(trees)
        for entry in enumerate(tree)
    ]
    tables = {
        "treesMetadata": (tree_rows, _TREE_SCHEMA),
        "data": (node_rows, _NODE_SCHEMA),
    }
    for name, rows_and_schema in tables.items():
        create_local_dataframe(spark, *rows_and_schema).coalesce(1).write.parquet(
            files.join_path(model_dir, name)
        )
    model_metadata = build_metadata("classification.GBTClassificationModel")
    create_local_dataframe(spark, [(model_metadata,)], "value string").write.text(
        files.join_path(model_dir, "metadata")
    )
    return GBTClassificationModel.load(model_dir)
