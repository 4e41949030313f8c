"""Skew-tolerant group aggregates, bucketing for pairwise comparisons, and connected components."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    lit,
    pmod,
    xxhash64,
)

from riskframe.operators.ordering import block_count
from riskframe.sources.scratch import Store


def with_group_totals(
    df: DataFrame,
    key: str,
    id_column: str,
    aggregations: Mapping[str, str],
    having: str = "true",
) -> DataFrame:
    """Add SQL aggregates over each row's group, keeping the groups that satisfy ``having``.

    A window would send a whole group to one task. Instead, totals are partially aggregated before
    the shuffle, replicated for each salt in use, and joined back on the key and a salt hashed
    from ``id_column``.
    """
    n_salts = block_count(df.sparkSession)
    salted = df.withColumn("salt", pmod(xxhash64(id_column), lit(n_salts)))
    agg_exprs = (expr(sql).alias(name) for name, sql in aggregations.items())
    groups = (
        salted.groupBy(key)
        .agg(*agg_exprs, collect_set("salt").alias("salt"))
        .filter(having)
    )
    return salted.join(groups.withColumn("salt", explode("salt")), [key, "salt"]).drop(
        "salt"
    )


def assign_buckets(
    df: DataFrame, id_column: str, bucket_column: str, n_buckets: str | int, to_all: str
) -> DataFrame:
    """Add ``bucket_column`` by hashing the id, replicating ``to_all`` rows to every bucket.

    Bucketing twice, with each side replicated across the other's buckets, produces the tiles of
    a pairwise comparison.
    """
    hash_bucket = f"array(pmod(xxhash64({id_column}), {n_buckets}))"
    buckets = f"IF({to_all}, sequence(0, {n_buckets} - 1), {hash_bucket})"
    return df.selectExpr("*", f"explode({buckets}) AS {bucket_column}")


def connected_components(edge_list: DataFrame, store: Store) -> DataFrame:
    """Return ``(node, component_id)`` for a two-column edge list.

    ``component_id`` is the minimum id in the component; that node itself is omitted. In each
    iteration, a node keeps only its minimum parent, jumps to that parent's parent, and connects
    its other parents to the minimum one. The edge count never grows, and path lengths halve. Both
    sides of each join are plain scans, so AQE can split partitions skewed by high-degree nodes.
    """
    edges = edge_list.toDF("one", "other")
    while True:
        edges = edges.filter("one != other").selectExpr(
            "greatest(one, other) AS node", "least(one, other) AS parent"
        )
        min_parents = store(edges.groupBy("node").agg(F.min("parent").alias("best")))
        joined = store(
            edges.distinct()
            .join(min_parents, "node")
            .join(min_parents.toDF("parent", "above"), "parent", "left")
        )
        if joined.filter("parent != best OR above IS NOT NULL").isEmpty():
            return joined.selectExpr("node", "parent AS component_id")
        edges = joined.selectExpr(
            "IF(parent = best, node, best) AS one", "coalesce(above, parent) AS other"
        )


def with_components(
    df: DataFrame, id_column: str, edges: DataFrame, store: Store
) -> DataFrame:
    """Add ``component_id`` and a ``kept`` flag marking the minimum id in each component."""
    components = connected_components(edges, store).withColumnRenamed("node", id_column)
    return (
        df.join(components, id_column, "left")
        .withColumn("component_id", coalesce("component_id", id_column))
        .withColumn("kept", col(id_column) == col("component_id"))
    )


class TileComponents:
    """Connected components within one tile, so its output is per row instead of per pair."""

    def __init__(self, n_rows: int):
        self.labels = np.arange(n_rows)

    def apart_from(self, row: int) -> np.ndarray:
        """Return a mask of the rows not yet connected to ``row``."""
        return self.labels != self.labels[row]

    def link(self, row: int, neighbours: np.ndarray) -> None:
        """Merge the components of ``neighbours`` into the component of ``row``."""
        merge_mask = np.zeros(len(self.labels), bool)
        merge_mask[self.labels[neighbours]] = True
        self.labels[merge_mask[self.labels]] = self.labels[row]

    def smallest(self, ids: np.ndarray) -> np.ndarray:
        """Return the minimum id in each row's component."""
        min_ids = np.full(len(ids), np.iinfo(np.int64).max)
        np.minimum.at(min_ids, self.labels, ids)
        return min_ids[self.labels]
