"""Exact top-k search by inner product.

Queries are partitioned into blocks and candidates into shards. Each (block, shard) pair is a tile,
processed with a matrix multiplication and a partial selection of each query's top candidates. The
per-tile results are merged by tree aggregation. Nothing is broadcast, and no task holds more than
one tile in memory.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    expr,
    flatten,
    floor,
    posexplode,
    sort_array,
    transform,
)
from pyspark.sql.types import IntegralType

from riskframe.llm.groups import assign_buckets
from riskframe.llm.vectors import FINITE_EMBEDDING, as_matrix
from riskframe.sources.shipping import ship_library

TILE_VALUES = 2**21
MAX_SCORES_PER_BATCH = 2**21
FAN_IN = 64


def quantize(vectors: DataFrame, scale: int) -> DataFrame:
    """Quantize each component x to the integer ``floor(scale * x)`` so that scores are exact.

    Rows whose vector is null or contains a null or non-finite component are dropped.
    """
    quantized = transform("embedding", lambda x: floor(x.cast("double") * scale))
    return vectors.filter(FINITE_EMBEDDING).withColumn("embedding", quantized)


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    tile_values: int = TILE_VALUES,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Return up to ``k`` top candidates per query as ``(query_id, rank, vec_id, score)`` rows.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. Self-matches by id are
    excluded, and ties go to the smaller id. Integer vectors give exact scores, which must fit a
    ``bigint``; others give doubles. Each side of a tile holds about ``tile_values`` components.

    Duplicate rows count once. Rows with a null id, a null vector, or a null or non-finite
    component are dropped. Shorter vectors are zero-padded. An empty input returns no rows.
    """
    if k < 1 or fan_in < 2:
        raise ValueError("k must be at least 1, and fan_in at least 2")
    spark = queries.sparkSession
    ship_library(spark)
    queries = _filter_valid_vectors(queries)
    candidates = _filter_valid_vectors(candidates)
    n_blocks = _compute_partition_count(queries, tile_values)
    min_shards = math.ceil(
        int(spark.conf.get("spark.sql.shuffle.partitions")) / n_blocks
    )
    n_shards = max(_compute_partition_count(candidates, tile_values), min_shards)

    combined = queries.selectExpr("*", "true AS asks").union(
        candidates.selectExpr("*", "false")
    )
    sharded = assign_buckets(combined, "vec_id", "shard", n_shards, to_all="asks")
    tiles = assign_buckets(sharded, "vec_id", "block", n_blocks, to_all="NOT asks")
    is_integral = isinstance(
        tiles.schema["embedding"].dataType.elementType, IntegralType
    )
    hit_schema = (
        f"struct<cost: {'bigint' if is_integral else 'double'}, vec_id: bigint>"
    )
    partial_hits = tiles.groupBy("block", "shard").applyInArrow(
        lambda tile: _search_tile(tile, k),
        f"query_id bigint, shard bigint, hits array<{hit_schema}>",
    )
    return (
        _merge_top_k(partial_hits, n_shards, k, fan_in)
        .select("query_id", posexplode("hits").alias("place", "hit"))
        .selectExpr(
            "query_id", "place + 1 AS rank", "hit.vec_id", "0 - hit.cost AS score"
        )
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    projected = vectors.selectExpr("bigint(vec_id) AS vec_id", "embedding")
    return projected.filter(f"vec_id IS NOT NULL AND {FINITE_EMBEDDING}")


def _compute_partition_count(vectors: DataFrame, tile_values: int) -> int:
    n_values = vectors.selectExpr(
        "count(1) * greatest(max(size(embedding)), 1)"
    ).first()[0]
    return max(math.ceil(n_values / tile_values), 1)


def _merge_top_k(
    partial_hits: DataFrame, n_shards: int, k: int, fan_in: int
) -> DataFrame:
    """Merge each query's hit lists ``fan_in`` at a time, sorting by negated score and then id."""
    top_hits = F.slice(sort_array(flatten(collect_list("hits"))), 1, k).alias("hits")
    merged = partial_hits.groupBy("query_id", expr(f"shard DIV {fan_in} AS shard")).agg(
        top_hits
    )
    n_remaining = math.ceil(n_shards / fan_in)
    return merged if n_remaining == 1 else _merge_top_k(merged, n_remaining, k, fan_in)


def _search_tile(tile: pa.Table, k: int) -> pa.Table:
    ids = tile["vec_id"].to_numpy()
    vectors = as_matrix(tile["embedding"])
    is_query = tile["asks"].to_numpy()
    query_ids, queries = _deduplicate_by_id(ids[is_query], vectors[is_query])
    candidate_ids, candidates = _deduplicate_by_id(ids[~is_query], vectors[~is_query])
    compute_dtype, score_dtype = _select_dtypes(vectors)
    candidates = candidates.astype(compute_dtype).T

    counts, costs, hit_ids = [], [], []
    n_batches = 1 + len(query_ids) * len(candidate_ids) // MAX_SCORES_PER_BATCH
    for batch in np.array_split(np.arange(len(query_ids)), n_batches):
        cost = -(queries[batch].astype(compute_dtype) @ candidates).astype(score_dtype)
        # Select k + 1 candidates because one may be a self-match.
        hit_mask = _bottom_k_mask(cost, k + 1) & (
            query_ids[batch, None] != candidate_ids
        )
        counts.append(hit_mask.sum(axis=1))
        costs.append(cost[hit_mask])
        hit_ids.append(candidate_ids[np.nonzero(hit_mask)[1]])

    hits = pc.make_struct(
        *map(np.concatenate, (costs, hit_ids)), field_names=["cost", "vec_id"]
    )
    offsets = np.cumulative_sum(np.concatenate(counts), include_initial=True)
    shards = np.full(len(query_ids), tile["shard"][0].as_py())
    return pa.table(
        {
            "query_id": query_ids,
            "shard": shards,
            "hits": pa.ListArray.from_arrays(offsets, hits),
        }
    )


def _deduplicate_by_id(
    ids: np.ndarray, vectors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    unique_ids, first_indices = np.unique(ids, return_index=True)
    return unique_ids, vectors[first_indices]


def _select_dtypes(vectors: np.ndarray) -> tuple[type, type]:
    """Return the compute and score dtypes. Doubles represent integer sums exactly up to 2^53."""
    if vectors.dtype.kind == "f":
        return np.float64, np.float64
    max_abs = max(int(vectors.max(initial=0)), -int(vectors.min(initial=0)))
    return np.float64 if max_abs**2 * vectors.shape[1] <= 2**53 else object, np.int64


def _bottom_k_mask(costs: np.ndarray, k: int) -> np.ndarray:
    """Return a mask of the ``k`` lowest costs per row, breaking ties by lowest column index."""
    if costs.shape[1] <= k:
        return np.ones(costs.shape, bool)
    kth_cost = np.partition(costs, k - 1, axis=1)[:, k - 1, None]
    is_lower = costs < kth_cost
    is_tied = costs == kth_cost
    remaining_slots = k - is_lower.sum(axis=1, keepdims=True)
    return is_lower | (
        is_tied & (np.cumsum(is_tied, axis=1, dtype=np.int32) <= remaining_slots)
    )
