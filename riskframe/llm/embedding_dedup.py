"""Near-duplicate detection for embeddings using an inverted index and product quantization.

Each distinct vector is assigned to one inverted list, stored as a PQ code of its residual, and
probes the nearest few lists as a query. Lookup tables give its approximate distance to each list
member. A pair is pruned only if that distance is too large even after allowing for quantization
error, and the remaining candidates are verified by exact cosine similarity. Only the choice of
probed lists can therefore reduce recall. Queries are shuffled as one byte per dimension, and
full-precision vectors are joined in for the candidates only.

Lists are split into tiles of bounded size, and each tile emits neighbour counts and connected
components instead of pairs. Members within half the threshold angle of their centroid form the
list's core. They are guaranteed to match each other, so a huge cluster of near-duplicates takes
linear time.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count_if,
    expr,
    lit,
    pmod,
    xxhash64,
)

from riskframe.llm.groups import (
    TileComponents,
    assign_buckets,
    with_components,
    with_group_totals,
)
from riskframe.llm.product_quantizer import (
    SUBSPACE_WIDTH,
    ProductQuantizer,
    quantize_to_int8,
    normalize_rows,
)
from riskframe.llm.vectors import FINITE_EMBEDDING, as_matrix
from riskframe.llm.workers import apply_batch_udf
from riskframe.operators.joins import build_key_filter
from riskframe.sources.scratch import Store, materialize, workspace
from riskframe.sources.tables import create_local_dataframe

SAMPLE_ROWS_PER_LIST = 8
ROUNDING_MARGIN = 1e-4
TILE_KEY = ["list", "block", "lot"]
INDEX_ENTRY_TYPE = """struct<home: int, in_core: boolean, visits: array<int>,
    code: binary, error: float, rounded: binary, rounding_error: float>"""
CANDIDATE_SCHEMA = "list int, block bigint, lot bigint, leader bigint, visiting boolean"
TILE_SCHEMA = "leader bigint, n_links bigint, smallest bigint"


@dataclass(frozen=True)
class CosineSearchConfig:
    """Similarity threshold and tuning parameters for the neighbour search.

    ``recall`` is the target recall for pairs at exactly ``min_cosine``; it is higher for more
    similar pairs. The quantizer is fitted on at most ``sample_rows`` vectors. The number of lists
    is the square root of the vector count, provided the sample is large enough. Each side of a
    tile holds about ``tile_rows`` vectors.
    """

    min_cosine: float = 0.95
    recall: float = 0.99
    sample_rows: int = 32_768
    tile_rows: int = 2048

    def __post_init__(self):
        if not (0 < self.min_cosine < 1 and 0 < self.recall <= 1):
            raise ValueError("min_cosine and recall must lie between 0 and 1")


def find_near_duplicate_vectors(
    vectors: DataFrame, config: CosineSearchConfig = CosineSearchConfig()
) -> DataFrame:
    """Return ``(vec_id, n_links, component_id, kept)`` for each ``(vec_id, embedding)`` row.

    ``n_links`` counts the other vectors found with a double-precision cosine similarity of at
    least ``min_cosine``. ``component_id`` is the minimum id in the connected component, and
    ``kept`` flags the row with that id. Null vectors, zero vectors and vectors with a null or
    non-finite element match nothing. Short vectors are zero-padded. Duplicate rows count once,
    rows with a null id are dropped, other columns are ignored, and empty input returns no rows.
    """
    df = vectors.selectExpr("bigint(vec_id) AS vec_id", "embedding").filter(
        "vec_id IS NOT NULL"
    )
    with workspace(vectors.sparkSession, "near-vectors") as store:
        valid_df = _filter_valid_vectors(df)
        duplicates = store(_find_exact_duplicates(valid_df))
        matches = _search_neighbours(
            valid_df, duplicates.filter("vec_id = leader"), config, store
        )
        totals = matches.groupBy("leader").agg(F.sum("n_links").alias("n_links"))
        counts = duplicates.join(store(totals), "leader", "left").selectExpr(
            "vec_id", "coalesce(n_links, 0) + weight - 1 AS n_links"
        )
        nodes = df.select("vec_id").distinct().join(counts, "vec_id", "left").fillna(0)
        edges = matches.select("leader", "smallest").union(
            duplicates.select("vec_id", "leader")
        )
        return materialize(with_components(nodes, "vec_id", edges, store), "classes")


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    """Keep finite, non-zero vectors and add a ``digest`` hash for exact deduplication."""
    digest = (
        "struct(size(embedding) AS width, xxhash64(embedding), xxhash64(1, embedding))"
    )
    valid_df = df.filter(f"{FINITE_EMBEDDING} AND exists(embedding, x -> x != 0)")
    return valid_df.withColumn("digest", expr(digest))


def _find_exact_duplicates(valid_df: DataFrame) -> DataFrame:
    """Group identical vectors and return ``(digest, vec_id, leader, weight)`` for each id.

    ``leader`` is the group's minimum id and ``weight`` is its size.
    """
    digests = valid_df.groupBy("vec_id").agg(F.min("digest").alias("digest"))
    aggregations = {"leader": "min(vec_id)", "weight": "count(1)"}
    return with_group_totals(digests, "digest", "vec_id", aggregations)


def _join_embeddings(valid_df: DataFrame, leaders: DataFrame) -> DataFrame:
    """Join each row of ``leaders`` to its ``embedding``."""
    join_keys = ["vec_id", "digest"]
    return valid_df.join(leaders, join_keys).dropDuplicates(join_keys).drop(*join_keys)


def _search_neighbours(
    valid_df: DataFrame, leaders: DataFrame, config: CosineSearchConfig, store: Store
) -> DataFrame:
    """Return partial neighbour counts and edges spanning each component, as ``TILE_SCHEMA``."""
    spark = valid_df.sparkSession
    n_vectors, width = leaders.selectExpr("count(1)", "max(digest.width)").first()
    if not n_vectors:
        return create_local_dataframe(spark, [], TILE_SCHEMA)
    sample = _sample_vectors(valid_df, leaders, n_vectors, config.sample_rows)
    quantizer = spark.sparkContext.broadcast(
        _fit_quantizer(sample, n_vectors, width, config)
    )
    distinct_df = _join_embeddings(valid_df, leaders)
    entry = apply_batch_udf(
        spark,
        col("embedding"),
        lambda batch: _build_index_entries(batch, quantizer.value, config.min_cosine),
        INDEX_ENTRY_TYPE,
    )
    index = store(
        distinct_df.withColumn("entry", entry).select(*distinct_df.columns, "entry.*")
    )
    return store(
        _search_tiles(index, quantizer, config, store).union(_find_core_edges(index))
    )


def _sample_vectors(
    valid_df: DataFrame, leaders: DataFrame, n_vectors: int, size: int
) -> pa.ChunkedArray:
    """Sample at most ``size`` distinct vectors, ordered deterministically by a hash of the id."""
    hashed = leaders.withColumn("draw", pmod(xxhash64("leader"), lit(n_vectors)))
    sampled_leaders = (
        hashed.filter(col("draw") < size).orderBy("draw", "leader").limit(size)
    )
    sample = _join_embeddings(valid_df, broadcast(sampled_leaders)).toArrow()
    return sample.sort_by([("draw", "ascending"), ("leader", "ascending")])["embedding"]


def _fit_quantizer(
    sample: pa.ChunkedArray, n_vectors: int, width: int, config: CosineSearchConfig
) -> ProductQuantizer:
    normalized = normalize_rows(
        _rescale_vectors(sample, SUBSPACE_WIDTH * math.ceil(width / SUBSPACE_WIDTH))
    )
    n_lists = min(
        math.isqrt(n_vectors), math.ceil(len(normalized) / SAMPLE_ROWS_PER_LIST)
    )
    return ProductQuantizer.fit(normalized, n_lists, config.min_cosine, config.recall)


def _build_index_entries(
    vectors: pa.ListArray, quantizer: ProductQuantizer, min_cosine: float
) -> Iterator[tuple]:
    """Build an ``INDEX_ENTRY_TYPE`` tuple for each vector.

    Any two lists are probed in one direction only, so no pair is counted twice.
    """
    normalized = normalize_rows(_rescale_vectors(vectors, quantizer.width))
    probes = quantizer.probes(normalized)
    list_ids = probes[:, 0]
    centroid_cosines = (normalized * normalize_rows(quantizer.centroids)[list_ids]).sum(
        axis=1
    )
    in_core = centroid_cosines >= math.cos(math.acos(min_cosine) / 2) + ROUNDING_MARGIN
    probe_mask = ((list_ids[:, None] + probes) % 2 == 0) == (list_ids[:, None] < probes)
    probe_mask[:, 0] = ~in_core
    codes, errors = quantizer.encode(normalized, list_ids)
    probed_lists = map(np.extract, probe_mask, probes.astype(np.int32))
    int8_codes, int8_errors = quantize_to_int8(normalized)
    encoded = (
        map(bytes, codes),
        errors.tolist(),
        map(bytes, int8_codes),
        int8_errors.tolist(),
    )
    return zip(list_ids.tolist(), in_core, probed_lists, *encoded, strict=True)


def _find_core_edges(index: DataFrame) -> DataFrame:
    """Count neighbours within each core and connect its members to the core's minimum id.

    The totals are safe to broadcast: one row per list, and the sample size bounds the list count.
    """
    core = index.filter("in_core")
    totals = core.groupBy("home").agg(
        expr("sum(weight) AS total"), expr("min(leader) first")
    )
    return core.join(broadcast(totals), "home").selectExpr(
        "leader", "total - weight", "first"
    )


def _search_tiles(
    index: DataFrame, quantizer: Broadcast, config: CosineSearchConfig, store: Store
) -> DataFrame:
    """Prefilter each tile on quantized codes, then verify the candidates at full precision."""
    prefiltered = (
        _build_tiles(index, config.tile_rows)
        .groupBy(TILE_KEY)
        .applyInArrow(
            lambda tile: _prefilter_tile(tile, quantizer.value, config.min_cosine),
            CANDIDATE_SCHEMA,
        )
    )
    candidates = store(prefiltered)
    vectors = index.select("leader", "weight", "home", "in_core", "embedding")
    joined = candidates.join(
        vectors.transform(build_key_filter(candidates, "leader")), "leader"
    )
    return joined.groupBy(TILE_KEY).applyInArrow(
        lambda tile: _find_tile_edges(tile, config.min_cosine), TILE_SCHEMA
    )


def _build_tiles(index: DataFrame, tile_rows: int) -> DataFrame:
    """Pair every member bucket (``block``) with every query bucket (``lot``) within each list.

    ``code`` holds the PQ-encoded residual for a member and the int8 unit vector for a query.
    """
    base_cols = ["leader", "home", "in_core"]
    members = index.selectExpr(
        *base_cols, "code", "error", "home AS list", "false AS visiting"
    )
    queries = index.selectExpr(
        *base_cols, "rounded", "rounding_error", "explode(visits)", "true"
    )
    combined = members.union(queries)
    bucket_counts = combined.groupBy("list").agg(
        ceil(count_if(~col("visiting")) / tile_rows).alias("n_blocks"),
        ceil(count_if("visiting") / tile_rows).alias("n_lots"),
    )
    joined = combined.join(
        broadcast(bucket_counts.filter("n_blocks > 0 AND n_lots > 0")), "list"
    )
    bucketed = assign_buckets(joined, "leader", "block", "n_blocks", to_all="visiting")
    return assign_buckets(bucketed, "leader", "lot", "n_lots", to_all="NOT visiting")


def _get_candidate_pairs(tile: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return member row indices, query row indices and a mask of the pairs to compare."""
    ids, list_ids, in_core, is_query = (
        tile[name].to_numpy() for name in ("leader", "home", "in_core", "visiting")
    )
    members = np.flatnonzero(~is_query)
    queries = np.flatnonzero(is_query)
    # Non-core members of the same list are paired in both directions; keep only one.
    mask = (list_ids[queries] != tile["list"][0].as_py()) | (
        ids[queries] < ids[members, None]
    )
    return members, queries, mask | in_core[members, None]


def _prefilter_tile(
    tile: pa.Table, quantizer: ProductQuantizer, min_cosine: float
) -> pa.Table:
    """Keep rows that could have a match, given the approximate distances and their errors."""

    def read_codes(indices: np.ndarray, dtype: type, width: int) -> np.ndarray:
        buffer = b"".join(tile["code"].take(indices).to_pylist())
        return np.frombuffer(buffer, dtype).reshape(-1, width)

    members, queries, pair_mask = _get_candidate_pairs(tile)
    query_vectors = normalize_rows(
        read_codes(queries, np.int8, quantizer.width).astype(np.float32)
    )
    codes = read_codes(members, np.uint8, len(quantizer.codebooks))
    squared_distances = quantizer.squared_distances(
        query_vectors, tile["list"][0].as_py(), codes
    )
    errors = tile["error"].to_numpy()
    max_distance = (
        math.sqrt(2 - 2 * min_cosine) + errors[members, None] + errors[queries]
    )
    in_range = pair_mask & (squared_distances <= max_distance**2 + ROUNDING_MARGIN)
    candidates = np.concatenate(
        [members[in_range.any(axis=1)], queries[in_range.any(axis=0)]]
    )
    return tile.select([*TILE_KEY, "leader", "visiting"]).take(candidates)


def _find_tile_edges(tile: pa.Table, min_cosine: float) -> pa.Table:
    members, queries, pair_mask = _get_candidate_pairs(tile)
    ids = tile["leader"].to_numpy()
    weights = tile["weight"].to_numpy()
    vectors = _rescale_vectors(tile["embedding"])
    norms = np.linalg.norm(vectors, axis=1)
    cosines = (
        vectors[members] @ vectors[queries].T / np.outer(norms[members], norms[queries])
    )
    is_match = pair_mask & (cosines >= min_cosine)

    n_links = np.zeros(len(ids), np.int64)
    components = TileComponents(len(ids))
    n_links[members], n_links[queries] = (
        is_match @ weights[queries],
        weights[members] @ is_match,
    )
    for member, neighbour_mask in zip(members, is_match, strict=True):
        components.link(member, queries[neighbour_mask])
    edges = pa.table(
        {"leader": ids, "n_links": n_links, "smallest": components.smallest(ids)}
    )
    return edges.filter(n_links > 0)


def _rescale_vectors(
    vectors: pa.Array | pa.ChunkedArray, width: int | None = None
) -> np.ndarray:
    """Cast to float64 and scale each row by a power of two to keep its squares in range."""
    matrix = as_matrix(vectors, width).astype(np.float64)
    _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))
    return np.ldexp(matrix, -exponents)
