"""Near-duplicate document detection using bottom-k sketches.

1. Sketch each document as its k smallest shingle hashes, and collapse exact duplicates to one
   representative.
2. Build an inverted index with prefix filtering. Similar sketches differ in only a few hashes, so
   they share one of their rarest, and only those are indexed. A frequently quoted passage is
   indexed only for documents that consist mostly of it.
3. Choose the member of each posting list with the highest ``typicality`` as its pivot. Lists with
   the same pivot form a candidate group, which is split into tiles of bounded size.
4. Within a tile, estimate each pair's Jaccard similarity from the sketch of its union, and verify
   passing pairs on their full shingle sets. A tile emits connected components rather than pairs.
5. Compare documents not connected to the pivot with all other tiles of the candidate group. No
   relevant pair is skipped, and the cost stays linear for a very large group of near-duplicates.
"""

from __future__ import annotations

import hashlib
import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    sha2,
    sort_array,
    struct,
    unhex,
)

from riskframe.llm.groups import (
    TileComponents,
    assign_buckets,
    with_components,
    with_group_totals,
)
from riskframe.llm.shingles import SHINGLE_WORDS, shingle_hashes, assign_shingle_ids
from riskframe.llm.vectors import as_matrix
from riskframe.llm.workers import apply_text_udf, sanitize_text
from riskframe.operators.joins import build_key_filter
from riskframe.sources.scratch import Store, materialize, workspace

TILE_SHINGLES = 1_000_000
# Added to each document's shingle count when sizing tiles, to account for pairwise comparisons.
DOCUMENT_OVERHEAD = 2_000
SKETCH_PADDING = np.iinfo(np.int64).max
DIGEST_BYTES = 16


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for matching documents whose shingle Jaccard similarity is at least ``percent``.

    The false negative rate is below ``miss_chance`` for pairs exactly at the threshold, and much
    lower for more similar or short documents. Pairs below the threshold never match.
    """

    percent: int = 80
    shingle_words: int = SHINGLE_WORDS
    sketch_size: int = 64
    miss_chance: float = 1e-7

    def __post_init__(self):
        if not 0 < self.percent <= 100 or self.max_mismatches >= self.sketch_size:
            raise ValueError(
                "percent must lie in 1..100 and be high enough for the sketch size"
            )

    @cached_property
    def max_mismatches(self) -> int:
        """Maximum number of unshared hashes allowed in the union sketch of a matching pair."""
        size = self.sketch_size
        mismatch_prob = 1 - self.percent / 100
        tail_prob = 0.0
        for count in range(size, 0, -1):
            tail_prob += (
                math.comb(size, count)
                * mismatch_prob**count
                * (1 - mismatch_prob) ** (size - count)
            )
            if tail_prob > self.miss_chance:
                return count
        return 0


def near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Cluster near-duplicate documents by their full text.

    Returns one ``(doc_id, n_shingles, component_id, kept)`` row per document. ``component_id`` is
    the smallest id in the connected component, and that document is marked as ``kept``. A text
    that is null or has no words has no shingles and matches nothing. Duplicate rows count once,
    and if an id has several texts, the one with the most shingles is used. Rows with a null id
    are dropped, extra columns are ignored, and empty input produces empty output.
    """
    docs = docs.selectExpr("bigint(doc_id) AS doc_id", "text").filter(
        "doc_id IS NOT NULL"
    )
    with workspace(docs.sparkSession, "near-duplicates") as store:
        sketches = _deduplicate_by_id(store(_compute_sketches(docs, config)), store)
        exact_duplicates = store(_find_exact_duplicates(sketches))
        representatives = sketches.join(exact_duplicates, "doc_id", "left_anti")
        candidates = store(
            _build_candidate_groups(
                _build_inverted_index(representatives, store), tile_shingles, store
            )
        )
        candidate_docs = store(_fetch_candidate_docs(candidates, docs, sketches))
        edges = _verify_candidates(
            candidates, candidate_docs, config, tile_shingles, store
        )
        shingle_counts = sketches.groupBy("doc_id").agg(
            F.max("n_shingles").alias("n_shingles")
        )
        return materialize(
            with_components(
                shingle_counts, "doc_id", edges.union(exact_duplicates), store
            ),
            "classes",
        )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one row per document kept by :func:`near_duplicates`, preserving all columns."""
    kept_ids = near_duplicates(docs, config).filter("kept").select("doc_id")
    return docs.join(
        kept_ids, docs.doc_id == kept_ids.doc_id, "left_semi"
    ).dropDuplicates(["doc_id"])


def _compute_sketches(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Compute each document's shingle count, text digest, bottom-k sketch and ``slack``.

    ``slack`` is the maximum number of sketch mismatches allowed with any other document. Short
    texts have a tighter, deterministic bound.
    """

    def compute_sketch(text: bytes) -> tuple:
        hashes = shingle_hashes(text, config.shingle_words)
        digest = hashlib.sha256(text).digest()[:DIGEST_BYTES]
        return len(hashes), digest, hashes[: config.sketch_size]

    result = apply_text_udf(
        docs.sparkSession,
        lambda texts: [
            compute_sketch(text) for text in texts.cast(pa.binary()).tolist()
        ],
        "struct<n_shingles: bigint, digest: binary, sketch: array<bigint>>",
    )
    max_unshared = f"n_shingles * {100 - config.percent} DIV {config.percent}"
    return (
        docs.select("doc_id", result.alias("result"))
        .select("doc_id", "result.*")
        .selectExpr(
            "*", f"int(least({max_unshared}, {config.max_mismatches})) AS slack"
        )
    )


def _deduplicate_by_id(sketches: DataFrame, store: Store) -> DataFrame:
    """For each id, keep the text with the most shingles, breaking ties by digest.

    Ids with conflicting texts are rare, and are detected without shuffling the sketches.
    """
    sort_key = struct("n_shingles", "digest")
    conflicts = store(
        sketches.groupBy(col("doc_id").alias("owner"))
        .agg(F.min(sort_key).alias("least"), F.max(sort_key).alias("most"))
        .filter("least != most")
    )
    is_superseded = (col("doc_id") == col("owner")) & (sort_key != col("most"))
    return (
        sketches
        if conflicts.isEmpty()
        else sketches.join(conflicts, is_superseded, "left_anti")
    )


def _find_exact_duplicates(sketches: DataFrame) -> DataFrame:
    """Return ``(doc_id, leader)`` edges from each duplicate to the smallest id with its text."""
    digests = sketches.filter("n_shingles > 0").select("doc_id", "digest")
    duplicates = with_group_totals(
        digests, "digest", "doc_id", {"leader": "min(doc_id)"}, "count(1) > 1"
    )
    return duplicates.filter("doc_id != leader").select("doc_id", "leader")


def _build_inverted_index(sketches: DataFrame, store: Store) -> DataFrame:
    """Index the ``slack + 1`` rarest hashes of each sketch.

    Returns ``(value, doc_id, load, typicality)`` postings, where ``typicality`` is the summed
    document frequency of the sketch's shared hashes. Hashes unique to one sketch count towards
    the limit first and need no posting. Frequencies are materialized before the join so that
    adaptive query execution can split skewed join keys.
    """
    hashes = sketches.select(explode("sketch").alias("value"), "doc_id")
    shared_counts = store(hashes.groupBy("value").count().filter("count > 1"))
    rarest_first = sort_array(collect_set(struct("count", "value"))).alias("shared")
    n_postings = "greatest(slack + 1 - (size - size(shared)), 0)"
    return store(
        hashes.join(shared_counts, "value")
        .groupBy("doc_id")
        .agg(rarest_first, F.sum("count").alias("typicality"))
        .join(
            sketches.selectExpr(
                "doc_id", "n_shingles", "slack", "size(sketch) AS size"
            ),
            "doc_id",
        )
        .selectExpr(
            f"explode(slice(shared.value, 1, {n_postings})) AS value",
            "doc_id",
            f"n_shingles + {DOCUMENT_OVERHEAD} AS load",
            "typicality",
        )
    )


def _build_candidate_groups(
    postings: DataFrame, tile_shingles: int, store: Store
) -> DataFrame:
    """Merge posting lists that share a pivot into ``(pivot, doc_id, load, n_blocks)`` rows."""
    pivot_agg = {"pivot": "max_by(doc_id, struct(typicality, doc_id))"}
    with_pivot = with_group_totals(
        postings, "value", "doc_id", pivot_agg, "count(1) > 1"
    )
    candidates = store(with_pivot.select("pivot", "doc_id", "load").distinct())
    n_blocks_agg = {"n_blocks": f"ceil(sum(load) / {tile_shingles})"}
    return with_group_totals(candidates, "pivot", "doc_id", n_blocks_agg)


def _fetch_candidate_docs(
    candidates: DataFrame, docs: DataFrame, sketches: DataFrame
) -> DataFrame:
    """Return ``(doc_id, text, sketch, slack)`` for the documents in any candidate group."""
    filter_candidates = build_key_filter(candidates, "doc_id")
    join_keys = ["doc_id", "digest"]
    texts = filter_candidates(docs).select(
        "doc_id", sanitize_text("text").cast("binary").alias("text")
    )
    texts = texts.withColumn("digest", unhex(sha2("text", 256)).substr(1, DIGEST_BYTES))
    candidate_sketches = sketches.select(*join_keys, "sketch", "slack").join(
        candidates, "doc_id", "left_semi"
    )
    matched = texts.join(candidate_sketches.dropDuplicates(join_keys), join_keys)
    return matched.dropDuplicates(join_keys).drop("digest")


def _verify_candidates(
    candidates: DataFrame,
    candidate_docs: DataFrame,
    config: SimilarityConfig,
    tile_shingles: int,
    store: Store,
) -> DataFrame:
    """Return ``(doc_id, smallest)`` edges spanning each candidate group's connected components."""

    def find_edges(tiles: DataFrame) -> DataFrame:
        schema = "pivot bigint, doc_id bigint, smallest bigint, stray boolean"
        grouped = tiles.join(candidate_docs, "doc_id").groupBy("pivot", "block", "lot")
        return store(
            grouped.applyInArrow(lambda tile: _find_tile_edges(tile, config), schema)
        )

    blocks = assign_buckets(
        candidates, "doc_id", "block", "n_blocks", to_all="doc_id = pivot"
    )
    edges = find_edges(blocks.selectExpr("*", "0 AS lot", "true AS seeks"))
    multi_block_candidates = candidates.filter("n_blocks > 1 AND doc_id != pivot")
    if not multi_block_candidates.isEmpty():
        flagged_candidates = multi_block_candidates.join(edges, ["pivot", "doc_id"])
        edges = edges.union(
            find_edges(_build_unmatched_tiles(flagged_candidates, tile_shingles))
        )
    return edges.filter("doc_id != smallest").select("doc_id", "smallest")


def _build_unmatched_tiles(candidates: DataFrame, tile_shingles: int) -> DataFrame:
    """Build second-pass tiles for documents not connected to their pivot (``stray``).

    They are split into buckets (``lot``), and each bucket is paired with every block of its group.
    """
    n_buckets_agg = {"n_lots": f"ceil(sum(IF(stray, load, 0)) / {tile_shingles})"}
    with_probes = with_group_totals(
        candidates, "pivot", "doc_id", n_buckets_agg, "n_lots > 0"
    ).selectExpr("*", "explode(IF(stray, array(false, true), array(false))) AS seeks")
    blocks = assign_buckets(with_probes, "doc_id", "block", "n_blocks", to_all="seeks")
    return assign_buckets(blocks, "doc_id", "lot", "n_lots", to_all="NOT seeks")


def _find_tile_edges(tile: pa.Table, config: SimilarityConfig) -> pa.Table:
    """Compare each probe row (``seeks``) with the rows outside its component and link matches."""
    ids = tile["doc_id"].to_numpy()
    max_mismatches = tile["slack"].to_numpy()
    shingle_sets = assign_shingle_ids(tile["text"].to_pylist(), config.shingle_words)
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    sketches = as_matrix(tile["sketch"], config.sketch_size, padding=SKETCH_PADDING)

    components = TileComponents(len(ids))
    unvisited = np.ones(len(ids), bool)
    for row in np.flatnonzero(tile["seeks"].to_numpy()):
        unvisited[row] = False
        min_sizes = np.minimum(sizes, sizes[row])
        max_sizes = np.maximum(sizes, sizes[row])
        is_candidate = (
            unvisited
            & components.apart_from(row)
            & (100 * min_sizes >= config.percent * max_sizes)
        )
        candidates = np.flatnonzero(is_candidate)
        candidates = candidates[
            count_sketch_mismatches(sketches[row], sketches[candidates])
            <= max_mismatches[row]
        ]
        if len(candidates):
            intersection_sizes = _intersection_sizes(
                shingle_sets[row], [shingle_sets[i] for i in candidates]
            )
            union_sizes = sizes[row] + sizes[candidates] - intersection_sizes
            components.link(
                row,
                candidates[100 * intersection_sizes >= config.percent * union_sizes],
            )

    component_ids = components.smallest(ids)
    is_unmatched = ~np.isin(
        component_ids, component_ids[ids == tile["pivot"].to_numpy()]
    )
    return pa.table(
        {
            "pivot": tile["pivot"],
            "doc_id": ids,
            "smallest": component_ids,
            "stray": is_unmatched,
        }
    )


def count_sketch_mismatches(sketch: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Count the unshared hashes in the union sketch of ``sketch`` and each row of ``others``.

    The union sketch holds the pair's k smallest hashes, so the unshared fraction estimates the
    Jaccard distance. Sketches must be sorted ascending and padded to k with ``SKETCH_PADDING``.
    """
    k = len(sketch)
    insertion_points = np.searchsorted(sketch, others)
    is_valid = others != SKETCH_PADDING
    is_shared = is_valid & (sketch.take(insertion_points, mode="clip") == others)
    union_ranks = (
        np.arange(k) + insertion_points - (np.cumsum(is_shared, axis=1) - is_shared)
    )
    union_sizes = (
        np.count_nonzero(sketch != SKETCH_PADDING)
        + is_valid.sum(axis=1)
        - is_shared.sum(axis=1)
    )
    return np.minimum(union_sizes, k) - (is_shared & (union_ranks < k)).sum(axis=1)


def _intersection_sizes(shingles: np.ndarray, others: list[np.ndarray]) -> np.ndarray:
    offsets = np.cumsum([0, *map(len, others[:-1])])
    is_shared = np.isin(np.concatenate(others), shingles, kind="table")
    return np.add.reduceat(is_shared, offsets, dtype=np.int64)
