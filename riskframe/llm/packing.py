"""Pack documents into training sequences using hierarchical best-fit bin packing.

Chunks are hash-partitioned into groups of bounded size, and each group is packed with best-fit
decreasing. Nearly full bins are final. Underfull bins become the items of the next round, which
combines several groups, and so on up a merge tree. These rounds process only ids and lengths.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    struct,
)
from tokenizers import Tokenizer

from riskframe.llm.word_tokenizer import ID_BYTES, serialize_ids, text_encoder
from riskframe.llm.workers import apply_text_udf, unique_column_name
from riskframe.sources.scratch import materialize
from riskframe.sources.shipping import ship_library


@dataclass(frozen=True)
class PackingConfig:
    """Sequence length and merge tree parameters.

    Each task packs about ``group_items`` items. A bin is final once its fill ratio reaches
    ``nearly_full``. Each group carries its emptiest remaining bins over to the next round, capped
    so that ``fan_in`` groups fit in one task; the rest are also final. The cap costs very little:
    two bins can merge only if one is at most half full, and best fit leaves at most one such bin
    per group.
    """

    capacity: int = 2048
    nearly_full: float = 0.99
    group_items: int = 65_536
    fan_in: int = 16

    def __post_init__(self):
        if self.capacity < 1 or not 2 <= self.fan_in <= self.group_items:
            raise ValueError(
                "capacity must be positive, and fan_in from 2 to group_items"
            )


def chunk_documents(
    docs: DataFrame,
    tokenizer: Tokenizer,
    end_id: int,
    capacity: int = PackingConfig.capacity,
) -> DataFrame:
    """Tokenize each text in full and return ``(doc_id, piece, start, length, tokens)`` chunks.

    ``tokens`` holds the ids as little-endian uint32, the format data loaders read. ``end_id`` is
    appended to every document, so a null or empty text yields just that token. Only documents
    longer than ``capacity`` are split, into full chunks and a remainder. Every row is treated as
    a document, even with a duplicate or null id. Other columns are ignored.
    """
    spark = docs.sparkSession
    tokenizer_bc = spark.sparkContext.broadcast(tokenizer.to_str())
    stride = capacity * ID_BYTES

    def tokenize_and_chunk(texts: pa.StringArray) -> list[list[bytes]]:
        encode = text_encoder(tokenizer_bc.value)
        end_bytes = serialize_ids([end_id])
        documents = (ids + end_bytes for ids in encode(texts).tolist())
        return [
            [ids[i : i + stride] for i in range(0, len(ids), stride)]
            for ids in documents
        ]

    return (
        docs.select(
            "doc_id",
            apply_text_udf(spark, tokenize_and_chunk, "array<binary>").alias("pieces"),
        )
        .select("doc_id", posexplode("pieces").alias("piece", "tokens"))
        .selectExpr(
            "doc_id",
            "piece",
            f"piece * {capacity}L AS start",
            f"length(tokens) DIV {ID_BYTES} AS length",
            "tokens",
        )
    )


def pack(chunks: DataFrame, config: PackingConfig = PackingConfig()) -> DataFrame:
    """Pack rows into sequences by ``length``, adding or replacing ``sequence_id`` and ``offset``.

    Each sequence is contiguous from offset 0 and never exceeds the capacity. Duplicate rows are
    packed separately, and ties in length are broken by input order. Rows whose length is null,
    below 1 or above the capacity get nulls. Empty input returns no rows.
    """
    ship_library(chunks.sparkSession)
    id_column = unique_column_name(chunks, "item")
    # The generated ids depend on partitioning, so materialize them before shuffling on them.
    indexed = chunks.withColumn(id_column, monotonically_increasing_id())
    indexed = materialize(indexed.drop("sequence_id", "offset"), "pieces")
    n_groups = max(math.ceil(indexed.count() / config.group_items), 1)
    items = indexed.filter(col("length").between(1, config.capacity)).selectExpr(
        f"{id_column} AS item",
        "bigint(length) AS length",
        f"pmod(xxhash64({id_column}), {n_groups}) AS part",
    )
    assignments = _assign_bins(items, n_groups, config).toDF(
        id_column, "sequence_id", "offset"
    )
    return indexed.join(assignments, id_column, "left").drop(id_column)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed chunks into ``(sequence_id, tokens, doc_ids, offsets)`` rows."""
    sorted_chunks = sort_array(collect_list(struct("offset", "doc_id", "tokens")))
    return (
        packed.filter("sequence_id IS NOT NULL")
        .groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"))
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.tokens, X'', (so_far, more) -> so_far || more) AS tokens",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )


def best_fit(lengths: list[int], capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Assign each item in order to the fullest bin that fits it; return bin ids and offsets.

    A bin's id is the index of its first item.
    """
    open_bins: list[tuple[int, int]] = []
    bins, offsets = [], []
    for item_index, length in enumerate(lengths):
        best_index = bisect_left(open_bins, (length, 0))
        fits = best_index < len(open_bins)
        free_space, bin_id = (
            open_bins.pop(best_index) if fits else (capacity, item_index)
        )
        bins.append(bin_id)
        offsets.append(capacity - free_space)
        if free_space > length:
            insort(open_bins, (free_space - length, bin_id))
    return np.array(bins), np.array(offsets)


def _assign_bins(items: DataFrame, n_groups: int, config: PackingConfig) -> DataFrame:
    """Pack items recursively up the merge tree and return ``(item, bin, offset)`` rows."""
    schema = "item bigint, bin bigint, offset bigint, part bigint, residual_fill bigint"
    packed = items.groupBy("part").applyInArrow(
        lambda group: _pack_group(group, config), schema
    )
    assignments = materialize(packed, "bins")
    if n_groups == 1:
        return assignments.select("item", "bin", "offset")
    residual = assignments.filter("residual_fill > 0").selectExpr(
        "item", "residual_fill AS length", f"part DIV {config.fan_in} AS part"
    )
    parents = _assign_bins(residual, math.ceil(n_groups / config.fan_in), config)
    return assignments.join(
        parents.toDF("bin", "outer_bin", "shift"), "bin", "left"
    ).selectExpr(
        "item",
        "coalesce(outer_bin, bin) AS bin",
        "offset + coalesce(shift, 0) AS offset",
    )


def _pack_group(group: pa.Table, config: PackingConfig) -> pa.Table:
    """Pack one group with best-fit decreasing.

    ``residual_fill`` is the bin's total length on the first item of each bin carried over to the
    next round, and 0 on all other items.
    """
    group = group.sort_by([("length", "descending"), ("item", "ascending")])
    items = group["item"].to_numpy()
    lengths = group["length"].to_numpy()
    bins, offsets = best_fit(lengths.tolist(), config.capacity)
    bin_loads = np.bincount(bins, lengths, len(items)).astype(np.int64)
    underfull = np.flatnonzero(
        (bin_loads > 0) & (bin_loads < config.nearly_full * config.capacity)
    )
    emptiest_first = underfull[np.argsort(bin_loads[underfull], kind="stable")]
    residual_bins = emptiest_first[: config.group_items // config.fan_in]
    residual_fill = np.zeros_like(bin_loads)
    residual_fill[residual_bins] = bin_loads[residual_bins]
    columns = [items, items[bins], offsets, group["part"], residual_fill]
    return pa.table(columns, names=["item", "bin", "offset", "part", "residual_fill"])
