"""Joins against tables with one row per key. Sizes are always checked before broadcasting."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from riskframe.functions.sql_text import quoted

BROADCAST_BYTES = 32 * 1024 * 1024
ROW_OVERHEAD_BYTES = 32
HOT_KEY_ROWS = 250_000
MAX_HOT_KEYS = 10_000
BLOOM_ROW_BYTES = ROW_OVERHEAD_BYTES + 16
# At three bits per key, this many keys per 64-bit word gives a false positive rate of about 6%.
BLOOM_KEYS_PER_WORD = 10


def resolve_name_collisions(
    existing: Iterable[str], added: Iterable[str], suffix: str
) -> list[str]:
    """Return the ``added`` names, suffixing any that match ``existing`` case-insensitively."""
    used = {name.lower() for name in existing}
    names = [name + suffix if name.lower() in used else name for name in added]
    for name in names:
        if name.lower() in used:
            raise ValueError(
                f"column {name!r} would appear twice; choose another suffix"
            )
        used.add(name.lower())
    return names


def join_rollup(
    df: DataFrame, rollup_df: DataFrame, key: str, suffix: str = ""
) -> DataFrame:
    """Left-join a per-key rollup to ``df``. Entities without history get nulls, even for counts."""
    existing = [name for name in df.columns if name != key]
    return df.join(
        rollup_df.toDF(*resolve_name_collisions(existing, rollup_df.columns, suffix)),
        key,
        "left",
    )


def can_broadcast(df: DataFrame) -> bool:
    """Scan ``df`` to check whether its estimated size is within the broadcast threshold."""
    size_expr = f"sum(octet_length(to_json(struct(*))) + {ROW_OVERHEAD_BYTES})"
    return (df.selectExpr(size_expr).first()[0] or 0) <= BROADCAST_BYTES


def build_key_filter(
    entities_df: DataFrame, key: str | list[str]
) -> Callable[[DataFrame], DataFrame]:
    """Build a pre-filter that drops rows that cannot match in a later join with ``entities_df``.

    A small key set is broadcast to filter the table before the shuffle. A Bloom filter fits about
    ten times as many keys in the same space but allows false positives. Beyond that, filtering
    would need its own shuffle, so the filter is a no-op. The join drops any remaining non-matches.
    """
    keys_df = entities_df.select(key)
    if can_broadcast(keys_df):
        return lambda df: df.join(broadcast(keys_df), key, "left_semi")
    n_words = BROADCAST_BYTES // BLOOM_ROW_BYTES
    if keys_df.count() <= n_words * BLOOM_KEYS_PER_WORD:
        return _build_bloom_filter(keys_df, n_words)
    return lambda df: df


def lookup_join(
    facts_df: DataFrame, lookup_df: DataFrame, on: str, keys_df: DataFrame | None = None
) -> DataFrame:
    """Left-join a lookup table with one row per key to a fact table whose keys may be skewed.

    ``keys_df`` optionally supplies the fact table's join key column from a cheaper source.
    """
    if can_broadcast(lookup_df):
        return facts_df.join(broadcast(lookup_df), on, "left")
    return salted_join(
        facts_df, lookup_df, on, facts_df if keys_df is None else keys_df
    )


def salted_join(
    facts_df: DataFrame, lookup_df: DataFrame, on: str, keys_df: DataFrame
) -> DataFrame:
    """Left-join with salting, shuffling each hot key across tasks in proportion to its row count.

    Only the lookup rows of hot keys are replicated. The salt is a hash of the fact row, so
    partitioning is deterministic across task retries. The rows per task scale up for very large
    tables, so that at most ``MAX_HOT_KEYS`` hot keys are broadcast.
    """
    rows_per_task = max(HOT_KEY_ROWS, math.ceil(keys_df.count() / MAX_HOT_KEYS))
    hot_keys_df = broadcast(
        keys_df.groupBy(on)
        .agg(expr(f"CAST(ceil(count(1) / {rows_per_task}) AS INT) AS _ways"))
        .filter("_ways > 1")
    )
    row_hash = f"hash({', '.join(map(quoted, facts_df.columns))})"
    salted_df = facts_df.join(hot_keys_df, on, "left").selectExpr(
        "*", f"pmod({row_hash}, coalesce(_ways, 1)) AS _salt"
    )
    replicated_df = lookup_df.join(hot_keys_df, on, "left").selectExpr(
        "*", "explode(sequence(0, coalesce(_ways, 1) - 1)) AS _salt"
    )
    return (
        salted_df.drop("_ways")
        .join(replicated_df.drop("_ways"), [on, "_salt"], "left")
        .drop("_salt")
    )


def _build_bloom_filter(
    keys_df: DataFrame, n_words: int
) -> Callable[[DataFrame], DataFrame]:
    """Build a blocked Bloom filter in which each key sets three bits in one of ``n_words`` words.

    Keys on both sides are cast to the same type before hashing.
    """
    casts = (
        f"try_cast({quoted(name)} AS {data_type})" for name, data_type in keys_df.dtypes
    )
    key_hash = f"xxhash64({', '.join(casts)})"
    word_index = f"pmod(shiftright({key_hash}, 18), {n_words})"
    mask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
        for shift in (0, 6, 12)
    )
    bloom_df = keys_df.groupBy(expr(f"{word_index} AS _word")).agg(
        expr(f"bit_or({mask}) AS _bits")
    )
    may_match = expr(f"_word = {word_index} AND _bits = (_bits | {mask})")
    return lambda df: df.join(broadcast(bloom_df), may_match, "left_semi")
