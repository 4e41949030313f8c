"""Deterministic holdout splits, stratified folds and class-balanced sampling.

All randomness comes from a seeded hash of a unique key or sample index. Results therefore do not
depend on row order or partitioning, and recomputing a partition produces the same rows.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, count_if, lit, shiftright

from riskframe.functions.columns import seeded_hash
from riskframe.functions.sql_text import quoted
from riskframe.operators import ordering
from riskframe.operators.reshape import union_all
from riskframe.sources.scratch import cached, checkpointed

SPLIT = "split"
TRAIN_CONDITION = f"{SPLIT} = 'train'"
HOLDOUT_CONDITION = f"{SPLIT} = 'valid'"
FOLD = "fold"

HOLDOUT_FRACTION = 0.2
HOLDOUT_SEED = 666
N_FOLDS = 5
FOLD_SEED = 42
MAX_BROADCAST_DRAWS = 1_500_000
HISTOGRAM_BITS = 10
MAX_SORTED_DRAWS = 100_000

_POSITION = "_position"


def holdout_split(
    df: DataFrame,
    key: str,
    fraction: float = HOLDOUT_FRACTION,
    seed: int = HOLDOUT_SEED,
) -> DataFrame:
    """Add ``split``: ``valid`` for exactly ``ceil(fraction * n)`` random rows, else ``train``."""
    return _add_split_column(df, build_holdout_condition(df, key, fraction, seed))


def build_holdout_condition(
    df: DataFrame,
    key: str,
    fraction: float = HOLDOUT_FRACTION,
    seed: int = HOLDOUT_SEED,
) -> str:
    """Return a SQL predicate matching the rows of ``df`` that :func:`holdout_split` holds out.

    The holdout contains the rows with the lowest hashes. Successively finer histograms narrow down
    the threshold until its bucket is small enough to sort; the table itself is never shuffled.
    """
    hash_expr = seeded_hash(key, seed)
    hashes = df.selectExpr(f"{hash_expr} AS draw")
    target_rank = math.ceil(_to_exact_fraction(fraction) * df.count())
    if not target_rank:
        return "false"
    for shift in range(64 - HISTOGRAM_BITS, 0, -HISTOGRAM_BITS):
        bucket = shiftright("draw", shift)
        buckets, counts = zip(
            *sorted(hashes.groupBy(bucket).count().collect()), strict=True
        )
        idx = bisect_left(list(accumulate(counts)), target_rank)
        hashes = hashes.filter(bucket == buckets[idx])
        target_rank = target_rank - sum(counts[:idx])
        if counts[idx] <= MAX_SORTED_DRAWS:
            break
    threshold = hashes.orderBy("draw").limit(target_rank).agg(F.max("draw")).first()[0]
    return f"{hash_expr} <= {threshold}L"


def stable_holdout_split(
    df: DataFrame,
    key: str,
    fraction: float = HOLDOUT_FRACTION,
    seed: int = HOLDOUT_SEED,
) -> DataFrame:
    """Add ``split`` based only on each key's hash, so new rows never reassign existing ones."""
    threshold = math.floor(_to_exact_fraction(fraction) * 2**64) - 2**63
    return _add_split_column(df, f"{seeded_hash(key, seed)} < {threshold}L")


def assign_stratified_folds(
    df: DataFrame, key: str, label: str, n_folds: int = N_FOLDS, seed: int = FOLD_SEED
) -> DataFrame:
    """Add ``fold`` round-robin in hash order, so each class's fold sizes differ by at most 1."""
    numbered = _number_within_classes(df, key, label, seed)
    fold_expr = f"CAST(({_POSITION} - 1) % {n_folds} AS INT) AS {FOLD}"
    return numbered.selectExpr(*map(quoted, df.columns), fold_expr)


@dataclass(frozen=True)
class EpochShape:
    """Batch count, batch size and class ratio of an epoch. Positives come first in each batch."""

    n_batches: int = 1_000
    batch_size: int = 250
    positive_share: float = 0.5

    @property
    def n_draws(self) -> int:
        """Total number of samples across all batches."""
        return self.n_batches * self.batch_size


@dataclass(frozen=True)
class BalancedSampler:
    """Samples uniformly with replacement from each class of a binary label.

    Keys are numbered once within each class. Random positions are joined to those keys and then to
    the rows, so only sampled rows are repartitioned. An empty class yields no samples.
    """

    rows: DataFrame
    numbered: DataFrame
    key: str
    label: str
    class_sizes: dict[int, int]

    @classmethod
    def over(cls, df: DataFrame, key: str, label: str) -> BalancedSampler:
        """Create a sampler for ``df``, whose rows must be uniquely identified by ``key``."""
        class_sizes = dict(
            df.filter(col(label).isin(0, 1)).groupBy(label).count().collect()
        )
        numbered = _number_within_classes(df.select(key, label), key, label, seed=0)
        return cls(df, numbered, key, label, class_sizes)

    def checkpointed(self) -> BalancedSampler:
        """Return a copy with the numbered keys checkpointed for reuse across epochs."""
        return replace(self, numbered=checkpointed(self.numbered))

    def batches(self, shape: EpochShape, seed: int) -> DataFrame:
        """Return one row per sample, with its key, label, ``batch_no`` and ``draw_no``."""
        samples = _broadcast_if_small(self._draws(shape, seed), shape.n_draws)
        return self.numbered.join(samples, [self.label, _POSITION]).drop(_POSITION)

    @contextmanager
    def epochs(
        self,
        shape: EpochShape,
        seeds: Sequence[int],
        n_partitions: int,
        prepare: Callable[
            [DataFrame, list[str]], DataFrame
        ] = lambda df, keep_columns: df,
    ) -> Iterator[list[DataFrame]]:
        """Yield a list with the rows that :meth:`batches` samples for each seed, using one scan.

        Consume the DataFrames inside the ``with`` block. Each sampled row is shuffled, prepared and
        cached once, then replicated by its sample count. ``prepare`` receives the sampled rows and
        the names of the columns it must preserve.
        """
        samples = union_all(
            self._draws(shape, s).withColumn("seed", lit(s)) for s in set(seeds)
        )
        counts_per_seed = array(
            *(count_if(col("seed") == seed).cast("int") for seed in seeds)
        )
        counts = samples.groupBy(self.label, _POSITION).agg(
            counts_per_seed.alias("_copies")
        )
        max_rows = shape.n_draws * len(seeds)
        keys = self.numbered.join(
            _broadcast_if_small(counts, max_rows), [self.label, _POSITION]
        )
        sampled = self.rows.join(
            _broadcast_if_small(keys.select(self.key, "_copies"), max_rows), self.key
        )
        partitioned = sampled.repartition(n_partitions, self.key).sortWithinPartitions(
            self.key
        )
        with cached(prepare(partitioned, [self.label, "_copies"])) as df:
            yield [
                _replicate_rows(df, f"_copies[{i}]").drop("_copies")
                for i in range(len(seeds))
            ]

    def _draws(self, shape: EpochShape, seed: int) -> DataFrame:
        pos_per_batch = round(shape.batch_size * shape.positive_share)
        samples = self.numbered.sparkSession.range(shape.n_draws).selectExpr(
            f"CAST(id DIV {shape.batch_size} AS INT) AS batch_no",
            f"CAST(id % {shape.batch_size} AS INT) AS draw_no",
            f"{seeded_hash('id', seed)} AS chance",
        )
        n_neg, n_pos = (max(self.class_sizes.get(value, 0), 1) for value in (0, 1))
        return samples.selectExpr(
            "batch_no",
            "draw_no",
            f"IF(draw_no < {pos_per_batch}, 1, 0) AS {quoted(self.label)}",
            f"1 + pmod(chance, IF(draw_no < {pos_per_batch}, {n_pos}L, {n_neg}L)) AS {_POSITION}",
        )


def _broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    return broadcast(df) if max_rows <= MAX_BROADCAST_DRAWS else df


def _number_within_classes(df: DataFrame, key: str, label: str, seed: int) -> DataFrame:
    return (
        ordering.order_by_hash(df, [label], key, seed)
        .running_sums({_POSITION: "1L"})
        .rows
    )


def _replicate_rows(df: DataFrame, count_expr: str) -> DataFrame:
    return df.selectExpr("*", f"explode(array_repeat(0, {count_expr})) AS _copy").drop(
        "_copy"
    )


def _add_split_column(df: DataFrame, holdout_condition: str) -> DataFrame:
    return df.selectExpr("*", f"IF({holdout_condition}, 'valid', 'train') AS {SPLIT}")


def _to_exact_fraction(fraction: float) -> Fraction:
    """Convert via the decimal string, since the double nearest to 0.2 is slightly above 1/5."""
    if not 0 < fraction < 1:
        raise ValueError(
            f"the held-out fraction must lie between 0 and 1, not {fraction}"
        )
    return Fraction(str(fraction))
