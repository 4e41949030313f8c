"""Running totals, ranks and lead values over groups of any size.

A standard window sends a whole group to one task. Here each group is range-partitioned into
*blocks* of bounded size. One window runs within each block, and a second window over one summary
row per block propagates the result across block boundaries. A block ID depends only on the row's
own values, so block assignment is deterministic across task retries.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, lead

from riskframe.functions.columns import (
    seeded_hash,
    categorical_columns,
    with_expressions,
)
from riskframe.functions.sql_text import array_literal, quoted

BLOCK = "_block"
MIN_BLOCKS = 64
MAX_BLOCKS = 32_768
STEPS_PER_BLOCK = 65_536
SAMPLES_PER_BLOCK = 16
MAX_SAMPLE_BYTES = 16 * 1024 * 1024


@dataclass(frozen=True)
class OrderedFrame:
    """Rows totally ordered within each ``by`` group, with block IDs increasing in that order.

    Group columns must be non-null, and ``order`` must have no ties within a group. The methods take
    SQL expressions keyed by output name and return the same rows with those columns added.
    """

    blocked: DataFrame
    by: tuple[str, ...]
    order: tuple[Column, ...]
    single_block: bool = False

    @property
    def rows(self) -> DataFrame:
        """The underlying DataFrame without the block ID column."""
        return self.blocked.drop(BLOCK)

    def with_columns(self, expressions: Mapping[str, str]) -> OrderedFrame:
        """Add row-level columns."""
        return replace(self, blocked=with_expressions(self.blocked, expressions))

    def running_sums(
        self, sums: Mapping[str, str], totals: Mapping[str, str] | None = None
    ) -> OrderedFrame:
        """Add cumulative ``sums``, including the current row, and per-group ``totals``."""
        totals = totals or {}
        cumulative = self._within_block.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        local_cols = {
            name: F.sum(F.expr(expr)).over(cumulative) for name, expr in sums.items()
        }
        if self.single_block:
            unbounded = _unbounded_window(self._within_block)
            local_cols |= {
                name: F.sum(F.expr(expr)).over(unbounded)
                for name, expr in totals.items()
            }
            return replace(self, blocked=self.blocked.withColumns(local_cols))

        block_sums = self._per_block(
            {name: f"sum({v})" for name, v in {**sums, **totals}.items()}
        )
        preceding, unbounded = _preceding_window(
            self._across_blocks
        ), _unbounded_window(self._across_blocks)
        carry_df = block_sums.select(
            *self._block_key,
            *(
                F.sum(name).over(preceding).alias(_carry_column_name(name))
                for name in sums
            ),
            *(F.sum(name).over(unbounded).alias(name) for name in totals),
        )
        merge_exprs = {
            name: f"{name} + coalesce({_carry_column_name(name)}, 0)" for name in sums
        }
        return self._carried(local_cols, carry_df, merge_exprs)

    def earlier_max(self, name: str, expr: str) -> OrderedFrame:
        """Add the maximum of ``expr`` over the group's preceding rows; null for its first row."""
        local_cols = {
            name: F.max(F.expr(expr)).over(_preceding_window(self._within_block))
        }
        if self.single_block:
            return replace(self, blocked=self.blocked.withColumns(local_cols))
        carry_df = self._per_block({name: f"max({expr})"}).select(
            *self._block_key,
            F.max(name)
            .over(_preceding_window(self._across_blocks))
            .alias(_carry_column_name(name)),
        )
        return self._carried(
            local_cols,
            carry_df,
            {name: f"greatest({name}, {_carry_column_name(name)})"},
        )

    def following(self, name: str, expr: str, rising: str) -> OrderedFrame:
        """Add the lead of a non-null ``expr``. ``rising`` is SQL that increases in sort order."""
        local_cols = {name: lead(F.expr(expr)).over(self._within_block)}
        carry_df = self._per_block({name: f"min_by({expr}, {rising})"}).select(
            *self._block_key,
            lead(name).over(self._across_blocks).alias(_carry_column_name(name)),
        )
        return self._carried(
            local_cols,
            carry_df,
            {name: f"coalesce({name}, {_carry_column_name(name)})"},
        )

    @property
    def _block_key(self) -> list[str]:
        return [*self.by, BLOCK]

    @property
    def _within_block(self) -> WindowSpec:
        partition_cols = self.by if self.single_block else self._block_key
        return Window.partitionBy(*partition_cols).orderBy(*self.order)

    @property
    def _across_blocks(self) -> WindowSpec:
        """A window over block summaries only, so its size is bounded by the number of blocks."""
        return Window.partitionBy(*self.by).orderBy(BLOCK)

    def _per_block(self, aggregates: Mapping[str, str]) -> DataFrame:
        agg_cols = (
            F.expr(f"{aggregate} AS {name}") for name, aggregate in aggregates.items()
        )
        return self.blocked.groupBy(*self._block_key).agg(*agg_cols)

    def _carried(
        self,
        local_cols: dict[str, Column],
        carry_df: DataFrame,
        merge_exprs: Mapping[str, str],
    ) -> OrderedFrame:
        joined_df = self.blocked.withColumns(local_cols).join(carry_df, self._block_key)
        result_df = with_expressions(joined_df, merge_exprs).drop(
            *map(_carry_column_name, merge_exprs)
        )
        return replace(self, blocked=result_df)


def block_count(spark: SparkSession) -> int:
    """Return the target block count: a few per shuffle partition, to balance load across tasks."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n_tasks = max(shuffle_partitions, spark.sparkContext.defaultParallelism)
    return min(max(4 * n_tasks, MIN_BLOCKS), MAX_BLOCKS)


def limit_partitions(df: DataFrame) -> DataFrame:
    """Cap the partition count before a sketch aggregation, since each task emits one sketch."""
    return df.coalesce(block_count(df.sparkSession))


def estimate_cut_points(df: DataFrame, column: str) -> list:
    """Estimate a column's quantile cut points from a sample bounded in rows and bytes."""
    size_expr = (
        f"octet_length({quoted(column)})" if column in categorical_columns(df) else "8"
    )
    n_rows, n_bytes = df.selectExpr("count(1)", f"sum({size_expr})").first()
    target_rows = SAMPLES_PER_BLOCK * block_count(df.sparkSession)
    fraction = min(1.0, target_rows / (n_rows or 1), MAX_SAMPLE_BYTES / (n_bytes or 1))
    sample = df.select(column).sample(fraction=fraction, seed=0).dropna().collect()
    sorted_values = sorted(row[0] for row in sample)
    return sorted(set(sorted_values[SAMPLES_PER_BLOCK::SAMPLES_PER_BLOCK]))


def with_block(df: DataFrame, column: str, cut_points: Sequence) -> DataFrame:
    """Add a block ID: the count of sorted cut points <= each value, by unrolled binary search."""
    value_type = df.schema[column].dataType.simpleString()
    blocked_df = df.selectExpr("*", f"0 AS {BLOCK}")
    for bit in reversed(range(len(cut_points).bit_length())):
        step = 1 << bit
        midpoints = array_literal(cut_points[step - 1 :: 2 * step], value_type)
        in_upper_half = (
            f"{quoted(column)} >= get({midpoints}, shiftright({BLOCK}, {bit + 1}))"
        )
        blocked_df = blocked_df.withColumn(
            BLOCK, F.expr(f"{BLOCK} + IF({in_upper_half}, {step}, 0)")
        )
    return blocked_df


def order_by_value(
    df: DataFrame,
    by: Sequence[str],
    column: str,
    cut_points: Sequence,
    descending: bool = False,
) -> OrderedFrame:
    """Order by a double or string column. Cut points affect only block sizes, not the result."""
    blocked_df = with_block(df, column, cut_points)
    if descending:
        return OrderedFrame(
            blocked_df.withColumn(BLOCK, -col(BLOCK)), tuple(by), (desc(column),)
        )
    return OrderedFrame(blocked_df, tuple(by), (col(column),))


def order_by_hash(
    df: DataFrame, by: Sequence[str], key: str, seed: int
) -> OrderedFrame:
    """Order randomly by a seeded hash of a unique key. Equal hash ranges give balanced blocks."""
    hash_expr = seeded_hash(key, seed)
    n_bits = (block_count(df.sparkSession) - 1).bit_length()
    blocked_df = df.selectExpr(
        "*", f"shiftright({hash_expr}, {64 - n_bits}) AS {BLOCK}"
    )
    return OrderedFrame(blocked_df, tuple(by), (F.expr(hash_expr), col(key)))


def value_ranges(df: DataFrame, *columns: str) -> list[range]:
    """Return the range from minimum to maximum, inclusive, for each integer column."""
    bounds = df.agg(*(array(F.min(name), F.max(name)) for name in columns)).first()
    return [range(0) if low is None else range(low, high + 1) for low, high in bounds]


def step_span(df: DataFrame, step: str) -> int:
    """Return the size of an integer column's range, an upper bound on its cardinality."""
    return len(value_ranges(df, step)[0])


def order_by_step(
    df: DataFrame, by: Sequence[str], step: str, span: int
) -> OrderedFrame:
    """Order by an integer step. A small ``span`` guarantees that each group fits in one block."""
    if span <= STEPS_PER_BLOCK:
        return OrderedFrame(df, tuple(by), (col(step),), single_block=True)
    blocked_df = df.selectExpr(
        "*", f"floor({quoted(step)} / {STEPS_PER_BLOCK}) AS {BLOCK}"
    )
    return OrderedFrame(blocked_df, tuple(by), (col(step),))


def _carry_column_name(name: str) -> str:
    return f"_carry_{name}"


def _preceding_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _unbounded_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
