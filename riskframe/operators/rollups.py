"""Aggregate a one-to-many history table to one row per entity.

Every rollup runs in three steps: ``summarize`` reduces history rows to partial aggregates,
``merge`` combines partial aggregates from different subsets of the history, and ``finish`` computes
the final features. Batch builds, incremental refreshes and streaming jobs share these definitions.

All state has a fixed size per group and is combined map-side before the shuffle, so even a hot key
with a third of the history shuffles only one row per map task.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from riskframe.functions.columns import as_double, level_of, project
from riskframe.functions.sql_text import array_literal, array_of, quoted, text_literal
from riskframe.operators.dictionary import Dictionary, count_low_cardinality_levels
from riskframe.operators.reshape import melt_levels

MAX_COUNTED_CATEGORIES = 32


@dataclass(frozen=True)
class PartialAggregate:
    """A partial aggregate: ``count``, ``sum``, ``min`` or ``max`` of a SQL expression."""

    function: str
    argument: str

    @property
    def merge_function(self) -> str:
        """The aggregate function used to merge partial results."""
        return "sum" if self.function == "count" else self.function


@dataclass(frozen=True)
class Measure:
    """A feature defined by a SQL ``formula`` referencing partial aggregates as {0}, {1}, etc."""

    name: str
    parts: tuple[PartialAggregate, ...]
    formula: str = "{0}"


def row_count(name: str) -> Measure:
    """Count history rows, including duplicates."""
    return Measure(name, (PartialAggregate("count", "1"),))


def distinct_count(column: str, name: str) -> Measure:
    """Count distinct values. Partial counts merge correctly only for disjoint sets of values."""
    return Measure(name, (PartialAggregate("count", f"DISTINCT {quoted(column)}"),))


def total(column: str, name: str) -> Measure:
    """Sum a column, defaulting to 0 if all values are null."""
    return Measure(
        name, (PartialAggregate("sum", as_double(column)),), "coalesce({0}, 0D)"
    )


def mean(column: str, name: str | None = None) -> Measure:
    """Compute the arithmetic mean of the non-null values."""
    partials = (
        PartialAggregate("sum", as_double(column)),
        PartialAggregate("count", quoted(column)),
    )
    return Measure(name or column, partials, "try_divide({0}, {1})")


def recency_weighted_mean(
    column: str, offset_col: str, name: str | None = None, skip_nulls: bool = False
) -> Measure:
    """Compute the mean weighted by ``-1 / offset_col``: 1 for offset -1, 1/2 for offset -2, etc.

    Only past periods have a weight. Any row with a null value or without a negative offset makes
    the mean null, unless ``skip_nulls`` excludes such rows and their weights.
    """
    weight = f"IF({quoted(offset_col)} < 0, -1D / {quoted(offset_col)}, NULL)"
    weighted_value = f"{as_double(column)} * {weight}"
    if skip_nulls:
        effective_weight = f"IF({quoted(column)} IS NULL, NULL, {weight})"
        partials = (
            PartialAggregate("sum", weighted_value),
            PartialAggregate("sum", effective_weight),
        )
        return Measure(name or column, partials, "try_divide({0}, {1})")
    partials = (
        PartialAggregate("sum", weighted_value),
        PartialAggregate("sum", weight),
        PartialAggregate("count", weighted_value),
        PartialAggregate("count", "1"),
    )
    return Measure(name or column, partials, "IF({2} = {3}, {0} / {1}, NULL)")


def latest(
    column: str, time_col: str, tiebreakers: Sequence[str], name: str | None = None
) -> Measure:
    """Select the value from the latest row by ``time_col``, even if that value is null.

    Rows with a null time are ignored. Ties are resolved by ``tiebreakers`` in ascending order.
    """
    latest_agg = PartialAggregate(
        "min", _latest_row_sort_key(time_col, tiebreakers, quoted(column))
    )
    return Measure(name or column, (latest_agg,), "{0}.value")


def mode_of_known_categories(
    column: str, categories: Sequence[str], weight_col: str | None = None
) -> Measure:
    """Compute the mode of a few known ``categories``, one counter each; ties go to the first."""
    function, argument = ("sum", quoted(weight_col)) if weight_col else ("count", "1")
    counters = tuple(
        PartialAggregate(
            function,
            f"IF({level_of(column)} = {text_literal(category)}, {argument}, NULL)",
        )
        for category in categories
    )
    counts = array_of((f"{{{i}}}" for i in range(len(categories))), "bigint")
    categories_expr = (
        array_literal(categories, "string").replace("{", "{{").replace("}", "}}")
    )
    mode_position = f"CAST(array_position({counts}, array_max({counts})) AS INT)"
    return Measure(column, counters, f"get({categories_expr}, {mode_position} - 1)")


@dataclass(frozen=True)
class Rollup:
    """Compute any number of measures per key in a single aggregation."""

    key: Sequence[str]
    measures: Sequence[Measure]

    @property
    def names(self) -> list[str]:
        """The feature column names."""
        return [measure.name for measure in self.measures]

    def apply(self, history: DataFrame) -> DataFrame:
        """Aggregate ``history`` to one row per non-null key. Supports streaming DataFrames."""
        return self.finish(self.summarize(history))

    def summarize(self, history: DataFrame) -> DataFrame:
        """Compute one row of partial aggregates per key."""
        partials = self._part_columns().items()
        aggregates = [
            f"{agg.function}({agg.argument}) AS {column}" for agg, column in partials
        ]
        return _aggregate(history, self.key, aggregates)

    def merge(self, summaries: DataFrame) -> DataFrame:
        """Merge a union of partial aggregates into one row per key."""
        partials = self._part_columns().items()
        aggregates = [
            f"{agg.merge_function}({column}) AS {column}" for agg, column in partials
        ]
        return _aggregate(summaries, self.key, aggregates)

    def finish(self, summary: DataFrame) -> DataFrame:
        """Compute the final measures from the partial aggregates of each non-null key."""
        columns = self._part_columns()
        features = {
            m.name: m.formula.format(*map(columns.get, m.parts)) for m in self.measures
        }
        return project(_drop_null_keys(summary, self.key), self.key, features)

    def _part_columns(self) -> dict[PartialAggregate, str]:
        """Deduplicate partial aggregates, naming each after the first measure that uses it."""
        columns: dict[PartialAggregate, str] = {}
        for measure in self.measures:
            for index, agg in enumerate(measure.parts):
                columns.setdefault(agg, quoted(f"{measure.name}__{index}"))
        return columns


@dataclass(frozen=True)
class ModeRollup:
    """Compute the mode of each categorical column per key.

    Nulls count as the category ``NULL``, which can be the mode; ties go to the first category in
    code point order. Counts are stored as rows rather than in a per-key map, so cardinality per key
    is unlimited. ``weight`` names a column holding the number of rows each input row represents.
    """

    key: Sequence[str]
    columns: Sequence[str]
    weight: str | None = None

    def apply(self, history: DataFrame) -> DataFrame:
        """Aggregate ``history`` to one row per non-null key."""
        return self.finish(self.summarize(history))

    def summarize(self, history: DataFrame) -> DataFrame:
        """Return category counts as ``(*key, column_name, category, n)`` rows."""
        weighted_df = history.selectExpr(
            "*", f"{quoted(self.weight) if self.weight else '1L'} AS _n"
        )
        categories_df = melt_levels(weighted_df, self.columns, keep=[*self.key, "_n"])
        return self.merge(categories_df.withColumnRenamed("_n", "n"))

    def merge(self, summaries: DataFrame) -> DataFrame:
        """Merge a union of partial counts into one row per key, column and category."""
        return _aggregate(
            summaries, [*self.key, "column_name", "category"], ["sum(n) AS n"]
        )

    def finish(self, summary: DataFrame) -> DataFrame:
        """Compute the modes from the category counts of each non-null key."""
        modes = [
            Measure(name, (leading_level(name),), "{0}.category")
            for name in self.columns
        ]
        return Rollup(self.key, modes).apply(summary)


def leading_level(column: str) -> PartialAggregate:
    """Select the ``struct(rarity, category)`` of a column's mode from category counts."""
    sort_key = "struct(-n AS rarity, category)"
    return PartialAggregate(
        "min", f"IF(column_name = {text_literal(column)}, {sort_key}, NULL)"
    )


def aggregate_history(
    history: DataFrame,
    key: str,
    measures: Sequence[Measure],
    modes: Sequence[str] = (),
    weight_col: str | None = None,
    dictionary: Dictionary | None = None,
) -> DataFrame:
    """Compute the measures per key, followed by the mode of each column in ``modes``.

    The strategy depends on cardinality, taken from ``dictionary`` or an initial scan.
    Low-cardinality columns are counted in the same aggregation as the measures. The rest use
    :class:`ModeRollup`, which has no limit but costs two more shuffles. The results are the same.
    """
    if dictionary is not None:
        categories = dictionary.inline
    else:
        categories = count_low_cardinality_levels(
            melt_levels(history, modes), modes, MAX_COUNTED_CATEGORIES
        )
    low_cardinality = {
        name: list(categories[name])
        for name in categories
        if len(categories[name]) <= MAX_COUNTED_CATEGORIES
    }
    mode_measures = [
        mode_of_known_categories(name, low_cardinality[name], weight_col)
        for name in modes
        if name in low_cardinality
    ]
    features_df = Rollup([key], [*measures, *mode_measures]).apply(history)
    high_cardinality = [name for name in modes if name not in low_cardinality]
    if high_cardinality:
        features_df = features_df.join(
            ModeRollup([key], high_cardinality, weight_col).apply(history), key
        )
    return project(
        features_df, [key, *(measure.name for measure in measures), *modes], {}
    )


def get_latest_rows(
    history: DataFrame, key: str, time_col: str, tiebreakers: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by ``time_col``, then by ascending ``tiebreakers``."""
    row_struct = (
        f"struct({', '.join(quoted(name) for name in history.columns if name != key)})"
    )
    latest_row_expr = (
        f"min({_latest_row_sort_key(time_col, tiebreakers, row_struct)}).value AS _row"
    )
    return _aggregate(
        _drop_null_keys(history, [key, time_col]), [key], [latest_row_expr]
    ).select(key, "_row.*")


def expand_by_cutoffs(
    history: DataFrame, offset_col: str, cutoffs: Sequence[int]
) -> DataFrame:
    """Replicate each row for every later ``cutoff``, making its offset relative to that cutoff.

    Aggregating the result by key and cutoff backfills features for all cutoffs in one scan.
    """
    exploded_df = history.selectExpr(
        "*", f"explode({array_literal(cutoffs, 'int')}) AS cutoff"
    )
    before_cutoff_df = exploded_df.filter(f"{quoted(offset_col)} < cutoff")
    return before_cutoff_df.withColumn(
        offset_col, expr(f"CAST({quoted(offset_col)} AS BIGINT) - cutoff")
    )


def _latest_row_sort_key(
    time_col: str, tiebreakers: Sequence[str], value_expr: str
) -> str:
    """Build a struct that sorts latest first. Unlike ``-time``, ``-1 - time`` cannot overflow."""
    fields = [
        f"-1 - {quoted(time_col)} AS age",
        *(f"{quoted(t)} tie_{i}" for i, t in enumerate(tiebreakers)),
    ]
    return f"IF({quoted(time_col)} IS NULL, NULL, struct({', '.join(fields)}, {value_expr} AS value))"


def _drop_null_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    return df.filter(" AND ".join(f"{quoted(name)} IS NOT NULL" for name in key))


def _aggregate(
    df: DataFrame, key: Sequence[str], aggregates: Sequence[str]
) -> DataFrame:
    if not aggregates:
        return df.select(*map(quoted, key)).distinct()
    return df.groupBy(*map(quoted, key)).agg(*map(expr, aggregates))
