"""Dictionary encoding for string columns of any cardinality."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, row_number

from riskframe.functions.columns import (
    category_code_array,
    level_of,
    project,
    with_array_elements,
)
from riskframe.functions.sql_text import quoted
from riskframe.operators import ordering
from riskframe.operators.joins import lookup_join
from riskframe.operators.reshape import melt_levels
from riskframe.sources.scratch import cached, materialize
from riskframe.sources.tables import create_local_dataframe

ENTRY_SCHEMA = "column_name string, category string, code int"
INLINE_LEVELS = 128


def count_low_cardinality_levels(
    levels_df: DataFrame, columns: Sequence[str], limit: int
) -> dict[str, dict[str, int]]:
    """Count rows per level, in code point order, for columns with at most ``limit`` levels.

    ``levels_df`` holds ``(column_name, category)`` rows. Spark applies the rank limit in each task
    before the window shuffle, so a free-text column never ends up in a single partition.
    """
    if not columns:
        return {}
    rank = row_number().over(Window.partitionBy("column_name").orderBy("category"))
    ranked_df = (
        levels_df.groupBy("column_name", "category").count().withColumn("rank", rank)
    )
    level_counts: dict[str, dict[str, int]] = {name: {} for name in columns}
    for name, category, n_rows, _ in sorted(
        ranked_df.filter(f"rank <= {limit + 1}").collect()
    ):
        level_counts[name][category] = n_rows
    return {
        name: counts for name, counts in level_counts.items() if len(counts) <= limit
    }


def index_levels(df: DataFrame) -> DataFrame:
    """Return ``(column_name, category, code)`` entries for the distinct levels in ``df``."""
    return _assign_codes(
        materialize(df.select("column_name", "category").distinct(), "levels")
    )


def _assign_codes(distinct_df: DataFrame) -> DataFrame:
    cut_points = ordering.estimate_cut_points(distinct_df, "category")
    ordered = ordering.order_by_value(
        distinct_df, ["column_name"], "category", cut_points
    )
    indexed_df = ordered.running_sums({"position": "1L"}).rows
    return indexed_df.selectExpr(
        "column_name", "category", "CAST(position - 1 AS INT) AS code"
    )


@dataclass(frozen=True)
class Dictionary:
    """An encoder that maps each string column's k levels to codes 0 to k-1 in code point order.

    Nulls are treated as the level ``NULL``, and levels not seen during fitting get the code k.
    Low-cardinality columns are held ``inline`` and encoded without a join. High-cardinality
    columns stay in the distributed table ``stored``.
    """

    sizes: dict[str, int]
    inline: dict[str, list[str]]
    stored: DataFrame | None

    @property
    def columns(self) -> list[str]:
        """The categorical column names."""
        return list(self.sizes)

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> Dictionary:
        """Fit a dictionary on the given string columns."""
        return cls.from_levels(melt_levels(df, columns), columns)

    @classmethod
    def from_levels(cls, levels_df: DataFrame, columns: Sequence[str]) -> Dictionary:
        """Fit a dictionary on ``(column_name, category)`` rows, which may contain duplicates."""
        if not columns:
            return cls({}, {}, None)
        with cached(
            levels_df.select("column_name", "category").distinct()
        ) as distinct_df:
            level_counts = count_low_cardinality_levels(
                distinct_df, columns, INLINE_LEVELS
            )
            inline = {name: list(counts) for name, counts in level_counts.items()}
            sizes = {name: len(inline.get(name, ())) for name in columns}
            stored_cols = [name for name in columns if name not in inline]
            if not stored_cols:
                return cls(sizes, inline, None)
            entries_df = _assign_codes(
                distinct_df.filter(col("column_name").isin(stored_cols))
            )
            stored_df = materialize(entries_df, "dictionary")
        return cls(sizes | _get_cardinalities(stored_df), inline, stored_df)

    @classmethod
    def from_entries(cls, entries_df: DataFrame, columns: Sequence[str]) -> Dictionary:
        """Restore a dictionary for ``columns`` from saved :meth:`entries`, without refitting."""
        cardinalities = _get_cardinalities(entries_df)
        sizes = {name: cardinalities.get(name, 0) for name in columns}
        inline = {
            name: [""] * size for name, size in sizes.items() if size <= INLINE_LEVELS
        }
        is_inline = col("column_name").isin(list(inline))
        for entry in entries_df.filter(is_inline).collect():
            inline[entry.column_name][entry.code] = entry.category
        stored_cols = [name for name in columns if name not in inline]
        stored_df = (
            entries_df.filter(col("column_name").isin(stored_cols))
            if stored_cols
            else None
        )
        return cls(sizes, inline, stored_df)

    def entries(self, spark: SparkSession) -> DataFrame:
        """Return the full dictionary as ``(column_name, category, code)`` rows."""
        rows = [
            (name, category, code)
            for name, levels in self.inline.items()
            for code, category in enumerate(levels)
        ]
        inline_df = create_local_dataframe(spark, rows, ENTRY_SCHEMA)
        return inline_df if self.stored is None else self.stored.unionByName(inline_df)

    def encode(self, df: DataFrame) -> DataFrame:
        """Replace each of the dictionary's columns with its codes, preserving column order."""
        encoded_df = with_array_elements(
            df, category_code_array(self.inline), self.inline
        )
        for name in self.columns:
            if name not in self.inline:
                encoded_df = self._join_codes(encoded_df, name, df)
        return project(encoded_df, df.columns, {})

    def _join_codes(
        self, encoded_df: DataFrame, column: str, source_df: DataFrame
    ) -> DataFrame:
        """Encode a column by join, finding hot keys in ``source_df`` to avoid rerunning joins."""
        entries_df = self.stored.filter(col("column_name") == column)
        lookup_df = entries_df.selectExpr("category AS _level", "code AS _code")
        level_expr = f"{level_of(column)} AS _level"
        facts_df = encoded_df.selectExpr("*", level_expr).drop(column)
        joined_df = lookup_join(
            facts_df, lookup_df, "_level", source_df.selectExpr(level_expr)
        )
        code_expr = f"coalesce(_code, {self.sizes[column]}) AS {quoted(column)}"
        return joined_df.selectExpr("*", code_expr).drop("_level", "_code")


def _get_cardinalities(entries_df: DataFrame) -> dict[str, int]:
    return dict(entries_df.groupBy("column_name").count().collect())
