"""Rollups that are updated incrementally as history rows arrive.

Partial aggregates are kept in Spark's state store, and each batch upserts the new totals for the
keys it updated. Storing totals instead of increments makes batch replays idempotent. There is no
watermark, since late rows must always be counted: state grows with the number of keys, not rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from riskframe.functions.columns import project, with_expressions
from riskframe.functions.sql_text import quoted
from riskframe.operators.joins import build_key_filter
from riskframe.operators.reshape import melt_levels
from riskframe.operators.rollups import (
    Measure,
    PartialAggregate,
    Rollup,
    leading_level,
    row_count,
)
from riskframe.sources.scratch import cached
from riskframe.streaming.job import (
    StreamJob,
    build_foreach_batch_writer,
    open_result_table,
)

ALL_ROWS = "_all_rows"
CURRENT_MODES = "_leaders"


def stream_rollup(history: DataFrame, rollup: Rollup, folder: str) -> StreamJob:
    """Maintain one up-to-date aggregate row per key of a history stream."""
    table = open_result_table(history, folder, rollup.key)
    return StreamJob(
        build_foreach_batch_writer(rollup.apply(history), "update", table.upsert),
        folder,
        table.read,
    )


def stream_rollup_with_modes(
    history: DataFrame, rollup: Rollup, columns: Sequence[str], folder: str
) -> StreamJob:
    """Like :func:`stream_rollup`, but also compute the mode of each categorical column.

    The state has one small entry per key, column and level. Counts never decrease, so the new mode
    is either the stored one or a level updated in this batch; no other level needs to be read.
    """
    key = list(rollup.key)
    table = open_result_table(history, folder, key)
    # A stream allows only one aggregation, so compute the measures on a constant dummy column.
    with_dummy_df = history.selectExpr("*", f"'' AS {ALL_ROWS}")
    melted_df = melt_levels(with_dummy_df, [ALL_ROWS, *columns], keep=history.columns)
    level_rollup = Rollup(
        [*key, "column_name", "category"], [row_count("n"), *rollup.measures]
    )
    key_rollup = Rollup(key, [*map(_all_rows_measure, rollup.names), _leaders(columns)])
    mode_exprs = {
        name: f"{CURRENT_MODES}[{i}].category" for i, name in enumerate(columns)
    }

    def upsert_batch(batch_df: DataFrame) -> None:
        with cached(key_rollup.apply(batch_df)) as updates_df:
            if table.commits():
                updates_df = _merge_stored_modes(updates_df, table.read(), key)
            table.upsert(with_expressions(updates_df, mode_exprs))

    writer = build_foreach_batch_writer(
        level_rollup.apply(melted_df), "update", upsert_batch
    )
    return StreamJob(writer, folder, lambda: table.read().drop(CURRENT_MODES))


def _all_rows_measure(name: str) -> Measure:
    return Measure(
        name,
        (
            PartialAggregate(
                "max", f"IF(column_name = '{ALL_ROWS}', {quoted(name)}, NULL)"
            ),
        ),
    )


def _leaders(columns: Sequence[str]) -> Measure:
    placeholders = ", ".join(f"{{{i}}}" for i in range(len(columns)))
    return Measure(
        CURRENT_MODES, tuple(map(leading_level, columns)), f"array({placeholders})"
    )


def _merge_stored_modes(
    updates_df: DataFrame, stored_df: DataFrame, key: list[str]
) -> DataFrame:
    stored_modes_df = project(stored_df, key, {"_stored": CURRENT_MODES}).transform(
        build_key_filter(updates_df, key)
    )
    joined_df = updates_df.join(stored_modes_df, key, "left")
    merge_expr = (
        f"transform({CURRENT_MODES}, (leader, slot) -> least(leader, _stored[slot]))"
    )
    return with_expressions(joined_df, {CURRENT_MODES: merge_expr}).drop("_stored")
