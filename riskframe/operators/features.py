"""Build a wide feature table from a specification of history table aggregations."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from riskframe.functions.columns import with_expressions
from riskframe.functions.sql_text import quoted
from riskframe.operators.dictionary import Dictionary
from riskframe.operators.joins import build_key_filter, resolve_name_collisions
from riskframe.operators.rollups import Measure, ModeRollup, Rollup, aggregate_history

Tables = Mapping[str, DataFrame]
Dictionaries = Mapping[str, Dictionary]


@dataclass(frozen=True)
class HistorySpec:
    """The per-entity features of one history table, and the suffixes for name collisions.

    The modes of ``coded_modes`` are output as dictionary codes cast to strings. This distinguishes
    "mostly missing" from "no history" when a later step treats null as the level ``NULL``.
    """

    table: str
    measures: Sequence[Measure]
    suffix: str = ""
    coded_modes: Sequence[str] = ()
    mode_suffix: str = ""

    @property
    def levels_table(self) -> str:
        """The name of the summary table that holds level counts."""
        return f"{self.table}_levels"

    def column_names(self, existing: Sequence[str]) -> list[str]:
        """Return the feature column names, resolving collisions with ``existing`` columns."""
        names = resolve_name_collisions(
            existing, [measure.name for measure in self.measures], self.suffix
        )
        return names + resolve_name_collisions(
            [*existing, *names], self.coded_modes, self.mode_suffix
        )


@dataclass(frozen=True)
class FeatureSpec:
    """History specs that share an entity key. Their order determines which columns get a suffix.

    Each history is reduced in one aggregation before it is joined, and all joins use the same key.
    The wide table is therefore shuffled only once, and no join is skewed by a hot key.
    """

    key: str
    histories: Sequence[HistorySpec]

    def widths(self, existing: Sequence[str]) -> dict[str, int]:
        """Return the total column count after each history is joined."""
        columns, column_counts = list(existing), {}
        for history in self.histories:
            columns += history.column_names(columns)
            column_counts[history.table] = len(columns)
        return column_counts

    def build(self, entities_df: DataFrame, tables: Tables) -> DataFrame:
        """Compute all features and join them to ``entities_df``."""
        for history in self.histories:
            df = tables[history.table]
            mode_cols = history.coded_modes
            dictionary = Dictionary.fit(df, mode_cols)
            features_df = aggregate_history(
                df, self.key, history.measures, mode_cols, dictionary=dictionary
            )
            entities_df = self._attach(
                entities_df, history, _encode_categories(features_df, dictionary)
            )
        return entities_df

    def summarize(self, tables: Tables) -> dict[str, DataFrame]:
        """Return partial aggregates to persist, keyed by name, for the histories in ``tables``."""
        summaries = {}
        for history in self.histories:
            if history.table in tables:
                for name, rollup in self._rollups(history).items():
                    summaries[name] = rollup.summarize(tables[history.table])
        return summaries

    def dictionaries(self, summaries: Tables) -> dict[str, Dictionary]:
        """Fit a dictionary for each history table with coded modes, from its unioned summaries."""
        return {
            history.table: Dictionary.from_levels(
                summaries[history.levels_table], mode_cols
            )
            for history in self.histories
            if (mode_cols := history.coded_modes)
        }

    def build_from_summaries(
        self,
        entities_df: DataFrame,
        summaries: Tables,
        dictionaries: Dictionaries,
        reserved: Sequence[str] = (),
    ) -> DataFrame:
        """Like :meth:`build`, but from the unioned summaries of any number of history batches.

        ``reserved`` names are treated as existing columns when resolving name collisions.
        """
        key_filter = build_key_filter(entities_df, self.key)
        for history in self.histories:
            aggregates = {
                name: rollup.finish(rollup.merge(key_filter(summaries[name])))
                for name, rollup in self._rollups(history).items()
            }
            features_df = aggregates[history.table]
            if history.coded_modes:
                modes_df = _encode_categories(
                    aggregates[history.levels_table], dictionaries[history.table]
                )
                features_df = features_df.join(modes_df, self.key)
            entities_df = self._attach(entities_df, history, features_df, reserved)
        return entities_df

    def has_stale_code(
        self, existing: Sequence[str], old_summaries: Tables, dictionaries: Dictionaries
    ) -> str:
        """Build a SQL predicate for rows whose mode codes are stale under ``dictionaries``.

        The predicate applies to rows built from ``old_summaries``. New levels are inserted in code
        point order, which shifts all subsequent codes.
        """
        columns = list(existing)
        predicates = ["false"]
        join_keys = ["column_name", "category"]
        for history in self.histories:
            columns += history.column_names(columns)
            if mode_cols := history.coded_modes:
                aliases = dict(zip(mode_cols, columns[-len(mode_cols) :], strict=True))
                old_levels_df = (
                    old_summaries[history.levels_table].select(join_keys).distinct()
                )
                entries_df = dictionaries[history.table].entries(
                    old_levels_df.sparkSession
                )
                min_codes_df = (
                    entries_df.join(old_levels_df, join_keys, "left_anti")
                    .groupBy("column_name")
                    .min("code")
                )
                predicates += [
                    f"int({quoted(aliases[c])}) >= {code}"
                    for c, code in min_codes_df.collect()
                ]
        return " OR ".join(predicates)

    def _rollups(self, history: HistorySpec) -> dict[str, Rollup | ModeRollup]:
        rollups = {history.table: Rollup([self.key], history.measures)}
        if history.coded_modes:
            return {
                **rollups,
                history.levels_table: ModeRollup([self.key], history.coded_modes),
            }
        return rollups

    def _attach(
        self,
        entities_df: DataFrame,
        history: HistorySpec,
        features_df: DataFrame,
        reserved: Sequence[str] = (),
    ) -> DataFrame:
        names = history.column_names([*entities_df.columns, *reserved])
        return entities_df.join(features_df.toDF(self.key, *names), self.key, "left")


def _encode_categories(df: DataFrame, dictionary: Dictionary) -> DataFrame:
    """Replace levels with their codes, cast to strings so that they stay categorical."""
    if not dictionary.columns:
        return df
    casts = {name: f"CAST({quoted(name)} AS STRING)" for name in dictionary.columns}
    return with_expressions(dictionary.encode(df), casts)
