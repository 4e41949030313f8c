"""Build, incrementally update and read the persisted feature table."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from riskframe.functions.columns import project
from riskframe.operators.features import Dictionaries
from riskframe.operators.reshape import union_train_test, union_all
from riskframe.plans.recipe import (
    APPLICATION_TABLES,
    FEATURE_SOURCES,
    ROW_KEY,
    build_applicant_recipe,
)
from riskframe.sources import files
from riskframe.sources.keyed_table import COMPACTION, Commit, KeyedTable
from riskframe.sources.schemas import APPLICANT_KEY, SCHEMAS
from riskframe.sources.scratch import materialize, create_scratch_folder
from riskframe.sources.tables import (
    check_tables,
    create_local_dataframe,
    read_tables,
    table_path,
    write_table,
    write_tables,
)

BUILD_LABEL = "build"
DELIVERY_PREFIX = "delivery-"
MERGE_ACTIONS = "merge_actions"
DICTIONARY_SUFFIX = "_dictionary"

logger = logging.getLogger(__name__)


class FeatureStore:
    """A wide feature table with one row per applicant, stored at ``path``.

    A refreshable table also stores the partial aggregates behind its features, including those for
    keys with no application yet. Deliveries are merged with these aggregates, so old history is
    never rescanned. Every build and merge is committed atomically, together with its aggregates
    and the dictionaries used to encode its mode features.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.table = KeyedTable(spark, path, ROW_KEY)

    def read(self) -> DataFrame:
        """Read the current feature table. Raises ``FileNotFoundError`` if none was built."""
        return self.table.read()

    def dictionary(self, history_name: str) -> DataFrame:
        """Read the ``(column_name, category, code)`` mapping for a refreshable table's modes."""
        folder = self.table.folder_of(self._commits_since_build()[-1])
        return self.spark.read.parquet(
            table_path(folder, history_name + DICTIONARY_SUFFIX)
        )

    def build(
        self, sources: Mapping[str, DataFrame], refreshable: bool = False
    ) -> DataFrame:
        """Build and return the table from the seven source tables, replacing any existing one."""
        recipe = build_applicant_recipe(sources)
        applications = _union_applications(sources)
        folder = self.table.new_folder()
        if refreshable:
            summaries = write_tables(recipe.summarize(sources), folder)
            dictionaries = self._saved(recipe.dictionaries(summaries), folder)
            features = recipe.build_from_summaries(
                applications, summaries, dictionaries
            )
        else:
            features = recipe.build(applications, sources)
        self.table.replace(features, BUILD_LABEL, folder)
        saved = self.read()
        n_rows = saved.count()
        widths = recipe.widths(applications.columns)
        shapes = {
            stage: {"rows": n_rows, "columns": width} for stage, width in widths.items()
        }
        logger.info("shape after each history: %s", shapes)
        files.write_json(
            self.spark, files.join_path(self.table.path, "build_shapes.json"), shapes
        )
        return saved

    def merge(self, delivery: Mapping[str, DataFrame], delivery_id: str) -> DataFrame:
        """Merge new rows from any source tables and return the table with each row's merge action.

        ``merge_action`` is ``inserted`` for a new application, ``updated`` for one that was resent
        or has new history, ``recoded`` for one whose mode codes were shifted by a new category,
        and ``kept`` for the rest, which are not rewritten. Merges are idempotent: repeating a
        ``delivery_id`` is a no-op.
        """
        label = DELIVERY_PREFIX + delivery_id
        commits = self._commits_since_build()
        merged_folders = [
            self.table.folder_of(commit) for commit in commits if commit.label == label
        ]
        if merged_folders:
            logger.info("delivery %s was merged before", delivery_id)
            actions = self.spark.read.parquet(
                table_path(merged_folders[0], MERGE_ACTIONS)
            )
        else:
            actions = self._apply(delivery, label, commits)
        return (
            self.read()
            .join(actions, list(ROW_KEY), "left")
            .fillna({"merge_action": "kept"})
        )

    def _apply(
        self, delivery: Mapping[str, DataFrame], label: str, commits: list[Commit]
    ) -> DataFrame:
        sources = self._padded(delivery)
        recipe = build_applicant_recipe(sources)
        incoming = _union_applications(sources)
        folder = self.table.new_folder()
        templates = recipe.summarize(sources).items()
        stored = {
            name: self._stored_summary(name, df.schema, commits)
            for name, df in templates
        }
        deltas = write_tables(recipe.summarize(delivery), folder)
        summaries = stored | {
            name: stored[name].unionByName(df) for name, df in deltas.items()
        }
        dictionaries = self._saved(recipe.dictionaries(summaries), folder)

        stale = self.read().filter(
            recipe.has_stale_code(incoming.columns, stored, dictionaries)
        )
        existing = project(self.read(), incoming.columns, {})
        actions = write_table(
            _classify_merge_actions(existing, incoming, list(deltas.values()), stale),
            folder,
            MERGE_ACTIONS,
        )

        join_keys = list(ROW_KEY)
        updated = existing.join(actions, join_keys, "left_semi").join(
            incoming, join_keys, "left_anti"
        )
        affected = materialize(incoming.unionByName(updated), "affected")
        features = recipe.build_from_summaries(affected, summaries, dictionaries)
        self.table.upsert(features, label, folder)
        return actions

    def _saved(self, dictionaries: Dictionaries, folder: str) -> Dictionaries:
        for history_name, dictionary in dictionaries.items():
            write_table(
                dictionary.entries(self.spark), folder, history_name + DICTIONARY_SUFFIX
            )
        return dictionaries

    def _commits_since_build(self) -> list[Commit]:
        """Return the latest build commit and all subsequent merge commits."""
        commits = [
            commit for commit in self.table.commits() if commit.label != COMPACTION
        ]
        builds = [
            index for index, commit in enumerate(commits) if commit.label == BUILD_LABEL
        ]
        if not builds:
            raise FileNotFoundError(f"no feature table is saved at {self.table.path}")
        return commits[builds[-1] :]

    def _padded(self, delivery: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Return the delivery with an empty DataFrame for each missing source table."""
        unknown = sorted(set(delivery) - set(FEATURE_SOURCES))
        if unknown:
            raise ValueError(f"the feature table is not built from {unknown}")
        missing = (name for name in FEATURE_SOURCES if name not in delivery)
        return {
            **delivery,
            **{
                name: create_local_dataframe(self.spark, [], SCHEMAS[name])
                for name in missing
            },
        }

    def _stored_summary(
        self, name: str, schema: StructType, commits: list[Commit]
    ) -> DataFrame:
        paths = [table_path(self.table.folder_of(commit), name) for commit in commits]
        existing_paths = [path for path in paths if files.exists(self.spark, path)]
        if paths[0] not in existing_paths:
            raise ValueError(
                f"the feature table at {self.table.path} was not built as refreshable"
            )
        return self.spark.read.schema(schema).parquet(*existing_paths)


def save_features(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Build features from ``data_dir``, save to ``path`` or a scratch folder, and return them."""
    check_tables(spark, data_dir, FEATURE_SOURCES)
    store = FeatureStore(spark, path or create_scratch_folder(spark, "features"))
    return store.build(read_tables(spark, data_dir, FEATURE_SOURCES))


def _union_applications(sources: Mapping[str, DataFrame]) -> DataFrame:
    return union_train_test(
        *(sources[name] for name in APPLICATION_TABLES), APPLICANT_KEY
    )


def _classify_merge_actions(
    existing: DataFrame,
    incoming: DataFrame,
    summary_deltas: list[DataFrame],
    stale: DataFrame,
) -> DataFrame:
    """Return the key and ``merge_action`` of each row to upsert."""
    join_keys = list(ROW_KEY)
    affected = incoming.select(join_keys)
    if summary_deltas:
        ids = union_all(df.select(APPLICANT_KEY) for df in summary_deltas).distinct()
        affected = affected.unionByName(
            existing.select(join_keys).join(ids, APPLICANT_KEY, "left_semi")
        )
    existing_keys = project(existing, join_keys, {"merge_action": "'updated'"})
    changed = (
        affected.distinct()
        .join(existing_keys, join_keys, "left")
        .fillna({"merge_action": "inserted"})
    )
    recoded = project(stale, join_keys, {"merge_action": "'recoded'"}).join(
        changed, join_keys, "left_anti"
    )
    return changed.unionByName(recoded)
