"""Streaming enrichment and scoring of entities, with exactly-once output across restarts."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from riskframe.models.boosting import BoostedModel
from riskframe.models.training import SCORE, Scorer
from riskframe.operators.features import FeatureSpec
from riskframe.operators.joins import build_key_filter
from riskframe.operators.metrics import predicted_class
from riskframe.operators.reshape import union_all
from riskframe.sources import files
from riskframe.sources.scratch import workspace
from riskframe.sources.tables import table_path, write_table
from riskframe.streaming.job import (
    StreamJob,
    build_foreach_batch_writer,
    open_result_table,
    table_folder,
)

HISTORY_FEATURES = "history_features"
MAX_PUSHDOWN_KEYS = 1_000


def stream_features(
    entities: DataFrame,
    spec: FeatureSpec,
    histories: Mapping[str, DataFrame],
    folder: str,
) -> StreamJob:
    """Enrich each incoming entity with the features ``spec`` derives from static history tables.

    The first run aggregates the histories and saves the result in the job's folder, sorted by key;
    restarts reuse that table. A small batch's keys are pushed down to the scan for data skipping.
    For a larger batch, the table is scanned, but not shuffled if the keys can be broadcast.
    """
    spark = entities.sparkSession
    key = spec.key
    path = table_path(folder, HISTORY_FEATURES)
    if not files.exists(spark, files.join_path(path, "_SUCCESS")):
        _write_history_features(spec, histories, entities, folder)
    features_df = spark.read.parquet(path)
    table = open_result_table(entities, folder, [key])

    def upsert_batch(batch_df: DataFrame) -> None:
        keys = [row[0] for row in batch_df.select(key).take(MAX_PUSHDOWN_KEYS + 1)]
        if len(keys) <= MAX_PUSHDOWN_KEYS:
            batch_features_df = features_df.filter(col(key).isin(keys))
        else:
            batch_features_df = features_df.transform(build_key_filter(batch_df, key))
        table.upsert(batch_df.join(batch_features_df, key, "left"))

    return StreamJob(
        build_foreach_batch_writer(entities, "append", upsert_batch), folder, table.read
    )


def _write_history_features(
    spec: FeatureSpec,
    histories: Mapping[str, DataFrame],
    entities: DataFrame,
    folder: str,
) -> None:
    with workspace(entities.sparkSession, "history") as materialize:
        summaries = {
            name: materialize(df) for name, df in spec.summarize(histories).items()
        }
        keys_df = union_all(
            summary.select(spec.key) for summary in summaries.values()
        ).distinct()
        dictionaries = spec.dictionaries(summaries)
        features_df = spec.build_from_summaries(
            materialize(keys_df), summaries, dictionaries, entities.columns
        )
        write_table(
            materialize(features_df).orderBy(spec.key), folder, HISTORY_FEATURES
        )


def load_or_fit_model(
    stream: DataFrame, folder: str, fit: Callable[[], BoostedModel]
) -> BoostedModel:
    """Load the job's model from ``folder``, or call ``fit`` and save it on the first run."""
    spark = stream.sparkSession
    model_dir = files.join_path(folder, "model")
    if BoostedModel.is_saved(spark, model_dir):
        return BoostedModel.load(spark, model_dir)
    model = fit()
    model.save(spark, model_dir)
    return model


def stream_scores(
    entities: DataFrame, model: Scorer, keep: Sequence[str], folder: str
) -> StreamJob:
    """Append ``(*keep, score, predicted)`` for each incoming entity, without state or a shuffle."""
    scores_df = model.score(entities, keep).selectExpr(
        "*", f"{predicted_class(SCORE)} AS predicted"
    )
    path = table_folder(folder)
    writer = scores_df.writeStream.format("parquet").option("path", path)
    reader = entities.sparkSession.read.schema(scores_df.schema)
    return StreamJob(writer, folder, lambda: reader.parquet(path))
