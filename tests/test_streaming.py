"""Streaming results must match batch results regardless of micro-batch boundaries or restarts."""

import math
import random
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from riskframe.operators import rollups
from riskframe.operators.features import HistorySpec, FeatureSpec
from riskframe.operators.rollups import Rollup, aggregate_history
from riskframe.plans import live_jobs
from riskframe.sources.keyed_table import KeyedTable
from riskframe.sources.tables import read_table, stream_table
from riskframe.streaming.rollups import stream_rollup, stream_rollup_with_modes
from riskframe.streaming.serving import stream_features
from tests.support import assert_rows, pairwise_auc, collect_rows, make_source_df, table

SCHEMA = "row_id bigint, id int, month int, owed double, status string"
BATCHES = [
    [
        (1, 1, -3, 30.0, "late"),
        (2, 1, -4, 40.0, "late"),
        (3, 2, -1, 5.0, None),
        (4, None, -1, 1.0, ""),
    ],
    [(5, 1, -1, 10.0, "open"), (6, 3, None, None, "b"), (7, 2, -1, None, "alone")],
    [(8, 1, -2, 20.0, "open"), (9, 3, 0, 1.0, "a"), (10, 1, -2, 20.0, "open")],
]
ROLLUP = Rollup(
    ["id"],
    [
        rollups.row_count("n_rows"),
        rollups.total("owed", "total"),
        rollups.recency_weighted_mean("owed", "month"),
        rollups.latest("status", "month", ["row_id"], "latest"),
    ],
)


class Inbox:
    """Input and job directories for a file-source streaming test."""

    def __init__(self, spark, root: Path):
        self.spark = spark
        self.path = str(root / "inbox")
        self.job_dir = str(root / "job")
        Path(self.path).mkdir()

    def deliver(self, df):
        df.coalesce(1).write.mode("append").parquet(self.path)

    def stream(self, schema=SCHEMA):
        return self.spark.readStream.schema(schema).parquet(self.path)

    def source(self, table_name):
        return stream_table(self.spark, self.path, table_name, files_per_batch=1)


@pytest.fixture
def inbox(spark, tmp_path):
    return Inbox(spark, tmp_path)


def crash_before_checkpoint(job, monkeypatch):
    """Fail the job after it publishes a batch to the table but before it commits the checkpoint."""
    original_publish = KeyedTable._publish

    def publish_and_fail(*args):
        original_publish(*args)
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(KeyedTable, "_publish", publish_and_fail)
        job.catch_up()


@pytest.mark.parametrize("modes", [[], ["status"]])
def test_rollups_update_incrementally_and_recover_from_failure(
    spark, inbox, monkeypatch, modes
):
    def build_job():
        if modes:
            return stream_rollup_with_modes(
                inbox.stream(), ROLLUP, modes, inbox.job_dir
            )
        return stream_rollup(inbox.stream(), ROLLUP, inbox.job_dir)

    cumulative_rows = []
    for batch in BATCHES:
        cumulative_rows += batch
        inbox.deliver(table(spark, SCHEMA, batch))
        if batch is BATCHES[1]:
            crash_before_checkpoint(build_job(), monkeypatch)
        expected_df = aggregate_history(
            table(spark, SCHEMA, cumulative_rows), "id", ROLLUP.measures, modes
        )
        assert_rows(build_job().catch_up(), collect_rows(expected_df))


def test_feature_stream_writes_each_entity_exactly_once(spark, inbox, monkeypatch):
    histories = {
        "cards": table(spark, SCHEMA, [row for batch in BATCHES for row in batch])
    }
    spec = FeatureSpec(
        "id", [HistorySpec("cards", [rollups.mean("owed")], "_avg", ["status"])]
    )
    schema = "id int, owed double"
    entities = [(1, 0.5), (9, None), (2, 1.5)]

    def build_job():
        return stream_features(inbox.stream(schema), spec, histories, inbox.job_dir)

    inbox.deliver(table(spark, schema, entities[:2]))
    crash_before_checkpoint(build_job(), monkeypatch)
    inbox.deliver(table(spark, schema, entities[2:]))
    # A restart reuses the stored rollups, so emptying the history table does not affect the output.
    histories["cards"] = table(spark, SCHEMA, [])
    result_df = build_job().catch_up()
    assert result_df.columns == ["id", "owed", "owed_avg", "status"]
    assert_rows(result_df, [(1, 0.5, 24, "6"), (9, None, None, None), (2, 1.5, 5, "1")])


def test_scoring_stream_restart_reuses_model_without_duplicating_rows(
    spark, inbox, small_dir
):
    train_df, test_df = (
        read_table(spark, small_dir, f"application_{split}")
        for split in ("train", "test")
    )

    def run_scoring(training_df):
        stream_df = inbox.source("application_test")
        job, model = live_jobs.stream_application_scores(
            stream_df, training_df, 2, inbox.job_dir
        )
        return job.catch_up(), model

    inbox.deliver(test_df.filter("sk_id_curr % 2 = 0"))
    _, model = run_scoring(train_df)
    for commit_file in Path(inbox.job_dir, "checkpoint", "commits").iterdir():
        commit_file.unlink()
    inbox.deliver(test_df.filter("sk_id_curr % 2 = 1"))
    result_df, _ = run_scoring(train_df.filter("false"))
    batch_scores = collect_rows(model.score(test_df, ["sk_id_curr"]))
    assert_rows(
        result_df, [(key, score, int(score > 0.5)) for key, score in batch_scores]
    )


def test_null_profile_counts_nan_and_is_idempotent_on_replay(spark, inbox, monkeypatch):
    def build_job():
        return live_jobs.application_nulls(
            inbox.source("application_train"), inbox.job_dir
        )

    first_batch = [
        {"amt_credit": 1.0, "employer_name": "NULL"},
        {"amt_credit": math.nan},
    ]
    inbox.deliver(make_source_df(spark, "application_train", first_batch))
    crash_before_checkpoint(build_job(), monkeypatch)
    inbox.deliver(
        make_source_df(spark, "application_train", [{"employer_name": ""}] * 3)
    )
    profile = {name: stats for name, *stats in collect_rows(build_job().catch_up())}
    assert profile["amt_credit"] == [5, 4, 0.8, False]
    assert profile["employer_name"] == [5, 1, 0.2, False]
    assert profile["own_car_age"] == [5, 5, 1.0, True]


def test_score_metrics_are_accurate_when_batch_distributions_differ(
    spark, inbox, monkeypatch
):
    def build_job():
        return live_jobs.risk_score_quality(
            inbox.source("application_train"), inbox.job_dir
        )

    rng = random.Random(3)
    pairs = [(y, round(rng.gauss(y, 1), 2)) for y in [0, 0, 0, 1] * 1_500]
    pairs.sort(key=lambda pair: pair[1])
    outcomes = [{"target": y, "ext_source_2": score} for y, score in pairs]
    for start in (0, 2_000, 4_000):
        inbox.deliver(
            make_source_df(spark, "application_train", outcomes[start : start + 2_000])
        )
    crash_before_checkpoint(build_job(), monkeypatch)
    report = {name: metrics for name, *metrics in collect_rows(build_job().catch_up())}
    confusion_cells = [(1, True), (0, True), (1, False), (0, False)]
    counts = [
        sum((y, score > 0.5) == cell for y, score in pairs) for cell in confusion_cells
    ]
    assert report["ext_source_2"] == [
        *counts,
        pytest.approx(pairwise_auc(pairs), abs=0.0014),
    ]
    assert report["ext_source_1"] == [0, 0, 0, 0, None]
