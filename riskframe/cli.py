"""Build credit-risk features, train models and score applicants on Spark."""

from __future__ import annotations

import argparse
import json
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from riskframe.models.boosting import DEFAULT_ROUNDS
from riskframe.models.cross_validation import MAX_ROUNDS, ValidationSettings
from riskframe.models.network import NetworkSettings
from riskframe.models.search import SearchSettings
from riskframe.operators.drift import drift_report
from riskframe.operators.raw_lines import read_lines
from riskframe.operators.reshape import ORIGIN_COLUMN, split_by_origin
from riskframe.plans import live_jobs
from riskframe.plans.boosted_job import run_boosted_job, run_csv_job, run_refit_job
from riskframe.plans.csv_exchange import (
    export_features,
    load_raw_applications,
    load_sources,
)
from riskframe.plans.feature_store import FeatureStore
from riskframe.plans.inferred_job import run_inferred_job
from riskframe.plans.neural_job import run_neural_job
from riskframe.plans.recipe import FEATURE_SOURCES, HISTORY_TABLES, METADATA_COLUMNS
from riskframe.plans.scoring_job import run_scoring_job
from riskframe.queries import discover_queries
from riskframe.session import get_session
from riskframe.sources import files, tables
from riskframe.sources.csv_files import CsvOptions
from riskframe.sources.schemas import LABEL
from riskframe.streaming.job import StreamJob

# The streaming jobs that need nothing but their stream, and the table whose rows each one takes.
SELF_CONTAINED_STREAMS = {
    "installment-means": (live_jobs.installment_means, "installments_payments"),
    "pos-features": (live_jobs.pos_features, "pos_cash_balance"),
    "previous-features": (live_jobs.previous_features, "previous_application"),
    "null-profile": (live_jobs.application_nulls, "application_train"),
    "score-quality": (live_jobs.risk_score_quality, "application_train"),
}

Arguments = argparse.Namespace


def load(spark: SparkSession, args: Arguments) -> None:
    """Load the eight source CSV folders into typed tables, with control totals."""
    totals = load_sources(spark, args.csv_dir, args.data_dir, _csv_options(args))
    tables.write_table(totals, args.data_dir, "control_totals")


def infer(spark: SparkSession, args: Arguments) -> None:
    """Build the feature table from source CSV folders whose columns and types are not declared."""
    run_inferred_job(spark, args.csv_dir, args.output_dir, _csv_options(args))


def parse(spark: SparkSession, args: Arguments) -> None:
    """Parse raw application files with differing headers, setting unreadable lines aside."""
    load_raw_applications(read_lines(spark, args.csv_dir), args.output_dir)


def build(spark: SparkSession, args: Arguments) -> None:
    """Build and save the feature table."""
    tables.check_tables(spark, args.data_dir, FEATURE_SOURCES)
    sources = tables.read_tables(spark, args.data_dir, FEATURE_SOURCES)
    FeatureStore(spark, args.features_dir).build(sources, args.refreshable)


def merge(spark: SparkSession, args: Arguments) -> None:
    """Merge a folder of new source rows into a refreshable feature table."""
    folder = args.delivery_dir
    names = [
        n for n in FEATURE_SOURCES if files.exists(spark, tables.table_path(folder, n))
    ]
    if not names:
        raise FileNotFoundError(f"{folder} holds none of the source tables")
    tables.check_tables(spark, folder, names)
    delivery = tables.read_tables(spark, folder, names)
    FeatureStore(spark, args.features_dir).merge(delivery, args.delivery_id)


def export(spark: SparkSession, args: Arguments) -> None:
    """Write the saved feature table as CSV."""
    export_features(FeatureStore(spark, args.features_dir).read(), args.csv_dir)


def drift(spark: SparkSession, args: Arguments) -> None:
    """Report how far each saved feature has shifted between labelled and new applicants."""
    report = drift_report(
        FeatureStore(spark, args.features_dir).read(), ORIGIN_COLUMN, METADATA_COLUMNS
    )
    tables.write_table(report, args.output_dir, "drift")


def neural(spark: SparkSession, args: Arguments) -> None:
    """Train the network from the source tables, and score everyone."""
    settings = NetworkSettings(
        max_epochs=args.max_epochs, restore_best=args.restore_best
    )
    run_neural_job(spark, args.data_dir, args.output_dir, settings)


def boosted(spark: SparkSession, args: Arguments) -> None:
    """Tune and fit boosted trees on the saved feature table, and score everyone."""
    validation = ValidationSettings(args.max_rounds)
    tuning = SearchSettings(None if args.exhaustive else args.trials_per_stage)
    run_boosted_job(spark, args.features_dir, args.output_dir, validation, tuning)


def boosted_csv(spark: SparkSession, args: Arguments) -> None:
    """Boost on an exported feature table until the AUC stalls, and score everyone."""
    run_csv_job(
        spark, args.csv_dir, args.output_dir, ValidationSettings(args.max_rounds)
    )


def refit(spark: SparkSession, args: Arguments) -> None:
    """Fit boosted trees with given parameters on the saved feature table, and score everyone."""
    features = FeatureStore(spark, args.features_dir).read()
    run_refit_job(features, args.parameters, args.n_rounds, args.output_dir)


def score(spark: SparkSession, args: Arguments) -> None:
    """Score the saved feature table's unlabelled applicants with a saved model."""
    _, unlabelled = split_by_origin(
        FeatureStore(spark, args.features_dir).read(), LABEL
    )
    run_scoring_job(unlabelled, args.model_dir, args.output_dir)


def stream(spark: SparkSession, args: Arguments) -> None:
    """Keep a rollup or a quality report current from Parquet files that arrive in a folder."""
    define, table = SELF_CONTAINED_STREAMS[args.job]
    _run_stream(
        define(tables.stream_table(spark, args.inbox, table), args.job_dir), args
    )


def stream_features(spark: SparkSession, args: Arguments) -> None:
    """Attach history features to applications that arrive in a folder."""
    arriving = tables.stream_table(spark, args.inbox, "application_test")
    histories = tables.read_tables(spark, args.data_dir, HISTORY_TABLES)
    _run_stream(
        live_jobs.stream_application_features(arriving, histories, args.job_dir), args
    )


def stream_scores(spark: SparkSession, args: Arguments) -> None:
    """Score applications that arrive in a folder, with trees fitted on the first run."""
    arriving = tables.stream_table(spark, args.inbox, "application_test")
    labelled = tables.read_table(spark, args.data_dir, "application_train")
    job, _ = live_jobs.stream_application_scores(
        arriving, labelled, args.n_rounds, args.job_dir
    )
    _run_stream(job, args)


def query(spark: SparkSession, args: Arguments) -> None:
    """Run a named query; show its first rows, or write all of them."""
    result = discover_queries()[args.name](spark, args.data_dir)
    if args.output_dir:
        tables.write_table(result, args.output_dir, args.name)
    else:
        result.show()


def make_parser() -> argparse.ArgumentParser:
    """The parser of all commands. Each is named after the function that runs it."""
    parser = argparse.ArgumentParser(prog="riskframe", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(run: Callable, *positional: str, **choices: Sequence[str]):
        name = run.__name__.replace("_", "-")
        sub = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        for argument in positional:
            sub.add_argument(argument, choices=choices.get(argument))
        sub.set_defaults(run=run)
        return sub

    for sub in command(load, "csv_dir", "data_dir"), command(
        infer, "csv_dir", "output_dir"
    ):
        sub.add_argument(
            "--multi-line", action="store_true", help="quoted text holds line breaks"
        )
        sub.add_argument(
            "--max-rows", type=int, help="rows per source, for a trial run"
        )
    command(parse, "csv_dir", "output_dir")
    sub = command(build, "data_dir", "features_dir")
    sub.add_argument(
        "--refreshable", action="store_true", help="keep what a later merge needs"
    )
    command(merge, "delivery_dir", "delivery_id", "features_dir")
    command(export, "features_dir", "csv_dir")
    command(drift, "features_dir", "output_dir")

    sub = command(neural, "data_dir", "output_dir")
    sub.add_argument("--max-epochs", type=int, default=NetworkSettings.max_epochs)
    sub.add_argument(
        "--restore-best", action="store_true", help="use the best epoch, not the last"
    )
    search = command(boosted, "features_dir", "output_dir")
    search.add_argument(
        "--trials-per-stage", type=int, default=SearchSettings.trials_per_stage
    )
    search.add_argument(
        "--exhaustive", action="store_true", help="try every point of every grid"
    )
    for sub in search, command(boosted_csv, "csv_dir", "output_dir"):
        sub.add_argument(
            "--max-rounds", type=int, default=MAX_ROUNDS, help="most trees per model"
        )
    given = command(refit, "features_dir", "output_dir")
    given.add_argument(
        "--parameters", type=json.loads, default={}, help="a JSON object"
    )
    command(score, "features_dir", "model_dir", "output_dir")

    streams = [
        command(stream, "job", "inbox", "job_dir", job=list(SELF_CONTAINED_STREAMS)),
        command(stream_features, "data_dir", "inbox", "job_dir"),
        command(stream_scores, "data_dir", "inbox", "job_dir"),
    ]
    for sub in given, streams[-1]:
        sub.add_argument(
            "--n-rounds", type=int, default=DEFAULT_ROUNDS, help="trees in the model"
        )
    for sub in streams:
        sub.add_argument(
            "--every", help='keep running at this interval, such as "5 minutes"'
        )

    sub = command(query, "name", "data_dir", name=sorted(discover_queries()))
    sub.add_argument("--output-dir")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command."""
    args = make_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("riskframe").setLevel(logging.INFO)
    args.run(get_session(f"riskframe {args.run.__name__}"), args)


def _csv_options(args: Arguments) -> CsvOptions:
    return CsvOptions(args.multi_line, args.max_rows)


def _run_stream(job: StreamJob, args: Arguments) -> None:
    trigger = {"processingTime": args.every} if args.every else {"availableNow": True}
    job.start(**trigger).awaitTermination()
