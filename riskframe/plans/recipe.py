"""Definitions of the applicant features derived from each history table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from riskframe.functions.columns import numeric_columns, categorical_columns
from riskframe.operators import rollups
from riskframe.operators.features import HistorySpec, FeatureSpec
from riskframe.operators.reshape import ORIGIN_COLUMN, union_train_test
from riskframe.operators.rollups import Measure, Rollup
from riskframe.sources.schemas import APPLICANT_KEY, LABEL
from riskframe.sources.tables import read_tables

APPLICATION_TABLES = ("application_train", "application_test")
HISTORY_TABLES = (
    "previous_application",
    "credit_card_balance",
    "bureau",
    "pos_cash_balance",
    "installments_payments",
)
FEATURE_SOURCES = (*APPLICATION_TABLES, *HISTORY_TABLES)

# An ID can appear in both the train and test applications, so the origin is part of the key.
ROW_KEY = (APPLICANT_KEY, ORIGIN_COLUMN)
METADATA_COLUMNS = (*ROW_KEY, LABEL)

MONTH_COLUMN = "months_balance"
ROW_ID_COLUMN = "row_id"
STATUS_COLUMN = "name_contract_status"
POS_NUMERIC_COLUMNS = (
    "cnt_instalment",
    "cnt_instalment_future",
    "sk_dpd",
    "sk_dpd_def",
)
RISK_SCORES = ("ext_source_1", "ext_source_2", "ext_source_3")

# Numeric columns the recipe references by name. All other columns are discovered from the schema.
REQUIRED_NUMERIC_COLUMNS = dict.fromkeys(FEATURE_SOURCES, (APPLICANT_KEY,)) | {
    "application_train": (APPLICANT_KEY, LABEL),
    "previous_application": (APPLICANT_KEY, "amt_credit"),
    "credit_card_balance": (APPLICANT_KEY, MONTH_COLUMN, ROW_ID_COLUMN),
    "pos_cash_balance": (
        APPLICANT_KEY,
        MONTH_COLUMN,
        ROW_ID_COLUMN,
        *POS_NUMERIC_COLUMNS,
    ),
}

PREVIOUS_TOTALS = (
    rollups.row_count("prev_app_count"),
    rollups.total("amt_credit", "total_prev_loan_amt"),
)


def get_measure_columns(history: DataFrame) -> list[str]:
    """Return the numeric columns to average, excluding the applicant key and row ID."""
    return numeric_columns(history, exclude=(APPLICANT_KEY, ROW_ID_COLUMN))


def mean_measures(history: DataFrame) -> list[Measure]:
    """Return a mean for each measure column of a history table."""
    return [rollups.mean(name) for name in get_measure_columns(history)]


def recency_weighted_measures(columns: Sequence[str]) -> list[Measure]:
    """Return weighted means over monthly snapshots that give recent months more weight."""
    return [rollups.recency_weighted_mean(name, MONTH_COLUMN) for name in columns]


def latest_snapshot(column: str, name: str | None = None) -> Measure:
    """Select ``column`` from the latest monthly snapshot, breaking ties by earliest arrival."""
    return rollups.latest(column, MONTH_COLUMN, [ROW_ID_COLUMN], name)


def build_applicant_rollup(*measures: Measure) -> Rollup:
    """Build a rollup of the given measures, grouped by applicant."""
    return Rollup([APPLICANT_KEY], measures)


def build_applicant_recipe(histories: Mapping[str, DataFrame]) -> FeatureSpec:
    """Define the features each history table adds to the applicant table, in join order."""
    previous, cards, bureau, pos, payments = (
        histories[name] for name in HISTORY_TABLES
    )
    previous_spec = HistorySpec(
        "previous_application",
        [*PREVIOUS_TOTALS, *mean_measures(previous)],
        suffix="_pavg",
        coded_modes=categorical_columns(previous),
        mode_suffix="_bavg",
    )
    history_specs = [
        previous_spec,
        HistorySpec(
            "credit_card_balance",
            _snapshot_measures(cards, get_measure_columns(cards)),
            "_ccavg",
        ),
        HistorySpec("bureau", mean_measures(bureau), "_bavg"),
        HistorySpec(
            "pos_cash_balance", _snapshot_measures(pos, POS_NUMERIC_COLUMNS), "_cavg"
        ),
        HistorySpec("installments_payments", mean_measures(payments), "_iavg"),
    ]
    return FeatureSpec(APPLICANT_KEY, history_specs)


def read_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and union the train and test applications."""
    train_df, test_df = read_tables(spark, data_dir, APPLICATION_TABLES).values()
    return union_train_test(train_df, test_df, APPLICANT_KEY)


def _snapshot_measures(snapshots: DataFrame, columns: Sequence[str]) -> list[Measure]:
    return [
        *recency_weighted_measures(columns),
        *map(latest_snapshot, categorical_columns(snapshots)),
    ]
