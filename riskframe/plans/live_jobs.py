"""Streaming jobs. Each takes a stream of one source table and a dedicated folder."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame

from riskframe.functions.columns import categorical_columns
from riskframe.models.boosting import BoostedModel
from riskframe.operators.rollups import row_count
from riskframe.plans import recipe
from riskframe.sources.schemas import APPLICANT_KEY, LABEL
from riskframe.streaming.job import StreamJob
from riskframe.streaming.monitors import monitor_nulls, monitor_scores
from riskframe.streaming.rollups import stream_rollup, stream_rollup_with_modes
from riskframe.streaming.serving import (
    load_or_fit_model,
    stream_features,
    stream_scores,
)


def installment_means(payments: DataFrame, folder: str) -> StreamJob:
    """Compute each applicant's payment count and the mean of every measure column."""
    rollup = recipe.build_applicant_rollup(
        row_count("n_rows"), *recipe.mean_measures(payments)
    )
    return stream_rollup(payments, rollup, folder)


def pos_features(snapshots: DataFrame, folder: str) -> StreamJob:
    """Compute recency-weighted loan means and the latest status per applicant.

    Late-arriving snapshots for older months do not overwrite the latest status.
    """
    rollup = recipe.build_applicant_rollup(
        *recipe.recency_weighted_measures(recipe.POS_NUMERIC_COLUMNS),
        recipe.latest_snapshot(recipe.MONTH_COLUMN, "latest_month"),
        recipe.latest_snapshot(recipe.STATUS_COLUMN, "latest_status"),
    )
    return stream_rollup(snapshots, rollup, folder)


def previous_features(decisions: DataFrame, folder: str) -> StreamJob:
    """Aggregate previous applications per applicant: count, total credit and categorical modes."""
    totals = recipe.build_applicant_rollup(*recipe.PREVIOUS_TOTALS)
    return stream_rollup_with_modes(
        decisions, totals, categorical_columns(decisions), folder
    )


def stream_application_features(
    applications: DataFrame, histories: Mapping[str, DataFrame], folder: str
) -> StreamJob:
    """Enrich new applications with the same history features as the feature table."""
    return stream_features(
        applications, recipe.build_applicant_recipe(histories), histories, folder
    )


def stream_application_scores(
    applications: DataFrame, train_df: DataFrame, n_rounds: int, folder: str
) -> tuple[StreamJob, BoostedModel]:
    """Return a job that scores new applications and its model, fitted once on ``train_df``."""
    fit_model = partial(BoostedModel.fit, train_df, APPLICANT_KEY, LABEL, n_rounds)
    model = load_or_fit_model(applications, folder, fit_model)
    return stream_scores(applications, model, [APPLICANT_KEY], folder), model


def application_nulls(applications: DataFrame, folder: str) -> StreamJob:
    """Monitor the null ratio of every application feature column."""
    columns = [
        name for name in applications.columns if name not in (APPLICANT_KEY, LABEL)
    ]
    return monitor_nulls(applications, columns, folder)


def risk_score_quality(outcomes: DataFrame, folder: str) -> StreamJob:
    """Monitor how well the external risk scores predict the outcomes received so far."""
    return monitor_scores(outcomes, LABEL, recipe.RISK_SCORES, folder)
