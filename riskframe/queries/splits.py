"""Reproducible splits, folds and training batches of the labelled applicants."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskframe.operators import sampling
from riskframe.sources.schemas import APPLICANT_KEY, LABEL
from riskframe.sources.tables import read_table


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the applicants into exactly 80% training and 20% validation."""
    return sampling.holdout_split(_labels(spark, data_dir), APPLICANT_KEY)


def stable_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out about 20% for validation, keeping assignments stable as applicants are added."""
    return sampling.stable_holdout_split(_labels(spark, data_dir), APPLICANT_KEY)


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the applicants to five shuffled cross-validation folds, stratified by label."""
    return sampling.assign_stratified_folds(
        _labels(spark, data_dir), APPLICANT_KEY, LABEL
    )


def balanced_batches(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Sample one epoch of class-balanced batches, with replacement, from all applicants."""
    sampler = sampling.BalancedSampler.over(
        _labels(spark, data_dir), APPLICANT_KEY, LABEL
    )
    batches = sampler.batches(sampling.EpochShape(), seed)
    return batches.select("batch_no", "draw_no", APPLICANT_KEY, LABEL)


def _labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "application_train").select(APPLICANT_KEY, LABEL)
