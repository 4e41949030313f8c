"""Test the physical plan properties that queries need to scale to very large tables."""

import re

import pytest

from riskframe.operators.sampling import BalancedSampler
from riskframe.plans import recipe
from riskframe.queries import audits, evaluation, histories, intake, splits
from riskframe.sources.tables import read_table, read_tables
from tests.support import physical_plan, session_settings


@pytest.fixture(autouse=True)
def as_if_every_table_were_large(spark):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


def test_feature_build_scans_and_shuffles_each_table_once(spark, small_dir):
    tables = read_tables(spark, small_dir, recipe.HISTORY_TABLES)
    applications = recipe.read_applications(spark, small_dir)
    plan = physical_plan(
        recipe.build_applicant_recipe(tables).build(applications, tables)
    )
    assert (plan.count("FileScan"), plan.count("Exchange")) == (7, 6)
    assert not re.search("Broadcast|Window|Python", plan)


@pytest.mark.parametrize(
    "query",
    [
        histories.installment_means,
        histories.card_recency_means,
        histories.card_latest_snapshot,
        histories.card_features_at_cutoffs,
        histories.previous_category_modes,
    ],
)
def test_rollups_filter_and_partially_aggregate_before_single_shuffle(
    spark, small_dir, query
):
    _, before_shuffle = physical_plan(query(spark, small_dir)).split("Exchange")
    assert "partial_" in before_shuffle
    assert "IsNotNull(sk_id_curr)" in before_shuffle


@pytest.mark.parametrize(
    "query",
    [
        evaluation.roc_auc_by_segment,
        evaluation.roc_curve,
        evaluation.precision_recall_curve,
        splits.stratified_folds,
        splits.balanced_batches,
    ],
)
def test_windows_run_within_blocks_or_over_block_summaries(spark, small_dir, query):
    plan = physical_plan(query(spark, small_dir))
    windows = re.findall(r"windowspecdefinition\((.*?)specifiedwindowframe", plan)
    assert windows and all("_block" in window for window in windows)
    assert not re.search("Cartesian|NestedLoop|Python", plan)


def test_scan_prunes_unused_columns(spark, small_dir):
    plan = physical_plan(evaluation.confusion_matrix(spark, small_dir))
    assert "ReadSchema: struct<target:int,ext_source_2:double>" in plan


def test_null_profile_scans_each_table_once(spark, small_dir):
    assert physical_plan(audits.null_profile(spark, small_dir)).count("FileScan") == 8


def test_sampler_reads_only_key_and_label_for_row_numbering(spark, small_dir):
    applications = read_table(spark, small_dir, "application_train")
    plan = physical_plan(
        BalancedSampler.over(applications, "sk_id_curr", "target").numbered
    )
    assert set(re.findall("ReadSchema: (.*)", plan)) == {
        "struct<sk_id_curr:bigint,target:int>"
    }


def test_roc_curve_reads_materialized_counts_instead_of_source(spark, small_dir):
    assert all(
        "thresholds" in file
        for file in evaluation.roc_curve(spark, small_dir).inputFiles()
    )


def test_application_union_reads_materialized_train_and_test_splits(spark, small_dir):
    input_dirs = {
        f.split("/")[-2]
        for f in intake.stack_applications(spark, small_dir).inputFiles()
    }
    assert input_dirs == {"labelled.parquet", "unlabelled.parquet"}
