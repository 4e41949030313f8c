"""Training and evaluating the feed-forward network."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskframe.models.network import NetworkModel, NetworkSettings
from riskframe.models.training import SCORE
from riskframe.operators import metrics
from riskframe.operators.preparation import Preprocessor
from riskframe.operators.sampling import (
    HOLDOUT_CONDITION,
    SPLIT,
    TRAIN_CONDITION,
    holdout_split,
)
from riskframe.plans.feature_store import save_features
from riskframe.plans.matrices import with_split
from riskframe.plans.neural_job import run_neural_job, train_network
from riskframe.sources import files
from riskframe.sources.schemas import APPLICANT_KEY, LABEL
from riskframe.sources.scratch import create_scratch_folder
from riskframe.sources.tables import read_table, write_table, write_tables


def neural_risk_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: NetworkSettings = NetworkSettings(),
) -> DataFrame:
    """Run the neural network job from source tables to score file and return all scores."""
    return run_neural_job(
        spark, data_dir, output_dir or create_scratch_folder(spark, "neural"), settings
    )


def neural_validation_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: NetworkSettings = NetworkSettings(),
) -> DataFrame:
    """Train the network and return its holdout confusion counts and rates at every threshold."""
    output_dir = output_dir or create_scratch_folder(spark, "validation")
    applicants = with_split(save_features(spark, data_dir))
    training_run = train_network(applicants, settings)
    scored = training_run.model.score(
        applicants.filter(HOLDOUT_CONDITION), [APPLICANT_KEY, LABEL]
    )
    holdout = write_table(scored, output_dir, "held_out_scores")
    reports = {
        "epoch_history": training_run.history_table(spark),
        "confusion_matrix": metrics.confusion_matrix(holdout, LABEL, SCORE),
    }
    write_tables(reports, output_dir)
    auc = metrics.roc_auc(holdout, LABEL, SCORE).select("auc").scalar()
    return (
        metrics.threshold_report(holdout, LABEL, SCORE)
        .drop("point_no")
        .withColumn("auc", auc)
    )


def network_epoch_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: NetworkSettings = NetworkSettings(),
) -> DataFrame:
    """Train the network, save the last epoch's model and return per-epoch train/validation AUC."""
    training_run = train_network(with_split(save_features(spark, data_dir)), settings)
    training_run.model.save(
        spark,
        files.join_path(output_dir or create_scratch_folder(spark, "epochs"), "model"),
    )
    return training_run.history_table(spark)


def network_holdout_scores(
    spark: SparkSession, data_dir: str, settings: NetworkSettings = NetworkSettings()
) -> DataFrame:
    """Fit a baseline network on the application columns and score the train and holdout splits.

    Classes are not rebalanced, so the scores stay calibrated.
    """
    applications = read_table(spark, data_dir, "application_train")
    preprocessor = Preprocessor.fit(applications, exclude=(APPLICANT_KEY, LABEL))
    split_df = holdout_split(applications, APPLICANT_KEY)
    train_df = split_df.filter(TRAIN_CONDITION)
    model = NetworkModel.fit(train_df, APPLICANT_KEY, LABEL, settings, preprocessor)
    prediction_expr = f"{metrics.predicted_class(SCORE)} AS predicted"
    return model.score(split_df, [APPLICANT_KEY, LABEL, SPLIT]).selectExpr(
        "*", prediction_expr
    )
