"""Batch scoring job that requires only a saved model and the rows to score."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskframe.models.boosting import BoostedModel
from riskframe.models.network import NetworkModel
from riskframe.models.training import Scorer
from riskframe.plans.csv_exchange import read_score_file, write_score_file
from riskframe.sources.schemas import APPLICANT_KEY


def load_model(spark: SparkSession, model_dir: str) -> Scorer:
    """Load the boosted tree or neural network model saved in ``model_dir``."""
    model_class = (
        BoostedModel if BoostedModel.is_saved(spark, model_dir) else NetworkModel
    )
    return model_class.load(spark, model_dir)


def run_scoring_job(
    applications: DataFrame, model_dir: str, output_dir: str
) -> DataFrame:
    """Score applications without refitting, write the score file and return its contents."""
    spark = applications.sparkSession
    write_score_file(
        load_model(spark, model_dir).score(applications, [APPLICANT_KEY]), output_dir
    )
    return read_score_file(spark, output_dir)
