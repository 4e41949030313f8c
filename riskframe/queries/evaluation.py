"""Evaluation metrics for the external risk scores as predictors of default."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskframe.operators import approx_metrics, metrics
from riskframe.operators.reshape import melt_levels, melt_numbers
from riskframe.plans.recipe import RISK_SCORES
from riskframe.queries import sql_parts as sql
from riskframe.sources.schemas import LABEL
from riskframe.sources.tables import read_table

MAIN_SCORE = "ext_source_2"
SEGMENTS = ("name_contract_type", "occupation_type", "region_code")


def roc_auc_per_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC of each risk score."""
    melted = melt_numbers(
        _read_labelled_applications(spark, data_dir), RISK_SCORES, keep=[LABEL]
    )
    scores = melted.withColumnRenamed("column_name", "score_name")
    return metrics.roc_auc(scores, LABEL, "value", by=["score_name"])


def roc_auc_by_segment(
    spark: SparkSession, data_dir: str, score: str = MAIN_SCORE
) -> DataFrame:
    """Compute a score's exact ROC AUC for each contract type, occupation and region."""
    scored = _read_labelled_applications(spark, data_dir).dropna(subset=[score])
    segment_scores = melt_levels(
        scored, SEGMENTS, keep=[LABEL, score]
    ).withColumnsRenamed({"column_name": "segment_column", "category": "segment"})
    return metrics.roc_auc(
        segment_scores, LABEL, score, by=["segment_column", "segment"]
    )


def roc_curve(spark: SparkSession, data_dir: str, score: str = MAIN_SCORE) -> DataFrame:
    """Compute a score's ROC curve, dropping redundant intermediate points."""
    return metrics.roc_curve(_read_labelled_applications(spark, data_dir), LABEL, score)


def precision_recall_curve(
    spark: SparkSession, data_dir: str, score: str = MAIN_SCORE
) -> DataFrame:
    """Compute a score's precision and recall at every threshold."""
    return metrics.precision_recall_curve(
        _read_labelled_applications(spark, data_dir), LABEL, score
    )


def confusion_matrix(
    spark: SparkSession, data_dir: str, score: str = MAIN_SCORE
) -> DataFrame:
    """Compute the confusion matrix, where a score above 0.5 predicts a default."""
    return metrics.confusion_matrix(
        _read_labelled_applications(spark, data_dir), LABEL, score
    )


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each risk score's ROC AUC to within 0.002, in one pass without shuffling rows."""
    quality = approx_metrics.score_quality(
        _read_labelled_applications(spark, data_dir), LABEL, RISK_SCORES
    )
    return quality.selectExpr(
        "score_name", "tp + fn AS n_pos", "fp + tn AS n_neg", "approx_auc"
    )


def approx_curve_points(
    spark: SparkSession, data_dir: str, score: str = MAIN_SCORE
) -> DataFrame:
    """Approximate a score's ROC and precision-recall curves at 100 points for plotting."""
    return approx_metrics.curve_points(
        _read_labelled_applications(spark, data_dir), LABEL, score
    )


def _read_labelled_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "application_train")


# SQL equivalents of the queries above.

_CURVE_POINTS_CTE = """
    WITH steps AS (
        SELECT ext_source_2 AS threshold, sum(target) AS pos, sum(1 - target) AS neg
        FROM application_train WHERE ext_source_2 IS NOT NULL GROUP BY threshold),
    points AS (
        SELECT threshold, sum(pos) OVER falling::BIGINT AS tp, sum(neg) OVER falling::BIGINT AS fp,
               row_number() OVER falling AS point_no,
               coalesce([pos, neg] = lead([pos, neg]) OVER falling, false) AS straight
        FROM steps WINDOW falling AS (ORDER BY threshold DESC)
        UNION ALL SELECT NULL, 0, 0, 0, false)
"""

ROC_AUC_PER_SCORE_SQL = sql.auc(
    sql.union(
        "SELECT '@' AS score_name, @ AS score, target FROM application_train",
        RISK_SCORES,
    ),
    "score_name",
)

_SEGMENT_SCORES_TEMPLATE = f"""
    SELECT '@' AS segment_column, {sql.CATEGORY} AS segment, ext_source_2 AS score, target
    FROM application_train WHERE score IS NOT NULL
"""

ROC_AUC_BY_SEGMENT_SQL = sql.auc(
    sql.union(_SEGMENT_SCORES_TEMPLATE, SEGMENTS), "segment_column, segment"
)

ROC_CURVE_SQL = f"""
    {_CURVE_POINTS_CTE}
    SELECT row_number() OVER (ORDER BY point_no) - 1 AS point_no, threshold, tp, fp,
           tp / nullif(max(tp) OVER (), 0) AS tpr, fp / nullif(max(fp) OVER (), 0) AS fpr
    FROM points WHERE points.point_no = 1 OR NOT straight
"""

PRECISION_RECALL_CURVE_SQL = f"""
    {_CURVE_POINTS_CTE}
    SELECT point_no, threshold, tp, fp, IF(point_no = 0, 1, tp / (tp + fp)) AS ppv,
           IF(point_no = 0, 0, tp / nullif(max(tp) OVER (), 0)) AS recall
    FROM points
"""

CONFUSION_MATRIX_SQL = """
    SELECT cells.target, predicted, count(sk_id_curr) AS n_rows
    FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) AS cells (target, predicted)
    LEFT JOIN application_train AS applications
        ON applications.target = cells.target AND (ext_source_2 > 0.5)::INT = predicted
    GROUP BY ALL
"""
