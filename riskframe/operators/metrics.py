"""Exact binary classification metrics for a score and a 0/1 label. Higher scores mean class 1.

Rows are first aggregated by distinct score, so heavily tied scores do not cause skew. Ordered
computations then run in blocks (see :mod:`riskframe.operators.ordering`).
Rows with a null score are not counted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from riskframe.functions.columns import as_double, project
from riskframe.functions.sql_text import double_literal, quoted
from riskframe.operators import ordering
from riskframe.operators.score_runs import block_wins
from riskframe.sources.scratch import materialize

CLASS_THRESHOLD = 0.5
RATES = ("try_divide(tp, all_pos) AS tpr", "try_divide(fp, all_neg) AS fpr")
PRECISION = "try_divide(tp, tp + fp) AS ppv"

_ORIGIN = (
    "0L AS point_no",
    "CAST(NULL AS DOUBLE) AS threshold",
    "0L AS tp",
    "0L AS fp",
)


def predicted_class(score: str, threshold: float = CLASS_THRESHOLD) -> str:
    """Build SQL for the predicted class. A score equal to the threshold is class 0."""
    return f"CAST({quoted(score)} > {threshold}D AS INT)"


def confusion_count(
    label: str,
    score: str,
    actual: int,
    predicted: int,
    threshold: float = CLASS_THRESHOLD,
) -> str:
    """Build SQL that counts the rows in one cell of the confusion matrix."""
    prediction_matches = f"{predicted_class(score, threshold)} = {predicted}"
    return f"count_if({quoted(label)} = {actual} AND {prediction_matches})"


def confusion_matrix(
    df: DataFrame, label: str, score: str, threshold: float = CLASS_THRESHOLD
) -> DataFrame:
    """Return the matrix as four ``(label, predicted, n_rows)`` rows, including zero counts."""
    cells = [(actual, predicted) for actual in (0, 1) for predicted in (0, 1)]
    count_exprs = {
        f"n_{a}{p}": confusion_count(label, score, a, p, threshold) for a, p in cells
    }
    stack_args = ", ".join(f"{a}, {p}, n_{a}{p}" for a, p in cells)
    return project(df, (), count_exprs).selectExpr(
        f"stack(4, {stack_args}) AS ({quoted(label)}, predicted, n_rows)"
    )


def roc_auc(
    df: DataFrame,
    label: str,
    score: str,
    by: Sequence[str] = (),
    cut_points: Sequence[float] | None = None,
    use_sorted_runs: bool = False,
) -> DataFrame:
    """Compute ROC AUC as ``(*by, n_pos, n_neg, auc)`` rows; ``auc`` is null if a class is absent.

    AUC is the fraction of positive-negative pairs that are concordant, with ties counting as 0.5.
    Pairs are summed over the scores in each block, then over the blocks in each group. Passing the
    block boundaries as ``cut_points`` avoids an extra pass to estimate them.

    ``use_sorted_runs`` gives the same result faster for a few large groups. It shuffles scores as
    sorted runs and requires ``cut_points`` such that each block of a group fits in memory.
    """
    if cut_points is None:
        cut_points = ordering.estimate_cut_points(
            project(df, (), {"threshold": as_double(score)}), "threshold"
        )
    if use_sorted_runs and by:
        blocks_df = block_wins(df, label, score, by, cut_points)
    else:
        counts_df = _counts_per_score(df, label, score, by)
        scores = ordering.order_by_value(
            counts_df, by, "threshold", cut_points, descending=True
        )
        ties_df = scores.blocked.selectExpr("*", "0.5D * n_pos * n_neg AS wins")
        blocks_df = _sum_concordant_pairs(ties_df, [*by, ordering.BLOCK], *scores.order)
    return _sum_concordant_pairs(blocks_df, by, col(ordering.BLOCK)).selectExpr(
        *map(quoted, by),
        "n_pos",
        "n_neg",
        "try_divide(wins, 1D * n_pos * n_neg) AS auc",
    )


def threshold_report(df: DataFrame, label: str, score: str) -> DataFrame:
    """Compute confusion counts and rates for ``score >= threshold`` at every distinct score.

    ``point_no`` numbers the thresholds in descending order, starting at 1.
    """
    points_df = _cumulative_counts(_ordered_score_counts(df, label, score), "1L")
    return points_df.selectExpr(
        "point_no",
        "threshold",
        "tp",
        "fp",
        "all_pos - tp AS fn",
        "all_neg - fp AS tn",
        *RATES,
        PRECISION,
    )


def precision_recall_curve(df: DataFrame, label: str, score: str) -> DataFrame:
    """Compute precision (``ppv``) and recall per threshold, with endpoint (1, 0) as point 0."""
    points_df = threshold_report(df, label, score).selectExpr(
        "point_no", "threshold", "tp", "fp", "ppv", "tpr AS recall"
    )
    return points_df.union(df.sparkSession.sql(f"SELECT {', '.join(_ORIGIN)}, 1D, 0D"))


def roc_curve(
    df: DataFrame, label: str, score: str, drop_intermediate: bool = True
) -> DataFrame:
    """Compute the ROC curve, starting at the origin.

    ``drop_intermediate`` drops interior points whose incoming and outgoing increments are equal,
    which changes neither the curve nor its area.
    """
    scores = _ordered_score_counts(df, label, score)
    max_score, *totals = scores.rows.selectExpr(
        "max(threshold)", "sum(n_pos)", "sum(n_neg)"
    ).first()
    point_filter = "true"
    if drop_intermediate:
        step = "struct(n_pos, n_neg)"
        scores = scores.following("next_step", step, rising="-threshold")
        point_filter = (
            f"threshold = {double_literal(max_score)} OR NOT next_step <=> {step}"
        )
    points_df = _cumulative_counts(scores, f"IF({point_filter}, 1L, 0L)").filter(
        point_filter
    )
    origin_df = df.sparkSession.range(1).selectExpr(
        *_ORIGIN, *(f"{n or 0}L" for n in totals)
    )
    cols = ["point_no", "threshold", "tp", "fp"]
    return (
        points_df.select(*cols, "all_pos", "all_neg")
        .union(origin_df)
        .selectExpr(*cols, *RATES)
    )


def _ordered_score_counts(
    df: DataFrame, label: str, score: str
) -> ordering.OrderedFrame:
    """Return class counts by descending score, materialized because curves read them repeatedly."""
    scored_df = df.filter(f"{quoted(score)} IS NOT NULL")
    counts_df = materialize(_counts_per_score(scored_df, label, score), "thresholds")
    cut_points = ordering.estimate_cut_points(counts_df, "threshold")
    return ordering.order_by_value(
        counts_df, (), "threshold", cut_points, descending=True
    )


def _counts_per_score(
    df: DataFrame, label: str, score: str, by: Sequence[str] = ()
) -> DataFrame:
    """Count each class per distinct score. Null scores are not counted but retain their group."""
    label_expr = f"IF({quoted(score)} IS NULL, NULL, {quoted(label)})"
    scored_df = project(df, by, {"threshold": as_double(score), "_label": label_expr})
    return scored_df.groupBy(*by, "threshold").agg(
        expr("count_if(_label = 1) AS n_pos"), expr("count_if(_label = 0) AS n_neg")
    )


def _cumulative_counts(
    scores: ordering.OrderedFrame, point_increment: str
) -> DataFrame:
    return scores.running_sums(
        {"point_no": point_increment, "tp": "n_pos", "fp": "n_neg"},
        totals={"all_pos": "n_pos", "all_neg": "n_neg"},
    ).rows


def _sum_concordant_pairs(
    ranges_df: DataFrame, by: Sequence[str], score_desc: Column
) -> DataFrame:
    """Sum concordant pairs, also pairing each negative with all positives in higher score ranges."""
    window = (
        Window.partitionBy(*by)
        .orderBy(score_desc)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        ranges_df.withColumn("above", F.sum("n_pos").over(window))
        .groupBy(*by)
        .agg(
            expr("coalesce(sum(n_pos), 0) AS n_pos"),
            expr("coalesce(sum(n_neg), 0) AS n_neg"),
            expr("sum(wins + 1D * n_neg * coalesce(above, 0)) AS wins"),
        )
    )
