"""Approximate classification metrics from quantile sketches: bounded error, no input shuffle."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if

from riskframe.functions.columns import as_double, project
from riskframe.functions.sql_text import array_literal, quoted, text_literal
from riskframe.operators import ordering
from riskframe.operators.metrics import PRECISION, RATES, confusion_count
from riskframe.operators.quantiles import SKETCH_ACCURACY, sketched_quantiles
from riskframe.operators.reshape import aggregate_rows
from riskframe.sources.tables import create_local_dataframe

# Each class is approximated by GRID_POINTS evenly spaced quantiles. For any distribution, the
# AUC error is then at most 1 / GRID_POINTS + 2 / SKETCH_ACCURACY, which is 0.0014.
GRID_POINTS = 1_000


def score_quality(df: DataFrame, label: str, scores: Sequence[str]) -> DataFrame:
    """Compute exact confusion counts and ``approx_auc`` for each score column.

    The state is one sketch per score and class, so ``df`` may be an unbounded stream.
    """
    by_class = [
        f"IF({quoted(label)} = {c}, {as_double(s)}, NULL)"
        for s in scores
        for c in (1, 0)
    ]
    grids = _quantile_grids(df, by_class)
    summary_exprs = map(partial(_summary_sql, label), scores, grids[::2], grids[1::2])
    summary_df = aggregate_rows(ordering.limit_partitions(df), summary_exprs)
    # Average both tie-breaking orders so that a tied pair counts as 0.5.
    low = _positive_rank_sum(ties_first=True)
    high = _positive_rank_sum(ties_first=False)
    rank_sum = f"({low} + {high}) / 2"
    u_statistic = f"{rank_sum} - {GRID_POINTS * (GRID_POINTS - 1) // 2}"
    auc = f"({u_statistic}) / {GRID_POINTS**2}"
    return project(
        summary_df, ["score_name", "tp", "fp", "fn", "tn"], {"approx_auc": auc}
    )


def curve_points(df: DataFrame, label: str, score: str) -> DataFrame:
    """Compute 100 ROC and precision-recall points, one per score percentile, highest first.

    Only the choice of thresholds is approximate. Each threshold is an observed score, and its
    counts are exact.
    """
    scored_df = project(df, [label], {"_score": as_double(score)}).filter(
        "_score IS NOT NULL"
    )
    percents = range(1, 101)
    probabilities = [(100 - percent) / 100 for percent in percents]
    thresholds = sketched_quantiles(scored_df, ["_score"], probabilities)["_score"]
    counts = _count_at_thresholds(scored_df, label, sorted(set(thresholds)))
    points = [
        (percent, threshold, *counts[threshold], *counts[thresholds[-1]])
        for percent, threshold in zip(percents, thresholds)
    ]
    schema = "top_percent int, threshold double, tp long, fp long, all_pos long, all_neg long"
    return create_local_dataframe(df.sparkSession, points, schema).selectExpr(
        "top_percent", "threshold", "tp", "fp", *RATES, PRECISION
    )


def _count_at_thresholds(
    scored_df: DataFrame, label: str, thresholds: Sequence[float]
) -> Mapping[float, tuple[int, int]]:
    """Count the positives and negatives that score at or above each threshold."""
    buckets = ordering.with_block(scored_df, "_score", thresholds).groupBy(
        ordering.BLOCK
    )
    bucket_counts = buckets.agg(
        *(count_if(col(label) == value) for value in (1, 0))
    ).collect()
    counts, tp, fp = {}, 0, 0
    for bucket_index, n_pos, n_neg in sorted(bucket_counts, reverse=True):
        tp, fp = tp + n_pos, fp + n_neg
        counts[thresholds[bucket_index - 1]] = (tp, fp)
    return counts


def _quantile_grids(df: DataFrame, exprs: Sequence[str]) -> list[str]:
    """Build SQL for each expression's quantiles: tree-merged in batch, stateful in streaming."""
    probabilities = [(i + 0.5) / GRID_POINTS for i in range(GRID_POINTS)]
    if df.isStreaming:
        probs_sql = array_literal(probabilities, "double")
        return [
            f"percentile_approx({expr}, {probs_sql}, {SKETCH_ACCURACY})"
            for expr in exprs
        ]
    values_df = project(df, (), {f"value_{i}": expr for i, expr in enumerate(exprs)})
    grids = sketched_quantiles(values_df, values_df.columns, probabilities).values()
    return [
        array_literal(grid, "double") if grid else "NULL::array<double>"
        for grid in grids
    ]


def _summary_sql(label: str, score: str, positives: str, negatives: str) -> str:
    return f"""struct(
        {text_literal(score)} AS score_name,
        {confusion_count(label, score, 1, 1)} AS tp,
        {confusion_count(label, score, 0, 1)} AS fp,
        {confusion_count(label, score, 1, 0)} AS fn,
        {confusion_count(label, score, 0, 0)} AS tn,
        {positives} AS positives,
        {negatives} AS negatives
    )"""


def _positive_rank_sum(ties_first: bool) -> str:
    """Build SQL for the sum of the positives' zero-based ranks in the merged, sorted grids."""
    tiebreaker = -1 if ties_first else 1
    merged_grid = f"""sort_array(concat(
        transform(positives, x -> struct(x AS score, {tiebreaker} AS side)),
        transform(negatives, x -> struct(x AS score, 0 AS side))
    ))"""
    ranks = f"transform({merged_grid}, (point, place) -> IF(point.side = 0, 0, place))"
    return f"aggregate({ranks}, 0L, (so_far, place) -> so_far + place)"
