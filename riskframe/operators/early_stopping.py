"""Early stopping when a metric stops increasing, applied during training or replayed on logs."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, max_by

from riskframe.functions.sql_text import quoted
from riskframe.operators import ordering


@dataclass(frozen=True)
class StoppingRule:
    """Stop a training run after ``patience`` consecutive steps without improvement (stalls).

    A step stalls if its metric does not exceed the best earlier metric. Steps numbered below
    ``first_counted`` never count as stalls, but they still update the best metric.
    """

    patience: int
    first_counted: int | None = None

    def stalls(self, steps: Iterable[tuple[int, float | None]]) -> list[int]:
        """Return the consecutive stall count at each ``(step, metric)`` until the run stops."""
        counts: list[int] = []
        best_metric = None
        for step, metric in steps:
            improved = metric is not None and (
                best_metric is None or metric > best_metric
            )
            best_metric = metric if improved else best_metric
            in_warmup = self.first_counted is not None and step < self.first_counted
            counts.append(0 if improved or in_warmup or not counts else counts[-1] + 1)
            if self.has_ended(counts):
                break
        return counts

    def has_ended(self, stall_counts: list[int]) -> bool:
        """Return whether the latest count from :meth:`stalls` has reached ``patience``."""
        return bool(stall_counts) and stall_counts[-1] >= self.patience

    def certain_steps(self, metrics: Sequence[float | None], limit: int) -> range:
        """Return the next zero-based steps that will run even without further improvement."""
        padded_metrics = [*metrics, *[None] * (limit - len(metrics))]
        return range(len(metrics), len(self.stalls(enumerate(padded_metrics))))

    def cut(
        self, df: DataFrame, run: str, step: str, metric: str, span: int
    ) -> DataFrame:
        """Add ``n_stalled`` to a training log and drop the steps after each run's stopping point.

        ``df`` must have one row per run and step and no null metrics. ``span`` bounds the steps per
        run (see :func:`ordering.step_span`); potentially long runs are split across tasks.
        """
        is_counted = (
            "true"
            if self.first_counted is None
            else f"{quoted(step)} >= {self.first_counted}"
        )
        rank_key = f"struct({quoted(metric)} AS metric, ~{quoted(step)} AS seniority, _counted)"
        stall_count = (
            f"IF({quoted(metric)} <= _record.metric, _counted - _record._counted, 0)"
        )
        steps = (
            ordering.order_by_step(df, [run], step, span)
            .running_sums({"_counted": f"IF({is_counted}, 1L, 0L)"})
            .earlier_max("_record", rank_key)
            .with_columns({"n_stalled": stall_count})
            .earlier_max("_longest", "n_stalled")
        )
        active_df = steps.rows.filter(f"coalesce(_longest, 0) < {self.patience}")
        return active_df.selectExpr(
            *map(quoted, df.columns), "CAST(n_stalled AS INT) AS n_stalled"
        )

    def outcomes(
        self, truncated_df: DataFrame, run: str, step: str, metric: str
    ) -> DataFrame:
        """Summarize each run from :meth:`cut`: step count, last step and earliest best step."""
        best = f"max(struct({quoted(metric)} AS metric, ~{quoted(step)} AS seniority))"
        return truncated_df.groupBy(run).agg(
            expr(f"max(n_stalled) >= {self.patience} AS stopped"),
            expr("CAST(count(1) AS INT) AS n_steps"),
            F.max(step).alias("last_step"),
            max_by(metric, step).alias("last_metric"),
            expr(f"~{best}.seniority AS best_step"),
            expr(f"{best}.metric AS best_metric"),
        )


EPOCH_RULE = StoppingRule(patience=3, first_counted=2)
BOOSTING_RULE = StoppingRule(patience=50)
