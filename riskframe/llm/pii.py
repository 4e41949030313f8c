"""Detect and redact email addresses, IP addresses, card numbers and phone numbers.

Strict rules produce the base spans. High-recall patterns generate additional, overlapping
candidates, which gradient-boosted trees score on format and context features. The fitted trees and
their calibrated thresholds compile to one SQL expression, so a corpus is processed in a single
pass inside the JVM, with no Python UDFs, joins or shuffles.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct

from riskframe.functions.arrays import let_binding
from riskframe.functions.sql_text import array_literal, double_literal
from riskframe.llm.pii_candidates import KINDS, base_spans, find_candidates
from riskframe.llm.pii_examples import generate_synthetic_examples
from riskframe.llm.span_sql import running_max_end, replace_spans
from riskframe.models.training import build_training_matrix
from riskframe.models.tree_nodes import Node, read_nodes
from riskframe.sources.scratch import workspace

N_EXAMPLES = 12_000
CALIBRATION_PARTS = 4
SANITIZED_TEXT = "make_valid_utf8(coalesce(text, ''))"


@dataclass(frozen=True)
class PiiSettings:
    """GBT hyperparameters and the minimum calibrated probability for redacting a span."""

    n_trees: int = 12
    max_depth: int = 7
    learning_rate: float = 0.5
    min_probability: float = 0.5


@dataclass(frozen=True)
class PiiDetector:
    """A fitted detector: the GBT margin as SQL over ``_features``, and a threshold per PII kind."""

    margin: str
    thresholds: dict[str, float]

    @classmethod
    def fit(
        cls, annotated: DataFrame, settings: PiiSettings = PiiSettings()
    ) -> PiiDetector:
        """Train on rows of ``text`` and ``spans``, an array of ``(kind, start, end)``.

        A candidate is labelled positive if it exactly matches an annotated span. A quarter of the
        texts are held out to calibrate the thresholds; if a kind has no positives in the holdout
        set, its candidates are never accepted.
        """
        spark = annotated.sparkSession
        is_match = "exists(spans, _s -> _s.kind = kind AND _s.start = start AND _s.end = `end`)"
        with workspace(spark, "pii") as store:
            candidates = store(
                annotated.selectExpr(f"{SANITIZED_TEXT} AS text", "spans")
                .selectExpr("*", f"inline({find_candidates('text')})")
                .selectExpr(
                    "xxhash64(text, start, `end`, features) AS key",
                    f"pmod(xxhash64(text), {CALIBRATION_PARTS}) = 0 AS calibrates",
                    "kind",
                    "features",
                    f"int(coalesce({is_match}, false)) AS label",
                )
            )
            margin = _fit_margin_sql(candidates.filter("NOT calibrates"), settings)
            margin_bin = expr(
                f"round({let_binding('_features', 'features', margin)}, 1) AS level"
            )
            histogram = (
                candidates.filter("calibrates")
                .groupBy("kind", margin_bin)
                .agg(F.sum(col("label") - settings.min_probability).alias("gain"))
                .collect()
            )
        bins_by_kind = {
            kind: [row for row in histogram if row.kind == kind] for kind in KINDS
        }
        return cls(
            margin, {kind: _threshold(bins) for kind, bins in bins_by_kind.items()}
        )

    @classmethod
    def from_formats(
        cls, spark: SparkSession, n_examples: int = N_EXAMPLES
    ) -> PiiDetector:
        """Train a detector on synthetic sentences, for a corpus without annotations."""
        return cls.fit(generate_synthetic_examples(spark, n_examples))

    def find(self, docs: DataFrame) -> DataFrame:
        """Add ``base_spans`` (strict matches) and ``spans`` (those plus accepted candidates).

        Both are arrays of ``(kind, start, end)`` with code point offsets into the full ``text``,
        sorted in ``KINDS`` order and then by start. Candidates contained in another span are
        dropped, and a base span takes precedence over an identical candidate. Null or empty text
        has no spans. Existing columns with these names are replaced, duplicate rows are
        preserved, and empty input returns no rows.
        """
        thresholds = ", ".join(
            f"'{k}', {double_literal(t)}" for k, t in self.thresholds.items()
        )
        margin = let_binding("_features", "_proposal.features", self.margin)
        accepted = f"""filter({find_candidates("_text")},
            _proposal -> {margin} > map({thresholds})[_proposal.kind])"""
        base = let_binding("_text", SANITIZED_TEXT, base_spans("_text"))
        spans = _merge_spans(
            "base_spans", let_binding("_text", SANITIZED_TEXT, accepted)
        )
        return docs.withColumn("base_spans", expr(base)).withColumn(
            "spans", expr(spans)
        )

    def redact(self, docs: DataFrame) -> DataFrame:
        """Replace the spans :meth:`find` detects in ``text`` with placeholders like ``[EMAIL]``.

        Overlapping spans share one placeholder. Null text stays null, and nothing else changes.
        """
        detected = self.find(docs.select("text", struct("*").alias("row")))
        redacted = replace_spans(
            "_original", "spans", "concat('[', upper(_span.kind), ']')"
        )
        text = expr(let_binding("_original", "make_valid_utf8(text)", redacted))
        return detected.select(col("row").withField("text", text).alias("row")).select(
            "row.*"
        )


def _fit_margin_sql(candidates: DataFrame, settings: PiiSettings) -> str:
    n_rows = candidates.count()
    if not n_rows:
        raise ValueError("the annotated texts hold nothing to learn from")
    classifier = GBTClassifier(
        maxIter=settings.n_trees,
        maxDepth=settings.max_depth,
        stepSize=settings.learning_rate,
        seed=0,
    )
    model = classifier.fit(build_training_matrix(candidates, "key", n_rows))
    trees = zip(
        model.treeWeights, read_nodes(candidates.sparkSession, model), strict=True
    )
    return " + ".join(
        f"{weight!r}D * {_tree_sql(nodes, nodes[0])}" for weight, nodes in trees
    )


def _tree_sql(nodes: Sequence[Node], node: Node) -> str:
    if node.is_leaf:
        return f"{node.prediction!r}D"
    left, right = (_tree_sql(nodes, nodes[child]) for child in (node.left, node.right))
    return f"IF(_features[{node.feature}] <= {node.bounds[0]!r}D, {left}, {right})"


def _threshold(histogram: Sequence[Row]) -> float:
    """Return the margin at which isotonic calibration reaches the target probability.

    This is the cutoff that maximizes the sum of ``label - min_probability`` above it. It is
    placed midway between the two histogram bins it separates.
    """
    bins = sorted(histogram, key=lambda row: -row.level)
    threshold = float("inf")
    best_gain = 0.0
    cumulative_gain = 0.0
    for next_index, row in enumerate(bins, start=1):
        cumulative_gain += row.gain
        if cumulative_gain > best_gain:
            next_margin = (
                bins[next_index].level if next_index < len(bins) else row.level - 1
            )
            threshold = (row.level + next_margin) / 2
            best_gain = cumulative_gain
    return threshold


def _merge_spans(base: str, accepted: str) -> str:
    """Return SQL for all base spans plus accepted candidates not fully covered by earlier spans."""

    def with_sort_keys(spans: str, is_candidate: str) -> str:
        return f"""transform({spans}, _s -> named_struct('start', _s.start, 'longer', -_s.end,
            'added', {is_candidate}, 'end', _s.end, 'kind', _s.kind))"""

    by_start = f"sort_array(concat({with_sort_keys(base, 'false')}, {with_sort_keys(accepted, 'true')}))"
    filtered = "filter(_all, (_s, _i) -> NOT _s.added OR _s.end > _covered[_i])"
    merged = let_binding(
        "_all", by_start, let_binding("_covered", running_max_end("_all"), filtered)
    )
    return f"""sort_array(transform({merged}, _s -> named_struct(
        'place', array_position({array_literal(KINDS, "string")}, _s.kind),
        'span', named_struct('kind', _s.kind, 'start', _s.start, 'end', _s.end)))).span"""
