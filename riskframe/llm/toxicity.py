"""Toxic passage detection using maximal-scoring segment search.

Per-word toxicity log-odds are estimated from labelled documents with a Dirichlet prior. A linear
scan finds all maximal-scoring segments of a text. An extreme value distribution fitted on clean
documents gives each segment a p-value for that text length. Significant segments are reported as
toxic passages, and their total surprisal is calibrated into a probability.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass
from functools import partial, reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    coalesce,
    col,
    desc,
    exp,
    explode,
    expm1,
    expr,
    greatest,
    lit,
    log,
    log1p,
    struct,
    transform,
    when,
    xxhash64,
)

from riskframe.llm.segments import ExtremeValueLaw, find_maximal_segments
from riskframe.llm.shingles import shingle_hashes
from riskframe.llm.workers import apply_text_udf, unique_column_name
from riskframe.operators.joins import lookup_join
from riskframe.session import run_concurrently
from riskframe.sources.scratch import Store, workspace

WORD = re.compile(r"(\w+)")
N_FOLDS = 4
# Cap the scores of clean documents so that label noise cannot flatten the null distribution.
MAX_CHANCE_SCORE = 30
NEWTON_STEPS = 50


@dataclass(frozen=True)
class ToxicitySettings:
    """Thresholds for selecting toxic words and significant passages.

    The prior adds ``prior_count`` to every word, split in proportion to class size. A toxic word
    must reach ``min_log_odds`` and a G-test statistic of ``min_g`` (15.1 is p = 0.0001). Only the
    ``max_words`` most significant words are kept, which bounds the broadcast size. A passage is
    significant if its p-value is at most ``significance``.

    Training sets larger than ``max_examples`` are uniformly downsampled to about that size. This
    keeps the labels small enough to broadcast, so the corpus is scanned but never shuffled.
    """

    prior_count: float = 1.0
    min_log_odds: float = 2.0
    min_g: float = 15.1
    max_words: int = 200_000
    significance: float = 0.01
    max_examples: int = 400_000


@dataclass(frozen=True)
class Lexicon:
    """Log-odds for each toxic word, plus a pooled negative log-odds for all ``other`` words."""

    log_odds: dict[str, float]
    other: float

    @classmethod
    def fit(cls, counts: DataFrame, settings: ToxicitySettings) -> Lexicon:
        """Fit on per-class document frequencies, given as ``(word, toxic, clean)`` rows."""
        n_toxic, n_clean = counts.agg(F.sum("toxic"), F.sum("clean")).first()
        if not n_toxic or not n_clean:
            return cls({}, 0.0)
        toxic = col("toxic")
        clean = col("clean")
        prior = settings.prior_count
        toxic_fraction = n_toxic / (n_toxic + n_clean)
        log_odds = log(
            (toxic / toxic_fraction + prior) / (clean / (1 - toxic_fraction) + prior)
        )
        g_statistic = 2 * sum(
            when(
                count > 0, count * log(count / (fraction * (toxic + clean)))
            ).otherwise(0)
            for count, fraction in (
                (toxic, toxic_fraction),
                (clean, 1 - toxic_fraction),
            )
        )
        toxic_words = (
            counts.withColumns({"log_odds": log_odds, "g": g_statistic})
            .filter(f"log_odds >= {settings.min_log_odds} AND g >= {settings.min_g}")
            .orderBy(desc("g"), "word")
            .limit(settings.max_words)
            .collect()
        )
        other_toxic = (
            n_toxic - sum(row.toxic for row in toxic_words)
        ) / toxic_fraction + prior
        other_clean = (n_clean - sum(row.clean for row in toxic_words)) / (
            1 - toxic_fraction
        ) + prior
        return cls(
            {row.word: row.log_odds for row in toxic_words},
            math.log(other_toxic / other_clean),
        )

    def scan(self, text: str) -> tuple[int, list[tuple[int, int, float]]]:
        """Return the word count and maximal segments ``(start, end, score)`` in character offsets."""
        parts = WORD.split(_fold_case(text))
        words, log_odds = parts[1::2], self.log_odds
        positive_scores = [
            (i, log_odds[word]) for i, word in enumerate(words) if word in log_odds
        ]
        ends = list(accumulate(map(len, parts))) if positive_scores else []
        segments = find_maximal_segments(positive_scores, self.other)
        return len(words), [
            (ends[2 * first], ends[2 * last + 1], score)
            for first, last, score in segments
        ]

    def scan_column(self, spark: SparkSession) -> Column:
        """Apply :meth:`scan` to the ``text`` column, returning a ``(n_words, segments)`` struct."""
        broadcast_lexicon = spark.sparkContext.broadcast(self)
        return apply_text_udf(
            spark,
            lambda texts: [
                broadcast_lexicon.value.scan(text) for text in texts.tolist()
            ],
            "struct<n_words: int, segments: array<struct<start: int, end: int, score: double>>>",
        )


@dataclass(frozen=True)
class ToxicityModel:
    """Classifier combining a lexicon, a segment null distribution and logistic calibration."""

    lexicon: Lexicon
    chance: ExtremeValueLaw
    significance: float
    intercept: float
    slope: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        settings: ToxicitySettings = ToxicitySettings(),
    ) -> ToxicityModel:
        """Train on the documents labelled 0 or 1 in ``labels``, given as ``(doc_id, toxic)`` rows.

        Near duplicates share a total weight of 1; otherwise neutral words in a heavily duplicated
        toxic text would be learned as toxic. Calibration scans each document with an out-of-fold
        lexicon that excludes it and its duplicates. Null labels are ignored, and conflicting labels
        resolve to toxic. If either class is missing, nothing is learned and all documents score 0.
        """
        spark = docs.sparkSession
        with workspace(spark, "toxicity") as store:
            examples = _build_training_examples(
                docs, _sample_labels(labels, settings.max_examples), store
            )
            counts = store(_word_counts(examples))
            holdout_folds = [None, *range(N_FOLDS)]
            fit_tasks = (
                partial(Lexicon.fit, _exclude_fold(counts, f), settings)
                for f in holdout_folds
            )
            lexicon, *fold_lexicons = run_concurrently(spark, fit_tasks)
            if not lexicon.log_odds:
                return cls(
                    lexicon, ExtremeValueLaw(1, 1), settings.significance, -math.inf, 0
                )
            fold_scans = (
                examples.filter(f"fold = {fold}").select(
                    "toxic", fold_lexicon.scan_column(spark)
                )
                for fold, fold_lexicon in enumerate(fold_lexicons)
            )
            scans = store(reduce(DataFrame.union, fold_scans).toDF("toxic", "scan"))
            null_dist = _fit_null_distribution(
                scans.filter("toxic = 0"), settings.min_log_odds
            )
            evidence = _evidence_score(
                _with_surprisal(col("scan"), null_dist), settings.significance
            )
            coefficients = _fit_logistic(
                scans.select("toxic", evidence.alias("evidence"))
            )
        return cls(lexicon, null_dist, settings.significance, *coefficients)

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, ``predicted`` and ``passages``, computed solely from the full ``text``.

        ``score`` is the toxicity probability, and ``predicted`` is 1 when it is at least 0.5.
        ``passages`` lists the significant segments as ``(start, end, score, surprise)`` with
        character offsets, where ``surprise`` is the negative log p-value. A null or empty text gets
        no passages and the minimum score. Existing columns with these names are replaced, duplicate
        rows are kept, and empty input returns no rows.
        """
        scan_col = unique_column_name(docs, "scan")
        segments = _with_surprisal(col(scan_col), self.chance)
        evidence = _evidence_score(segments, self.significance)
        score = 1 / (1 + exp(-self.intercept - self.slope * evidence))
        output_columns = {
            "score": score,
            "predicted": (score >= 0.5).cast("int"),
            "passages": _filter_significant(segments, self.significance),
        }
        scanned = docs.withColumn(scan_col, self.lexicon.scan_column(docs.sparkSession))
        return scanned.withColumns(output_columns).drop(scan_col)

    def drop_toxic(self, docs: DataFrame) -> DataFrame:
        """Return the rows that :meth:`score` predicts to be clean, with their columns unchanged."""
        scored = self.score(docs.select("text", struct("*").alias("row")))
        return scored.filter("predicted = 0").select("row.*")


def _fold_case(text: str) -> str:
    """Lowercase text, preserving its length. Only dotted capital I would expand to two characters."""
    return text.replace("İ", "I").lower()


def _sample_labels(labels: DataFrame, max_examples: int) -> DataFrame:
    """Deduplicate labels by document and sample independently of class, preserving class balance."""
    deduplicated = (
        labels.filter("toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    return deduplicated.filter(
        f"pmod(xxhash64(doc_id), {max(deduplicated.count(), 1)}) < {max_examples}"
    )


def _build_training_examples(
    docs: DataFrame, labels: DataFrame, store: Store
) -> DataFrame:
    """Join documents to their labels and assign ``fold`` and ``weight``.

    Documents with the same minimum shingle hash and label form a near-duplicate cluster.
    """
    labelled = lookup_join(docs.select("doc_id", "text"), labels, "doc_id").dropna(
        subset="toxic"
    )
    min_hash = apply_text_udf(
        docs.sparkSession,
        lambda texts: [
            shingle_hashes(t)[:1].sum() for t in texts.cast(pa.binary()).tolist()
        ],
        "bigint",
    )
    examples = store(labelled.withColumn("family", xxhash64(min_hash, "toxic")))
    cluster_sizes = examples.groupBy("family").count().filter("count > 1")
    return lookup_join(examples, cluster_sizes, "family").selectExpr(
        "toxic",
        "text",
        f"pmod(family, {N_FOLDS}) AS fold",
        "1 / coalesce(count, 1) AS weight",
    )


def _word_counts(examples: DataFrame) -> DataFrame:
    """Compute each word's weighted document frequency, with one column per class and fold."""
    words = apply_text_udf(
        examples.sparkSession,
        lambda texts: [set(WORD.findall(_fold_case(text))) for text in texts.tolist()],
        "array<string>",
    )
    sums = (
        expr(f"sum(IF(toxic = {label} AND fold = {fold}, weight, 0)) AS {name}_{fold}")
        for name, label in (("toxic", 1), ("clean", 0))
        for fold in range(N_FOLDS)
    )
    exploded = examples.withColumn("words", words).withColumn("word", explode("words"))
    return exploded.groupBy("word").agg(*sums)


def _exclude_fold(counts: DataFrame, holdout_fold: int | None) -> DataFrame:
    folds = [fold for fold in range(N_FOLDS) if fold != holdout_fold]
    sums = (
        sum(col(f"{name}_{f}") for f in folds).alias(name)
        for name in ("toxic", "clean")
    )
    return counts.select("word", *sums)


def _fit_null_distribution(clean_scans: DataFrame, min_score: float) -> ExtremeValueLaw:
    """Fit the null distribution to the excess over ``min_score``, since no segment scores lower."""
    max_score = f"least(coalesce(array_max(scan.segments.score), {min_score}), {MAX_CHANCE_SCORE})"
    excess = expr(f"ceil(10 * ({max_score} - {min_score})) / 10")
    histogram = clean_scans.groupBy(excess).agg(F.count("*"), F.sum("scan.n_words"))
    excess_dist = ExtremeValueLaw.fit(*np.array(sorted(histogram.collect())).T)
    return ExtremeValueLaw(
        excess_dist.rate * math.exp(excess_dist.decay * min_score), excess_dist.decay
    )


def _with_surprisal(scan: Column, null_dist: ExtremeValueLaw) -> Column:
    def add_surprisal(segment: Column) -> Column:
        log_expected = (
            log(null_dist.rate * scan.n_words) - null_dist.decay * segment.score
        )
        # If the p-value underflows, use the expected segment count, which it equals in the limit.
        log_p = coalesce(log(-expm1(-exp(log_expected))), log_expected)
        return segment.withField("surprise", -log_p)

    return transform(scan.segments, add_surprisal)


def _filter_significant(segments: Column, significance: float) -> Column:
    return F.filter(
        segments, lambda segment: segment.surprise >= -math.log(significance)
    )


def _evidence_score(segments: Column, significance: float) -> Column:
    """Return ``log1p`` of the total surprisal of the significant segments.

    Falls back to the highest segment surprisal when none is significant.
    """
    surprisals = _filter_significant(segments, significance).surprise
    total = aggregate(surprisals, lit(0.0), lambda acc, surprisal: acc + surprisal)
    return log1p(greatest(total, array_max(segments.surprise)))


def _fit_logistic(scans: DataFrame) -> tuple[float, float]:
    """Fit Platt scaling on a histogram. Label smoothing keeps it finite under perfect separation."""
    histogram = scans.groupBy(F.round("evidence", 2), "toxic").count()
    evidence, toxic, count = np.array(sorted(histogram.collect())).T
    n_toxic = count @ toxic
    n_clean = count @ (1 - toxic)
    target = np.where(toxic, (n_toxic + 1) / (n_toxic + 2), 1 / (n_clean + 2))
    design = np.stack([np.ones_like(evidence), evidence])
    coefficients = np.zeros(2)
    for _ in range(NEWTON_STEPS):
        fitted = (1 + np.tanh(coefficients @ design / 2)) / 2
        hessian = (design * count * fitted * (1 - fitted)) @ design.T
        step = np.linalg.lstsq(hessian, design @ (count * (target - fitted)))[0]
        coefficients += step / max(np.abs(step).max(), 1)
    return float(coefficients[0]), max(float(coefficients[1]), 0.0)
