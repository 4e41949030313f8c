"""Preprocess a feature table into dense, standardized input for a neural network."""

from __future__ import annotations

import logging
from collections.abc import Collection, Iterator, Sequence
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from riskframe.functions.batches import as_arrays, as_bytes, as_matrix
from riskframe.functions.columns import numeric_columns, project, categorical_columns
from riskframe.operators.one_hot import OneHot
from riskframe.operators.profiling import MAX_LEVELS, MAX_NULL_RATIO, WARN_LEVELS
from riskframe.operators.reshape import melt_array
from riskframe.operators.scaling import Scale, fit_scales, scaled_array
from riskframe.session import run_concurrently
from riskframe.sources import files
from riskframe.sources.shipping import ship_library

FEATURES = "features"

# Compact representation: numeric values, plus one code per categorical column instead of one-hot.
NUMBERS = "_numbers"
CODES = "_level_codes"

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Preprocessor:
    """Fitted state: the selected columns, their categories, means and standard deviations.

    Its size depends on the columns, not on the row count. The transform is a simple projection, so
    rows are processed independently and streaming DataFrames are supported.
    """

    scales: dict[str, Scale]
    one_hot: OneHot
    dropped_sparse: list[str]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        exclude: Collection[str],
        max_levels: int = MAX_LEVELS,
        max_null_ratio: float = MAX_NULL_RATIO,
    ) -> Preprocessor:
        """Fit on all categorical and numeric columns not in ``exclude``, scanning each once."""
        scales, one_hot = run_concurrently(
            df.sparkSession,
            [
                lambda: fit_scales(df, numeric_columns(df, exclude)),
                lambda: OneHot.fit(df, categorical_columns(df, exclude), max_levels),
            ],
        )
        selected_scales = {
            name: scale
            for name, scale in scales.items()
            if scale.null_ratio <= max_null_ratio
        }
        preprocessor = cls(
            selected_scales,
            one_hot,
            [name for name in scales if name not in selected_scales],
        )
        for name, message in preprocessor.findings().items():
            logger.warning("column %s: %s", name, message)
        return preprocessor

    @property
    def feature_names(self) -> list[str]:
        """Feature names in array order: numeric features first, then one-hot indicators."""
        return [*self.scales, *self.one_hot.names]

    def findings(self) -> dict[str, str]:
        """Return a warning message for each dropped or high-cardinality column."""
        cardinalities = {
            name: len(categories) for name, categories in self.one_hot.counts.items()
        }
        return {
            **{
                name: f"kept, but has {n} levels"
                for name, n in cardinalities.items()
                if n > WARN_LEVELS
            },
            **dict.fromkeys(self.one_hot.dropped, "dropped, too many levels"),
            **dict.fromkeys(self.dropped_sparse, "dropped, too many nulls"),
        }

    def transform(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Return the ``keep`` columns and all features as one ``array<double>``."""
        features_expr = (
            f"concat({scaled_array(self.scales)}, {self.one_hot.scaled_indicators()})"
        )
        return project(df, keep, {FEATURES: features_expr})

    def compact(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Return the ``keep`` columns plus arrays of scaled numeric values and category codes."""
        return project(
            df, keep, {NUMBERS: scaled_array(self.scales), CODES: self.one_hot.codes()}
        )

    def packed(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Return :meth:`compact` rows with numeric values packed as bytes, for repeated reads."""
        ship_library(df.sparkSession)
        return self.compact(df, keep).withColumn(
            NUMBERS, arrow_udf(as_bytes, "binary")(NUMBERS)
        )

    def expand(self, compact_df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Convert compact or packed rows to :meth:`transform` output, one Arrow batch at a time."""
        indicator_values = [
            np.reshape(values, (-1, 2)).T for values in self.one_hot.scaled_values()
        ]

        def expand_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                indicators = [
                    np.where(
                        codes[:, None] == np.arange(len(on_values)),
                        on_values,
                        off_values,
                    )
                    for (off_values, on_values), codes in zip(
                        indicator_values, as_matrix(batch[CODES]).T, strict=True
                    )
                ]
                features = as_arrays(
                    np.hstack([as_matrix(batch[NUMBERS]), *indicators])
                )
                yield pa.record_batch(
                    {name: batch[name] for name in keep} | {FEATURES: features}
                )

        ship_library(compact_df.sparkSession)
        schema = project(
            compact_df, keep, {FEATURES: "CAST(NULL AS array<double>)"}
        ).schema
        return project(compact_df, [*keep, NUMBERS, CODES], {}).mapInArrow(
            expand_batches, schema
        )

    def as_rows(self, features_df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Unpivot a transformed table to one ``(*key, feature, scaled)`` row per feature value."""
        return melt_array(
            features_df, key, FEATURES, self.feature_names, ("feature", "scaled")
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the fitted state to a single JSON file."""
        files.write_json(spark, path, asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Preprocessor:
        """Load the fitted state written by :meth:`save`."""
        state = files.read_json(spark, path)
        scales = {name: Scale(**scale) for name, scale in state["scales"].items()}
        return cls(scales, OneHot(**state["one_hot"]), state["dropped_sparse"])
