"""One-hot encoding for low-cardinality string columns."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from riskframe.functions.columns import category_code_array
from riskframe.functions.sql_text import array_literal
from riskframe.operators.dictionary import count_low_cardinality_levels
from riskframe.operators.profiling import MAX_LEVELS
from riskframe.operators.reshape import melt_levels


@dataclass(frozen=True)
class OneHot:
    """A one-hot encoder that holds each encoded column's level counts in code point order.

    Indicators are built as one array, so the query plan does not grow with their number. A level
    not seen during fitting sets none of its column's indicators.
    """

    counts: dict[str, dict[str, int]]
    dropped: list[str]

    @classmethod
    def fit(
        cls, df: DataFrame, columns: Sequence[str], max_levels: int = MAX_LEVELS
    ) -> OneHot:
        """Fit on string columns, dropping any whose cardinality exceeds ``max_levels``."""
        counts = count_low_cardinality_levels(
            melt_levels(df, columns), columns, max_levels
        )
        return cls(counts, [name for name in columns if name not in counts])

    @property
    def names(self) -> list[str]:
        """The indicator names, formatted as ``<column>_<code>``, in array order."""
        return [
            f"{c}_{code}"
            for c, levels in self.counts.items()
            for code in range(len(levels))
        ]

    def codes(self) -> str:
        """Build SQL for an array of each column's code. Unseen levels get the last code plus 1."""
        return category_code_array(self.counts)

    def indicators(self, codes: str | None = None) -> str:
        """Build SQL for a row's 0/1 indicator array, from its string values or stored ``codes``."""
        return self._expand(lambda share: (0, 1), "int", codes or self.codes())

    def scaled_indicators(self, codes: str | None = None) -> str:
        """Like :meth:`indicators`, but standardized using moments derived from the level counts."""
        return self._expand(_standardize_indicator, "double", codes or self.codes())

    def scaled_values(self) -> list[list[tuple[float, float]]]:
        """Return the standardized ``(off, on)`` indicator values for each column and level."""
        level_counts = [list(levels.values()) for levels in self.counts.values()]
        return [
            [_standardize_indicator(count / sum(counts)) for count in counts]
            for counts in level_counts
        ]

    def _expand(
        self, value_fn: Callable[[float], tuple], element_type: str, codes: str
    ) -> str:
        """Build the array SQL. ``value_fn`` maps a level's relative frequency to ``(off, on)``."""
        indicators = []
        for index, levels in enumerate(self.counts.values()):
            n_rows = sum(levels.values())
            for code, count in enumerate(levels.values()):
                off_value, on_value = value_fn(count / n_rows)
                indicators.append(
                    {"slot": index, "code": code, "miss": off_value, "hit": on_value}
                )
        schema = (
            f"struct<slot: int, code: int, miss: {element_type}, hit: {element_type}>"
        )
        value_expr = "IF(_codes[_it.slot] = _it.code, _it.hit, _it.miss)"
        array_expr = (
            f"transform({array_literal(indicators, schema)}, _it -> {value_expr})"
        )
        # The outer lambda only binds the row's codes to a variable, so they are evaluated once.
        return f"transform(array({codes}), _codes -> {array_expr})[0]"


def _standardize_indicator(share: float) -> tuple[float, float]:
    """Return the standardized values of 0 and 1. A constant indicator is centred but not scaled."""
    stddev = math.sqrt(share * (1 - share)) or 1.0
    return -share / stddev, (1 - share) / stddev
