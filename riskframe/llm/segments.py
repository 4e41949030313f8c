"""Find maximal-scoring segments in a score sequence and model their statistical significance."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

DECAY_CHOICES = np.geomspace(0.05, 4, 200)


class _Segment(NamedTuple):
    """A candidate segment with the cumulative score before (``low``) and after (``high``) it.

    ``lower`` is the index of the nearest preceding segment with a smaller ``low``, or -1.
    """

    first: int
    last: int
    low: float
    high: float
    lower: int


def find_maximal_segments(
    positive_scores: Iterable[tuple[int, float]], default_score: float
) -> list[tuple[int, int, float]]:
    """Return all maximal-scoring segments as ``(first, last, score)``, in linear time.

    ``positive_scores`` holds ``(position, score)`` pairs in ascending position order. All other
    positions get ``default_score``, which must not be positive. Implements Ruzzo and Tompa (1999):
    a new segment is repeatedly merged with the nearest preceding one that starts at a lower
    cumulative score, as long as that one also ends at a lower cumulative score.
    """
    segments: list[_Segment] = []
    total, prev_position = 0.0, -1
    for position, score in positive_scores:
        first = position
        low = total + default_score * (position - prev_position - 1)
        total, prev_position = low + score, position
        predecessor_idx = len(segments) - 1
        while predecessor_idx >= 0:
            predecessor = segments[predecessor_idx]
            if predecessor.low < low:
                if predecessor.high >= total:
                    break
                first, low = predecessor.first, predecessor.low
                del segments[predecessor_idx:]
            predecessor_idx = predecessor.lower
        segments.append(_Segment(first, position, low, total, predecessor_idx))
    return [
        (segment.first, segment.last, segment.high - segment.low)
        for segment in segments
    ]


@dataclass(frozen=True)
class ExtremeValueLaw:
    """Null distribution of segment scores.

    In n background positions, ``rate * n * exp(-decay * s)`` segments are expected to score at
    least s. The maximum score then follows a Gumbel distribution (Karlin and Altschul, 1990).
    """

    rate: float
    decay: float

    @classmethod
    def fit(
        cls, max_scores: np.ndarray, n_sequences: np.ndarray, total_lengths: np.ndarray
    ) -> ExtremeValueLaw:
        """Fit by maximum likelihood, given the sequence count and total length per maximum score.

        A maximum score of 0 means no segment was found. One pseudo-observation with score 1 keeps
        the fit defined when there are no segments at all, giving the decay of 1 expected for true
        log-odds.
        """
        n_segments = n_sequences[max_scores > 0].sum() + 1
        total_score = n_sequences @ max_scores + 1
        exposures = np.exp(
            -np.outer(DECAY_CHOICES, max_scores)
        ) @ total_lengths + np.exp(-DECAY_CHOICES)
        log_likelihoods = (
            n_segments * np.log(DECAY_CHOICES / exposures) - DECAY_CHOICES * total_score
        )
        best_idx = log_likelihoods.argmax()
        return cls(
            float(n_segments / exposures[best_idx]), float(DECAY_CHOICES[best_idx])
        )
