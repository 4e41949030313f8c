"""Inverted file index with product-quantized residuals (IVF-PQ) for unit vectors."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

# With wider subspaces, quantization error is too high for approximate distances to fully prune
# a long inverted list.
SUBSPACE_WIDTH = 4
CODEWORDS = 256
ROWS_PER_CODEWORD = 32
KMEANS_ITERATIONS = 8
MAX_DISTANCES_PER_BATCH = 2**21


@dataclass(frozen=True)
class ProductQuantizer:
    """IVF-PQ model with one centroid per inverted list and one codebook per residual subspace."""

    centroids: np.ndarray
    codebooks: np.ndarray
    n_probes: int

    @classmethod
    def fit(
        cls, sample: np.ndarray, n_lists: int, min_cosine: float, recall: float
    ) -> ProductQuantizer:
        """Fit on shuffled unit vectors whose dimension is a multiple of ``SUBSPACE_WIDTH``.

        Near-duplicate initial centroids are dropped so that a large cluster of near duplicates
        stays in one list. The probe count is chosen to reach ``recall`` at exactly ``min_cosine``.
        """
        sample = sample.astype(np.float32)
        centroids = _kmeans(
            sample, _select_dissimilar_rows(sample[:n_lists], min_cosine)
        )
        subset = sample[: CODEWORDS * ROWS_PER_CODEWORD]
        residuals = _split_subspaces(
            subset - centroids[_find_nearest_centroids(subset, centroids)]
        )
        codebooks = np.stack(
            [_kmeans(subspace, subspace[:CODEWORDS]) for subspace in residuals]
        )
        return cls(
            centroids,
            codebooks,
            _estimate_n_probes(subset, centroids, min_cosine, recall),
        )

    @property
    def width(self) -> int:
        """The vector dimension."""
        return self.centroids.shape[1]

    def probes(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the inverted lists to probe for each vector, starting with its own list."""
        list_ids = []
        for distances in _iter_distance_batches(unit_vectors, self.centroids):
            nearest = np.argpartition(distances, self.n_probes - 1, axis=1)[
                :, : self.n_probes
            ]
            order = np.take_along_axis(distances, nearest, axis=1).argsort(axis=1)
            list_ids.append(np.take_along_axis(nearest, order, axis=1))
        return np.concatenate(list_ids)

    def encode(
        self, unit_vectors: np.ndarray, list_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's PQ code (one byte per subspace) and L2 reconstruction error."""
        residuals = _split_subspaces(unit_vectors - self.centroids[list_ids])
        codes = np.stack(list(map(_find_nearest_centroids, residuals, self.codebooks)))
        errors = residuals - np.take_along_axis(
            self.codebooks, codes[:, :, None], axis=1
        )
        return codes.T.astype(np.uint8), np.sqrt(np.square(errors).sum(axis=(0, 2)))

    def squared_distances(
        self, unit_vectors: np.ndarray, list_id: int, codes: np.ndarray
    ) -> np.ndarray:
        """Look up squared distances from a list's PQ codes (rows) to exact vectors (columns)."""
        distances = np.zeros((len(codes), len(unit_vectors)), np.float32)
        residuals = _split_subspaces(unit_vectors - self.centroids[list_id]).astype(
            np.float32
        )
        for subspace, codebook, code in zip(
            residuals, self.codebooks, codes.T, strict=True
        ):
            table = (
                _squared_norms(codebook)[:, None]
                - 2 * codebook @ subspace.T
                + _squared_norms(subspace)
            )
            distances += table[code]
        return distances


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize each row, leaving all-zero rows unchanged."""
    norms = np.sqrt(_squared_norms(vectors))[:, None]
    return np.divide(vectors, norms, out=np.zeros_like(vectors), where=norms > 0)


def quantize_to_int8(unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the int8-quantized vectors and their L2 quantization errors after renormalizing."""
    rounded = np.rint(
        127 * unit_vectors / np.abs(unit_vectors).max(axis=1, keepdims=True)
    )
    return rounded.astype(np.int8), np.sqrt(
        _squared_norms(unit_vectors - normalize_rows(rounded))
    )


def _estimate_n_probes(
    sample: np.ndarray, centroids: np.ndarray, min_cosine: float, recall: float
) -> int:
    """Estimate the number of probes needed to reach ``recall``.

    Neighbours are simulated by rotating each vector towards another by the maximum allowed angle.
    """
    targets = np.roll(sample, 1, axis=0)
    orthogonal = normalize_rows(
        targets - sample * (targets * sample).sum(axis=1, keepdims=True)
    )
    neighbour_lists = _find_nearest_centroids(
        min_cosine * sample + math.sqrt(1 - min_cosine**2) * orthogonal, centroids
    )
    probe_counts = []
    for distances in _iter_distance_batches(sample, centroids):
        batch_lists, neighbour_lists = np.split(neighbour_lists, [len(distances)])
        probe_counts.append(
            (distances <= np.take_along_axis(distances, batch_lists[:, None], 1)).sum(
                axis=1
            )
        )
    return int(np.quantile(np.concatenate(probe_counts), recall, method="higher"))


def _select_dissimilar_rows(unit_vectors: np.ndarray, min_cosine: float) -> np.ndarray:
    is_dissimilar = [
        not (unit_vectors[:i] @ vector >= min_cosine).any()
        for i, vector in enumerate(unit_vectors)
    ]
    return unit_vectors[is_dissimilar]


def _kmeans(points: np.ndarray, initial_centres: np.ndarray) -> np.ndarray:
    centres = initial_centres.copy()
    for _ in range(KMEANS_ITERATIONS):
        nearest = _find_nearest_centroids(points, centres)
        counts = np.bincount(nearest, minlength=len(centres))
        sums = np.stack(
            [np.bincount(nearest, coords, len(centres)) for coords in points.T], axis=1
        )
        centres[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return centres


def _find_nearest_centroids(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.concatenate(
        [batch.argmin(axis=1) for batch in _iter_distance_batches(points, centres)]
    )


def _iter_distance_batches(
    points: np.ndarray, centres: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield squared distances in bounded batches, omitting each point's own squared norm."""
    batch_size = max(MAX_DISTANCES_PER_BATCH // len(centres), 1)
    centre_sq_norms = _squared_norms(centres)
    for start in range(0, len(points), batch_size):
        yield centre_sq_norms - 2 * points[start : start + batch_size].astype(
            np.float32
        ) @ centres.T


def _split_subspaces(vectors: np.ndarray) -> np.ndarray:
    return np.stack(np.hsplit(vectors, vectors.shape[1] // SUBSPACE_WIDTH))


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.square(vectors).sum(axis=1)
