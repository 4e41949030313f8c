"""Word shingling, using either a single hash function or collision-free ids within a batch.

Text is split on ASCII whitespace, and only ASCII letters are lowercased. A text with fewer words
than the shingle width produces a single shingle, and a text with no words produces none.
"""

from __future__ import annotations

from collections.abc import Iterable
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from xxhash import xxh3_64_intdigest

SHINGLE_WORDS = 5

# 64-bit golden ratio constant: an odd multiplier that mixes each bit into the higher bits.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def shingle_hashes(text: bytes, width: int = SHINGLE_WORDS) -> np.ndarray:
    """Return the distinct 63-bit shingle hashes of a UTF-8 text, in ascending order."""
    words = _split_words(text, width)
    word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    hashes = np.zeros(max(len(words) - width + 1, 0), np.uint64)
    for offset in range(width):
        hashes = (hashes + word_hashes[offset : offset + len(hashes)]) * HASH_MULTIPLIER
        hashes ^= hashes >> 32
    return _sorted_unique((hashes >> 1).view(np.int64))


def assign_shingle_ids(
    texts: Iterable[bytes], width: int = SHINGLE_WORDS
) -> list[np.ndarray]:
    """Return each text's distinct shingle ids, dictionary-encoded so that ids never collide.

    Every text must contain at least one word.
    """
    words = pa.array(
        (_split_words(text, width) for text in texts), pa.list_(pa.binary())
    )
    word_ids = words.values.dictionary_encode().indices.to_numpy()
    windows = np.ascontiguousarray(sliding_window_view(word_ids, width))
    shingles = pa.Array.from_buffers(
        pa.binary(width * windows.itemsize), len(windows), [None, pa.py_buffer(windows)]
    )
    shingle_ids = shingles.dictionary_encode().indices.to_numpy()
    bounds = pairwise(words.offsets.to_numpy())
    return [
        _sorted_unique(shingle_ids[start : end - width + 1]) for start, end in bounds
    ]


def _split_words(text: bytes, width: int) -> list[bytes]:
    """Split into lowercase words, padding a non-empty result to at least ``width`` entries.

    Padding uses empty strings, which cannot collide with real words.
    """
    words = text.lower().split()
    return words and words + [b""] * (width - len(words))


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    is_first = np.ones(len(values), bool)
    is_first[1:] = sorted_values[1:] != sorted_values[:-1]
    return sorted_values[is_first]
