"""Pre-tokenization for byte-level BPE: split texts into the words within which merges apply.

A word is a run of letters, digits or other symbols with an optional leading space; a run of
whitespace; or an English contraction. Word boundaries are found for a whole batch at once using
vectorized comparisons.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Sequence
from functools import cache

import numpy as np
import pyarrow as pa
from tokenizers import Regex, normalizers

SIGN, LETTER, DIGIT, SPACE, EDGE = range(5)
SURROGATES = range(0xD800, 0xE000)

# Contraction suffixes that byte-level BPE treats as separate words.
CONTRACTION = re.compile("'(?:s|t|re|ve|m|ll|d)")


@cache
def character_kinds() -> np.ndarray:
    """Return the character class of each code point, per the Unicode version in ``tokenizers``."""
    code_points = [
        *range(SURROGATES.start),
        *range(SURROGATES.stop, sys.maxunicode + 1),
    ]
    all_chars = "".join(map(chr, code_points))
    kinds = np.full(sys.maxunicode + 1, SIGN, np.uint8)
    for kind, char_class in {LETTER: r"\p{L}", DIGIT: r"\p{N}", SPACE: r"\s"}.items():
        class_filter = normalizers.Replace(Regex(f"[^{char_class}]+"), "")
        kinds[_code_points(class_filter.normalize_str(all_chars))] = kind
    return kinds


class PretokenizedBatch:
    """Word boundaries for a batch of texts, joined with a one-character separator around each.

    Positions are character offsets into ``joined``. Each separator counts as its own word.
    """

    def __init__(self, texts: Sequence[str], kind_lookup: np.ndarray):
        self.joined = "\0".join(["", *texts, ""])
        self.edges = np.cumsum([0, *(len(text) + 1 for text in texts)])
        code_points = _code_points(self.joined)
        kinds = kind_lookup[code_points]
        kinds[self.edges] = EDGE

        is_start = kinds == EDGE
        is_start[1:] |= kinds[1:] != kinds[:-1]
        last_space = np.flatnonzero((kinds[:-1] == SPACE) & (kinds[1:] < SPACE))
        # Split off the last character of a whitespace run when a word follows it.
        self.shortened_runs = last_space[~is_start[last_space]]
        is_start[last_space] = True
        is_start[last_space + 1] = code_points[last_space] != ord(" ")

        contractions = [
            m.span() for m in CONTRACTION.finditer(self.joined) if is_start[m.start()]
        ]
        for start, end in contractions:
            is_start[start + 1], is_start[end] = False, True
        self.long_contractions = np.array(
            [s for s, e in contractions if e - s > 2], np.int64
        )
        self.starts = np.append(np.flatnonzero(is_start), len(code_points))

    def distinct(self) -> tuple[pa.StringArray, np.ndarray]:
        """Dictionary-encode the words, returning the distinct values and each word's index."""
        data = self.joined.encode()
        is_first_byte = np.frombuffer(data + b"\0", np.uint8) & 0xC0 != 0x80
        offsets = np.flatnonzero(is_first_byte)[self.starts].astype(np.int32)
        words = pa.StringArray.from_buffers(
            len(offsets) - 1, *map(pa.py_buffer, (offsets, data))
        )
        encoded = words.dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")
