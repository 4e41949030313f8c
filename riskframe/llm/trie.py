"""A byte trie of distinct words, stored as flat arrays in depth-first order."""

from __future__ import annotations

from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class WordTrie:
    """A trie with one node per distinct word prefix, using six bytes per node.

    Words are inserted in sorted order, so each branches off the previous word's path and nodes
    are created in depth-first traversal order.
    """

    def __init__(self, words: pa.StringArray):
        self._depths = array("i")
        self._labels = bytearray()
        self._ends_word = bytearray()
        self._last_word = b""
        self._order = pc.sort_indices(words).to_numpy()
        for word in (
            words.take(self._order).cast(pa.binary()).to_numpy(zero_copy_only=False)
        ):
            self._insert(word)

    def depth_first(self) -> Iterator[tuple[int, int, int]]:
        """Iterate over nodes in depth-first order as ``(depth, edge_byte, is_word_end)``."""
        return zip(self._depths, self._labels, self._ends_word, strict=True)

    def by_word(self, word_results: Iterable[list[int]]) -> pa.ListArray:
        """Reorder per-word results from traversal order to the original input order."""
        return pa.array(word_results, pa.list_(pa.int32())).take(
            np.argsort(self._order)
        )

    def _insert(self, word: bytes) -> None:
        common_prefix_len = 0
        for prev_word_byte, byte in zip(self._last_word, word, strict=False):
            if prev_word_byte != byte:
                break
            common_prefix_len += 1
        self._depths.extend(range(common_prefix_len + 1, len(word) + 1))
        self._labels += word[common_prefix_len:]
        self._ends_word += b"\1".rjust(len(word) - common_prefix_len, b"\0")
        self._last_word = word
