"""Byte-level BPE vocabularies and incremental encoding of word prefixes.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is. The last
token of a prefix is therefore the unique token ending there that is compatible with the last token
of the preceding bytes. Tracking these last tokens gives the encodings of all prefixes at once.
"""

from __future__ import annotations

import json
import math
import re
from collections.abc import Callable
from functools import lru_cache
from pathlib import Path
from urllib.parse import urlparse

from pyspark.sql import SparkSession

from riskframe.llm.pretokenizer import character_kinds
from riskframe.sources import files

CACHE_MAX_ENTRIES = 300_000
CACHE_MAX_TOTAL_KEY_LENGTH = 4_000_000

# Bytes that map to their own code point in a tokenizer file. The rest map to 256 and above.
PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


def read_tokenizer_file(spark: SparkSession, path: str) -> str:
    """Read a tokenizer file as text from a local path or a URI accessible to Spark."""
    content = (
        files.read_bytes(spark, path)
        if urlparse(path).scheme
        else Path(path).read_bytes()
    )
    return content.decode()


class Vocabulary:
    """Tokens, merges and special tokens from a ``tokenizers`` byte-level BPE file."""

    def __init__(self, description: dict):
        _validate_byte_level_bpe(description)
        model = description["model"]
        char_to_byte = byte_alphabet()
        token_to_id = model["vocab"]
        self.special_ids = {
            token["content"]: token["id"] for token in description["added_tokens"]
        }
        self.token_bytes = {
            token_id: bytes(map(char_to_byte.__getitem__, token))
            for token, token_id in token_to_id.items()
            if token not in self.special_ids
        } | {
            token_id: content.encode() for content, token_id in self.special_ids.items()
        }
        special_tokens = sorted(self.special_ids, key=len, reverse=True)
        self.special_pattern = re.compile(
            f"({'|'.join(map(re.escape, special_tokens)) or '(?!)'})"
        )
        self.character_kinds = character_kinds()

        # Map each reachable token to its merge (rank, left, right). Single bytes have no merge.
        self.origins = {token_to_id[char]: (-1, None, None) for char in char_to_byte}
        self.merge_ranks: dict[tuple[int, int], int] = {}
        for rank, merge in enumerate(model["merges"]):
            pair = merge.split(" ") if isinstance(merge, str) else merge
            left, right = (token_to_id[token] for token in pair)
            if left not in self.origins or right not in self.origins:
                raise ValueError(
                    f"merge {merge} uses a token that no earlier merge produces"
                )
            if self.stay_apart(left, right):
                self.merge_ranks[left, right] = rank
                self.origins[token_to_id["".join(pair)]] = (rank, left, right)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Vocabulary:
        """Load a tokenizer file, raising ``ValueError`` if it has unsupported settings."""
        return cls(json.loads(read_tokenizer_file(spark, path)))

    def stay_apart(self, left: int, right: int) -> bool:
        """Return whether BPE encodes two tokens' concatenated bytes as the same two tokens.

        Undoes their merges in reverse order, checking for an earlier merge across the boundary.
        """
        rank_limit = math.inf
        while self.merge_ranks.get((left, right), math.inf) >= rank_limit:
            left_rank, _, left_suffix = self.origins[left]
            right_rank, right_prefix, _ = self.origins[right]
            if left_rank > right_rank:
                rank_limit, left = left_rank, left_suffix
            elif right_rank >= 0:
                # Equal-rank merges apply left to right, so a merge across the boundary wins a tie.
                rank_limit, right = right_rank + 1, right_prefix
            else:
                return True
        return False


class IncrementalEncoder:
    """Tracks the last token of each prefix of a byte sequence as it is extended or truncated."""

    def __init__(self, vocabulary: Vocabulary):
        token_to_id = {
            vocabulary.token_bytes[token_id]: token_id
            for token_id in vocabulary.origins
        }
        prefixes = {
            token[:end] for token in token_to_id for end in range(1, len(token) + 1)
        }

        def match_suffixes(sequence: bytes) -> tuple[bytes, list[tuple[int, int]]]:
            """Return the longest suffix that is a token prefix, and all tokens that end here."""
            suffixes = [sequence[start:] for start in range(len(sequence))]
            tokens = [
                (token_to_id[suffix], len(suffix))
                for suffix in suffixes
                if suffix in token_to_id
            ]
            return next(suffix for suffix in suffixes if suffix in prefixes), tokens

        self._steps = BoundedCache(match_suffixes)
        self._apart = BoundedCache(lambda pair: vocabulary.stay_apart(*pair))
        self._single_bytes = [bytes([byte]) for byte in range(256)]
        self._path = [(b"", None, 0)]

    def extend(self, depth: int, byte: int) -> int:
        """Truncate to ``depth - 1`` bytes, append ``byte`` and return the last token's offset."""
        path = self._path
        del path[depth:]
        suffix, candidates = self._steps[path[-1][0] + self._single_bytes[byte]]
        for token, length in candidates:
            start = depth - length
            if not start or self._apart[path[start][1], token]:
                break
        path.append((suffix, token, start))
        return start

    def encoding(self) -> list[int]:
        """Return the token ids of the full byte sequence."""
        path = self._path
        tokens = []
        end = len(self._path) - 1
        while end:
            _, token, end = path[end]
            tokens.append(token)
        return tokens[::-1]


@lru_cache(maxsize=1)
def last_tokens(vocabulary: Vocabulary) -> IncrementalEncoder:
    """Return this worker's incremental encoder, cached so its memoized lookups are reused."""
    return IncrementalEncoder(vocabulary)


class BoundedCache(dict):
    """A memoization cache that is cleared when full.

    Total key length is also capped, since languages written without spaces can produce
    paragraph-length words.
    """

    def __init__(self, compute: Callable):
        self._compute, self._key_length = compute, 0

    def __missing__(self, key):
        if (
            len(self) >= CACHE_MAX_ENTRIES
            or self._key_length >= CACHE_MAX_TOTAL_KEY_LENGTH
        ):
            self.clear()
            self._key_length = 0
        self._key_length += len(key)
        value = self[key] = self._compute(key)
        return value


def byte_alphabet() -> dict[str, int]:
    """Return the character-to-byte mapping used by byte-level BPE."""
    non_printable = sorted(set(range(256)) - set(PRINTABLE_BYTES))
    remapped = {chr(256 + i): byte for i, byte in enumerate(non_printable)}
    return {chr(byte): byte for byte in PRINTABLE_BYTES} | remapped


def _validate_byte_level_bpe(description: dict) -> None:
    model = description["model"]
    pretokenizer = description["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    if (
        (model["type"], pretokenizer.get("type")) != ("BPE", "ByteLevel")
        or description["normalizer"]
        or pretokenizer["add_prefix_space"]
        or not pretokenizer.get("use_regex", True)
        or any(map(model.get, model_options))
        or any(
            token[name]
            for token in description["added_tokens"]
            for name in token_options
        )
    ):
        raise ValueError("only plain byte-level BPE without a normalizer is supported")
