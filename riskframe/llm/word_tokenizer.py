"""Encode text as little-endian 32-bit token ids, exactly matching any ``tokenizers`` tokenizer."""

from __future__ import annotations

import json
import re
import struct
from collections.abc import Callable, Sequence
from functools import lru_cache, partial

import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from riskframe.llm.vocabulary import BoundedCache, byte_alphabet

Encoder = Callable[[pa.StringArray], pa.BinaryArray]

ID_BYTES = 4

# Settings for end-of-word BPE: lowercase, split into words without whitespace, map to bytes.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
PRETOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]


def serialize_ids(ids: Sequence[int]) -> bytes:
    """Serialize token ids as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


@lru_cache(maxsize=1)
def text_encoder(description: str) -> Encoder:
    """Build an encoder that maps each text to token ids in :func:`serialize_ids` format.

    The encoder adds no special tokens and does not truncate or pad. End-of-word BPE never merges
    across whitespace, so it gets a fast path: Arrow splits a batch's distinct words into
    pre-tokens, and each distinct pre-token is encoded once and cached.
    """
    tokenizer = Tokenizer.from_str(description)
    config = json.loads(description)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_text(text: bytes) -> bytes:
        return serialize_ids(
            tokenizer.encode(text.decode(), add_special_tokens=False).ids
        )

    added_tokens = config["added_tokens"]
    if (
        (config["normalizer"] or {}).get("normalizers") != NORMALIZERS
        or (config["pre_tokenizer"] or {}).get("pretokenizers") != PRETOKENIZERS
        or any(
            token["normalized"] or re.search(r"\s", token["content"])
            for token in added_tokens
        )
    ):
        return partial(_encode_each, encode_text)

    # Latin-1 is already NFC-normalized, and its character classes are stable across Unicode
    # versions. Its two non-ASCII spaces are excluded because Arrow's regexes don't treat them as
    # whitespace.
    unsupported_chars = r"[^\x00-\x84\x86-\x9f\xa1-\xff]"
    fallback_pattern = "|".join(
        [unsupported_chars, *(re.escape(token["content"]) for token in added_tokens)]
    )
    byte_to_char = {byte: char for char, byte in byte_alphabet().items()}
    tokenize = tokenizer.model.tokenize

    def encode_pretoken(pretoken: bytes) -> bytes:
        tokens = tokenize(pretoken.decode("latin-1").translate(byte_to_char))
        return serialize_ids([token.id for token in tokens])

    pretoken_cache = BoundedCache(encode_pretoken)
    word_cache = BoundedCache(encode_text)

    def encode_words(words: pa.StringArray) -> pa.BinaryArray:
        needs_fallback = pc.match_substring_regex(words, fallback_pattern)
        fast_path_words = pc.utf8_lower(pc.if_else(needs_fallback, "", words))
        pretokens = pc.replace_substring_regex(fast_path_words, WORD_PATTERN, r" \0")
        ids = _encode_by_word(
            partial(_encode_each, pretoken_cache.__getitem__), pretokens
        )
        fallback_ids = _encode_each(
            word_cache.__getitem__, words.filter(needs_fallback)
        )
        return pc.replace_with_mask(ids, needs_fallback, fallback_ids)

    return partial(_encode_by_word, encode_words)


def _encode_each(
    encode: Callable[[bytes], bytes], texts: pa.StringArray
) -> pa.BinaryArray:
    text_bytes = texts.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return pa.array(list(map(encode, text_bytes)), pa.binary())


def _encode_by_word(encode: Encoder, texts: pa.StringArray) -> pa.BinaryArray:
    """Encode each distinct word once, then concatenate the token ids for each text."""
    words = pc.ascii_split_whitespace(texts)
    dict_encoded = words.values.dictionary_encode()
    ids = encode(dict_encoded.dictionary).take(dict_encoded.indices)
    return pc.binary_join(pa.ListArray.from_arrays(words.offsets, ids), b"")
