"""Byte-level BPE encoding and decoding, with the same results as the ``tokenizers`` library.

The distinct words of a batch are stored in a trie. A depth-first traversal tracks the last-token
states along the current path, so a shared prefix is encoded only once. Nothing is shuffled, and
only the vocabulary is broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col

from riskframe.llm.pretokenizer import PretokenizedBatch
from riskframe.llm.trie import WordTrie
from riskframe.llm.vocabulary import IncrementalEncoder, Vocabulary, last_tokens
from riskframe.llm.workers import apply_batch_udf, apply_text_udf, unique_column_name


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize each full ``text`` into ``token_ids``, overwriting that column if it exists.

    Special token strings in the text map to their ids, but no special tokens are added. A null or
    empty text has no tokens. Rows are encoded independently, so duplicates are preserved and
    empty input produces empty output.
    """
    spark = docs.sparkSession
    vocabulary_bc = spark.sparkContext.broadcast(vocabulary)
    ids = apply_text_udf(
        spark,
        lambda texts: encode_texts(texts.tolist(), vocabulary_bc.value),
        "array<int>",
    )
    return docs.withColumn("token_ids", ids)


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` into the text column ``decoded``, overwriting it if it exists.

    Special tokens are included in the output. Null and unknown ids are skipped, a null array
    decodes to an empty string, and invalid UTF-8 bytes are replaced with U+FFFD.
    """
    spark = encoded.sparkSession
    decode_table_bc = spark.sparkContext.broadcast(_build_decode_table(vocabulary))
    ids = coalesce(col("token_ids"), array())
    text = apply_batch_udf(
        spark,
        ids,
        lambda id_lists: _decode_token_ids(id_lists, decode_table_bc.value),
        "string",
    )
    return encoded.withColumn("decoded", text)


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode and then decode in one Python worker, so callers can verify the encoding is lossless.

    Adds ``tokens`` (the ids as little-endian unsigned 32-bit integers) and ``decoded``.
    """
    spark = docs.sparkSession
    temp_column = unique_column_name(docs, "both")
    vocabulary_bc = spark.sparkContext.broadcast(vocabulary)
    decode_table_bc = spark.sparkContext.broadcast(_build_decode_table(vocabulary))

    def encode_and_decode(texts: pa.StringArray) -> Iterator[tuple[bytes, str]]:
        encodings = encode_texts(texts.tolist(), vocabulary_bc.value)
        decoded = _decode_token_ids(
            pa.array(encodings, pa.list_(pa.int32())), decode_table_bc.value
        )
        return zip(
            (ids.astype("<u4").tobytes() for ids in encodings), decoded, strict=True
        )

    result = apply_text_udf(
        spark, encode_and_decode, "struct<tokens: binary, decoded: string>"
    )
    output_columns = {name: col(temp_column)[name] for name in ("tokens", "decoded")}
    return (
        docs.withColumn(temp_column, result)
        .withColumns(output_columns)
        .drop(temp_column)
    )


def encode_texts(texts: Sequence[str], vocabulary: Vocabulary) -> list[np.ndarray]:
    """Return the token ids for each text in a batch."""
    split_texts = [vocabulary.special_pattern.split(text) for text in texts]
    plain_encodings = _encode_plain(
        [part for parts in split_texts for part in parts[::2]], vocabulary
    )
    encodings = []
    for parts in split_texts:
        ids = [next(plain_encodings)]
        for special_token in parts[1::2]:
            ids += [[vocabulary.special_ids[special_token]], next(plain_encodings)]
        encodings.append(np.concatenate(ids, dtype=np.int32))
    return encodings


def _encode_plain(texts: Sequence[str], vocabulary: Vocabulary) -> Iterator[np.ndarray]:
    words = PretokenizedBatch(texts, vocabulary.character_kinds)
    distinct_words, inverse_indices = words.distinct()
    trie = WordTrie(distinct_words)
    encoded = trie.by_word(_encode_trie_words(trie, last_tokens(vocabulary))).take(
        inverse_indices
    )
    ids = encoded.values.to_numpy()
    boundary_offsets = encoded.offsets.to_numpy()[
        np.searchsorted(words.starts, words.edges)
    ]
    return (ids[start + 1 : end] for start, end in pairwise(boundary_offsets))


def _encode_trie_words(
    trie: WordTrie, encoder: IncrementalEncoder
) -> Iterator[list[int]]:
    for depth, byte, is_word_end in trie.depth_first():
        encoder.extend(depth, byte)
        if is_word_end:
            yield encoder.encoding()


def _build_decode_table(vocabulary: Vocabulary) -> pa.BinaryArray:
    """Build a lookup table from token id to bytes, with a final empty entry for unknown ids."""
    bytes_by_id = map(
        vocabulary.token_bytes.get, range(max(vocabulary.token_bytes) + 2)
    )
    return pa.array(bytes_by_id, pa.binary()).fill_null(b"")


def _decode_token_ids(
    id_lists: pa.ListArray, decode_table: pa.BinaryArray
) -> list[str]:
    unknown_id = len(decode_table) - 1
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    tokens = decode_table.take(
        np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
    )
    offsets = pc.subtract(id_lists.offsets, id_lists.offsets[0])
    joined = pc.binary_join(pa.ListArray.from_arrays(offsets, tokens), b"")
    return [data.decode(errors="replace") for data in joined.tolist()]
