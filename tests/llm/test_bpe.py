import hashlib
import itertools
import json
import struct

import pandas as pd
import pyarrow as pa
import pytest

from riskframe.llm import bpe, queries
from riskframe.llm.trie import WordTrie
from riskframe.llm.vocabulary import Vocabulary
from riskframe.llm.workers import apply_text_udf
from tests.llm.support import documents, add_conflicting_columns
from tests.support import assert_rows, table


def encode_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def test_encode_matches_reference_tokenizer(vocabulary, byte_tokenizer, tricky_texts):
    runs = [
        pattern * length
        for pattern in ("a", "0", "=", "ha", " ")
        for length in range(1, 70)
    ]
    texts = [*tricky_texts, *runs, *map("".join, itertools.product("aeln", repeat=6))]
    for text, ids in zip(texts, bpe.encode_texts(texts, vocabulary), strict=True):
        assert ids.tolist() == encode_token_ids(byte_tokenizer, text), repr(text)


def test_trie_visits_shared_prefix_once():
    nodes = WordTrie(pa.array(["tea", "to", "te", "ten"])).depth_first()
    visits = [(depth, chr(byte), is_terminal) for depth, byte, is_terminal in nodes]
    assert visits == [(1, "t", 0), (2, "e", 1), (3, "a", 1), (3, "n", 1), (2, "o", 1)]


def test_encode_decode_round_trip_handles_edge_cases(spark, vocabulary, byte_tokenizer):
    texts = [
        None,
        "",
        "twice",
        "twice",
        "<|endoftext|>",
        "ab" * 40_000,
        "many words, " * 40_000,
    ]
    docs = add_conflicting_columns(
        documents(spark, texts), "token_ids", "decoded", "other"
    )
    expected = [
        (i, text, encode_token_ids(byte_tokenizer, text), text or "", "mine")
        for i, text in enumerate(texts)
    ]
    assert_rows(bpe.decode(bpe.encode(docs, vocabulary), vocabulary), expected)
    assert_rows(
        bpe.decode(bpe.encode(documents(spark, []), vocabulary), vocabulary), []
    )


def test_fused_round_trip_handles_edge_cases(spark, vocabulary):
    docs = add_conflicting_columns(
        documents(spark, [None, "", "a", "a"]), "both", "tokens"
    )
    expected = [("mine", b"", "")] * 2 + [("mine", struct.pack("<I", 64), "a")] * 2
    assert_rows(bpe.round_trip(docs, vocabulary).drop("doc_id", "text"), expected)
    assert_rows(bpe.round_trip(documents(spark, []), vocabulary), [])


def test_decode_matches_reference_tokenizer_for_arbitrary_ids(
    spark, vocabulary, byte_tokenizer
):
    id_lists = [
        [],
        [50256, 262],
        [447],
        [447, 262, 251],
        [262, 99_999, 262],
        list(range(300)),
    ]
    expected = [
        (byte_tokenizer.decode(ids, skip_special_tokens=False),) for ids in id_lists
    ]
    df = table(spark, "token_ids array<int>", zip([*id_lists, None, [None, -1, 64]]))
    assert_rows(
        bpe.decode(df, vocabulary).select("decoded"), [*expected, ("",), ("a",)]
    )


def test_text_udf_receives_complete_texts_in_bounded_batches(spark):
    docs = documents(
        spark, ["x" * length for length in (0, 30, 30, 500, 0, 30, 30)]
    ).coalesce(1)
    batch_size = apply_text_udf(
        spark, lambda texts: [len(texts)] * len(texts), "int", batch_bytes=64
    )
    text_length = apply_text_udf(
        spark, lambda texts: map(len, texts.tolist()), "int", batch_bytes=64
    )
    result = docs.withColumns({"in_slice": batch_size, "own": text_length})
    assert_rows(result.selectExpr("own = length(text) AND in_slice < 7"), [(True,)] * 7)


def test_vocabulary_rejects_non_byte_level_tokenizer(word_tokenizer):
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary(json.loads(word_tokenizer.to_str()))


def test_round_trip_query_hashes_every_document(spark, small_dir, byte_tokenizer):
    expected = []
    for doc in pd.read_parquet(f"{small_dir}/documents.parquet").itertuples():
        ids = encode_token_ids(byte_tokenizer, doc.text)
        payloads = (struct.pack(f"<{len(ids)}I", *ids), doc.text.encode())
        expected.append(
            (doc.doc_id, len(ids), *(hashlib.sha256(p).hexdigest() for p in payloads))
        )
    assert_rows(queries.bpe_round_trip(spark, small_dir), expected)
