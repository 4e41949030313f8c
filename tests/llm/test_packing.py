import math
import random
import struct
import zlib

import pandas as pd
import pyarrow as pa
import pytest

from riskframe.llm import queries
from riskframe.llm.packing import (
    PackingConfig,
    assemble_sequences,
    best_fit,
    chunk_documents,
    pack,
)
from riskframe.llm.vocabulary import CACHE_MAX_TOTAL_KEY_LENGTH, BoundedCache
from riskframe.llm.word_tokenizer import serialize_ids, text_encoder
from tests.llm.support import documents, add_conflicting_columns
from tests.llm.test_bpe import encode_token_ids
from tests.support import assert_rows, collect_rows, table


def expected_pieces(tokenizer, docs, capacity):
    for doc_id, text in docs:
        ids = [*encode_token_ids(tokenizer, text), 0]
        for chunk_index, start in enumerate(range(0, len(ids), capacity)):
            chunk = ids[start : start + capacity]
            yield doc_id, chunk_index, start, len(chunk), struct.pack(
                f"<{len(chunk)}I", *chunk
            )


def count_gapless_sequences(packed: pd.DataFrame, capacity: int) -> int:
    sorted_chunks = packed.sort_values("offset")
    ends = sorted_chunks.groupby("sequence_id").length.cumsum()
    assert (
        ends - sorted_chunks.length == sorted_chunks.offset
    ).all() and ends.max() <= capacity
    return packed.sequence_id.nunique()


def test_best_fit_selects_fullest_bin_with_enough_capacity():
    bins, offsets = best_fit([6, 5, 3, 5, 1, 4], capacity=10)
    assert (bins.tolist(), offsets.tolist()) == ([0, 1, 0, 1, 0, 5], [0, 0, 6, 5, 9, 0])


@pytest.mark.parametrize("kind", ["word_tokenizer", "byte_tokenizer"])
def test_chunk_tokens_match_reference_tokenizer(spark, request, tricky_texts, kind):
    tokenizer = request.getfixturevalue(kind)
    texts = [None, "", " ", "a " * 7, "a " * 8, "many words, " * 2_000, *tricky_texts]
    docs = add_conflicting_columns(documents(spark, texts), "piece", "pieces", "length")
    expected = expected_pieces(tokenizer, enumerate(texts), 8)
    assert_rows(chunk_documents(docs, tokenizer, end_id=0, capacity=8), expected)


def test_batch_encoding_matches_reference_tokenizer_for_latin_characters(
    word_tokenizer,
):
    texts = [f"{c} A{c}b{c}{c}'S '{c}1{c}!'ll" for c in map(chr, range(0x180))]
    encode = text_encoder(word_tokenizer.to_str())
    for batch in (texts, [""], ["\u0100"], []):
        expected = [
            serialize_ids(encode_token_ids(word_tokenizer, text)) for text in batch
        ]
        assert encode(pa.array(["skipped", *batch])[1:]).tolist() == expected


def test_batch_encoding_looks_up_each_distinct_pretoken_once(
    word_tokenizer, monkeypatch
):
    cache_misses = []
    monkeypatch.setattr(
        BoundedCache, "__missing__", lambda _, key: cache_misses.append(key) or b""
    )
    text_encoder.__wrapped__(word_tokenizer.to_str())(
        pa.array(["Word word, WORD."] * 100)
    )
    assert sorted(filter(None, cache_misses)) == [b",", b".", b"word"]


def test_cache_limits_total_key_length():
    cache = BoundedCache(len)
    length = CACHE_MAX_TOTAL_KEY_LENGTH // 10
    for byte in range(50):
        assert cache[bytes([byte]) * length] == length
        assert 0 < sum(map(len, cache)) <= CACHE_MAX_TOTAL_KEY_LENGTH


def test_best_fit_leaves_at_most_one_bin_half_empty():
    rng = random.Random(0)
    for _ in range(200):
        lengths = [rng.randint(1, 100) for _ in range(40)]
        bins, _ = best_fit(lengths, capacity=100)
        assert (pd.Series(lengths).groupby(bins).sum() <= 50).sum() <= 1


def test_merging_residual_bins_reclaims_unused_capacity(spark):
    rng = random.Random(0)
    lengths = [rng.randint(1, 12) for _ in range(600)]
    config = PackingConfig(capacity=100, group_items=20, fan_in=4)
    packed = pack(table(spark, "length int", zip(lengths)), config).toPandas()
    assert sorted(packed.length) == sorted(lengths)
    # Packing the 30 groups independently would waste about 15 sequences.
    assert count_gapless_sequences(packed, 100) <= math.ceil(sum(lengths) / 100) + 4


def test_pack_preserves_unmergeable_bins(spark):
    packed = pack(
        table(spark, "length int", [(6,)] * 50),
        PackingConfig(10, group_items=8, fan_in=8),
    )
    assert count_gapless_sequences(packed.toPandas(), 10) == 50


def test_pack_handles_edge_cases(spark):
    chunks = add_conflicting_columns(
        table(spark, "length int", zip([None, 0, 11, 5, 5])), "item", "offset"
    )
    packed = pack(chunks, PackingConfig(10)).selectExpr(
        "length", "item", "offset", "sequence_id >= 0"
    )
    unassigned = [(length, "mine", None, None) for length in (None, 0, 11)]
    assert_rows(packed, [*unassigned, (5, "mine", 0, True), (5, "mine", 5, True)])


def test_assemble_sequences_concatenates_chunks(spark, word_tokenizer):
    def build_sequences(texts):
        chunks = chunk_documents(documents(spark, texts), word_tokenizer, 0)
        return assemble_sequences(pack(chunks)).drop("sequence_id")

    tokens = [
        *encode_token_ids(word_tokenizer, "b c"),
        0,
        *encode_token_ids(word_tokenizer, "a"),
        0,
    ]
    assert collect_rows(build_sequences(["a", "b c"])) == [
        (struct.pack("<5I", *tokens), [1, 0], [0, 3])
    ]
    assert collect_rows(build_sequences([])) == []


def test_packing_query_packs_every_document_with_low_padding(
    spark, data_dir, word_tokenizer
):
    packed = queries.packed_pieces(spark, data_dir)
    docs = pd.read_parquet(f"{data_dir}/documents.parquet")
    chunks = expected_pieces(word_tokenizer, zip(docs.doc_id, docs.text), 2048)
    expected = [(*metadata, zlib.crc32(ids)) for *metadata, ids in chunks]
    assert_rows(packed.drop("sequence_id", "offset"), expected)
    packed_pdf = packed.toPandas()
    assert (
        count_gapless_sequences(packed_pdf, 2048)
        < 1.01 * packed_pdf.length.sum() / 2048
    )
