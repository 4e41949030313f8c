import pandas as pd

from riskframe.llm import queries, token_counts
from tests.llm.support import documents, add_conflicting_columns
from tests.llm.test_bpe import encode_token_ids
from tests.support import assert_rows


def counts_by_reencoding(tokenizer, text):
    return [
        len(encode_token_ids(tokenizer, text[:end])) for end in range(len(text) + 1)
    ]


def test_prefix_token_counts_match_reencoding(vocabulary, byte_tokenizer, tricky_texts):
    result = token_counts.count_prefix_tokens(tricky_texts, vocabulary)
    for text, counts in zip(tricky_texts, result, strict=True):
        assert counts.tolist() == counts_by_reencoding(byte_tokenizer, text), repr(text)


def test_truncation_returns_longest_prefix_with_non_monotonic_counts(
    spark, vocabulary, byte_tokenizer
):
    text = "We'll discuss internationalization  😀\n\nlater"
    counts = counts_by_reencoding(byte_tokenizer, text)
    assert counts != sorted(counts)
    counts_df = token_counts.with_prefix_counts(documents(spark, [text]), vocabulary)
    limits_df = counts_df.selectExpr("*", "explode(sequence(0, 60)) AS n")
    result = limits_df.select(
        token_counts.truncate_to_budget(limits_df.n),
        token_counts.prefix_token_count(limits_df.n),
    )
    max_lengths = [
        max(end for end, count in enumerate(counts) if count <= n) for n in range(61)
    ]
    assert_rows(
        result, [(text[: max_lengths[n]], counts[min(n, len(text))]) for n in range(61)]
    )


def test_prefix_counts_handle_edge_cases(spark, vocabulary, byte_tokenizer):
    texts = [None, "", "twice", "twice", " " * 30_000 + "a", "many words, " * 40_000]
    docs = add_conflicting_columns(documents(spark, texts), "prefix_tokens")
    counts_df = token_counts.with_prefix_counts(docs, vocabulary)
    result = counts_df.select(
        "doc_id", token_counts.total_tokens(), token_counts.max_prefix_length(-1)
    )
    assert_rows(
        result,
        [(i, len(encode_token_ids(byte_tokenizer, t)), 0) for i, t in enumerate(texts)],
    )
    assert_rows(token_counts.with_prefix_counts(documents(spark, []), vocabulary), [])


def test_token_count_query_reports_every_document(spark, small_dir, byte_tokenizer):
    docs = pd.read_parquet(f"{small_dir}/documents.parquet").itertuples()
    sizes = [
        (d.doc_id, len(d.text.encode()), len(encode_token_ids(byte_tokenizer, d.text)))
        for d in docs
    ]
    result = queries.document_token_counts(spark, small_dir).drop("chars_within_limit")
    assert_rows(result, [(*row, row[-1] > 512) for row in sizes])
