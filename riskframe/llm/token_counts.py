"""Exact BPE token counts for every prefix of a text, and column expressions that query them.

Within a word, a prefix's count is one more than the count at the start of its last token. This
dynamic programming pass runs once per text and never materializes a token list. Totals, truncation
points and budget checks are then lookups in the stored counts, using native Spark expressions.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    element_at,
    get,
    greatest,
    least,
    left,
    lit,
    reverse,
    size,
    transform,
    when,
)

from riskframe.llm.pretokenizer import PretokenizedBatch
from riskframe.llm.trie import WordTrie
from riskframe.llm.vocabulary import IncrementalEncoder, Vocabulary, last_tokens
from riskframe.llm.workers import apply_text_udf

PREFIX_TOKENS = "prefix_tokens"


def with_prefix_counts(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``prefix_tokens``: entry i is the token count of the first i characters of ``text``.

    Each entry matches encoding that prefix on its own, so counts are not monotonic. A special
    token counts as one token once it is complete. A null or empty text gets ``[0]``. An existing
    column of the same name is replaced, duplicate rows are kept, and empty input returns no rows.
    """
    spark = docs.sparkSession
    broadcast_vocabulary = spark.sparkContext.broadcast(vocabulary)
    counts = apply_text_udf(
        spark,
        lambda texts: count_prefix_tokens(texts.tolist(), broadcast_vocabulary.value),
        "array<int>",
    )
    return docs.withColumn(PREFIX_TOKENS, counts)


def total_tokens() -> Column:
    """Return the token count of the full text."""
    return element_at(PREFIX_TOKENS, -1)


def prefix_token_count(n_chars: Column | int) -> Column:
    """Return the token count of the first ``n_chars`` characters, or the full text if shorter."""
    return get(PREFIX_TOKENS, least(lit(n_chars), size(PREFIX_TOKENS) - 1))


def max_prefix_length(budget: Column | int) -> Column:
    """Return the length of the longest prefix within ``budget`` tokens, or 0 if none fits."""
    budget = greatest(lit(budget), lit(0))
    within_budget = transform(reverse(PREFIX_TOKENS), lambda count: count <= budget)
    position_from_end = when(total_tokens() <= budget, 1).otherwise(
        array_position(within_budget, True)
    )
    return (size(PREFIX_TOKENS) - position_from_end).cast("int")


def truncate_to_budget(budget: Column | int) -> Column:
    """Return the longest prefix of ``text`` that encodes to at most ``budget`` tokens."""
    return left("text", max_prefix_length(budget))


def count_prefix_tokens(
    texts: Sequence[str], vocabulary: Vocabulary
) -> list[np.ndarray]:
    """Return the token counts of all prefixes of each text, starting with the empty prefix."""
    split_texts = [
        list(batched(vocabulary.special_pattern.split(text), 2)) for text in texts
    ]
    # An incomplete special token is tokenized as plain text.
    plain_counts = _count_plain_prefix_tokens(
        ["".join(part) for parts in split_texts for part in parts], vocabulary
    )
    prefix_counts = []
    for parts in split_texts:
        part_counts = [[0]]
        for (plain_text, *special), counts in zip(parts, plain_counts, strict=False):
            if special:
                counts[-1] = counts[len(plain_text)] + 1
            part_counts.append(part_counts[-1][-1] + counts[1:])
        prefix_counts.append(np.concatenate(part_counts, dtype=np.int32))
    return prefix_counts


def _count_plain_prefix_tokens(
    texts: Sequence[str], vocabulary: Vocabulary
) -> Iterator[np.ndarray]:
    words = PretokenizedBatch(texts, vocabulary.character_kinds)
    distinct_words, word_indices = words.distinct()
    word_prefix_counts = (
        _count_word_prefix_tokens(distinct_words, vocabulary)
        .take(word_indices)
        .values.to_numpy()
    )
    word_totals = word_prefix_counts[words.starts[1:] - 1]
    token_offsets = np.cumsum(word_totals, dtype=np.int32) - word_totals
    counts = word_prefix_counts + np.repeat(token_offsets, np.diff(words.starts))

    # A prefix can pretokenize differently from the full text: a partial contraction splits into
    # an apostrophe and a letter, and a whitespace run stays unsplit when no word follows it.
    counts[words.long_contractions + 1] = counts[words.long_contractions] + 1
    run_ends = words.shortened_runs
    run_starts = words.starts[np.searchsorted(words.starts, run_ends) - 1]
    spans = zip(run_starts.tolist(), run_ends.tolist(), strict=True)
    runs = pa.array(
        [words.joined[s : e + 1] for s, e in spans], pa.string()
    ).dictionary_encode()
    run_prefix_counts = _count_word_prefix_tokens(runs.dictionary, vocabulary).take(
        runs.indices
    )
    run_totals = run_prefix_counts.values.to_numpy()[
        run_prefix_counts.offsets.to_numpy()[1:] - 1
    ]
    counts[run_ends] = counts[run_starts - 1] + run_totals

    return (counts[start:end] - counts[start] for start, end in pairwise(words.edges))


def _count_word_prefix_tokens(
    words: pa.StringArray, vocabulary: Vocabulary
) -> pa.ListArray:
    """Return the token count after each character of each distinct word."""
    trie = WordTrie(words)
    counts_by_byte = trie.by_word(
        _iter_trie_counts(trie, last_tokens(vocabulary))
    ).values.to_numpy()
    utf8_bytes = np.frombuffer(
        "".join([*words.to_numpy(zero_copy_only=False), "\0"]).encode(), np.uint8
    )
    is_char_end = utf8_bytes[1:] & 0xC0 != 0x80
    offsets = np.cumulative_sum(pc.utf8_length(words).to_numpy(), include_initial=True)
    return pa.ListArray.from_arrays(offsets, counts_by_byte[is_char_end])


def _iter_trie_counts(
    trie: WordTrie, encoder: IncrementalEncoder
) -> Iterator[list[int]]:
    counts = [0]
    for depth, byte, is_word_end in trie.depth_first():
        counts[depth:] = [counts[encoder.extend(depth, byte)] + 1]
        if is_word_end:
            yield counts[1:]
