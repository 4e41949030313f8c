import itertools
import random

import numpy as np
import pandas as pd
import pytest

from riskframe.llm import bottom_k, queries
from riskframe.llm.bottom_k import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicates,
)
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    find_connected_components,
    documents,
    add_conflicting_columns,
)
from tests.support import assert_rows, table


def brute_force_dedup(docs, threshold_pct):
    shingles = {}
    for doc_id, text in docs:
        words = (text or "").encode().lower().split()
        shingles[doc_id] = {
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))
        } - {()}
    edges = [
        (left_id, right_id)
        for (left_id, left), (right_id, right) in itertools.combinations(
            shingles.items(), 2
        )
        if left
        and 100 * (overlap := len(left & right))
        >= threshold_pct * (len(left) + len(right) - overlap)
    ]
    return [
        (i, len(shingles[i]), root, i == root)
        for i, root in find_connected_components(shingles, edges).items()
    ]


def make_near_duplicate_corpus() -> list[str]:
    """Generate synthetic texts: edit chains, close template variants, and texts sharing a passage."""
    rng = random.Random(0)

    def generate_words(n_words):
        return [f"w{rng.randrange(10**6)}" for _ in range(n_words)]

    def replace_random_word(words):
        index = rng.randrange(len(words))
        return words[:index] + generate_words(1) + words[index + 1 :]

    chained_docs = [generate_words(120)]
    template = generate_words(300)
    passage = generate_words(60)
    for _ in range(120):
        chained_docs.append(
            replace_random_word(replace_random_word(rng.choice(chained_docs)))
        )
    template_docs = [replace_random_word(template) for _ in range(60)]
    passage_docs = [
        passage + generate_words(rng.choice([1, 3, 6, 12, 200])) for _ in range(80)
    ]
    texts = [
        " ".join(words)
        for words in chained_docs + template_docs + passage_docs + template_docs[:20]
    ]
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize("tile_shingles", [bottom_k.TILE_SHINGLES, 30_000])
def test_clusters_match_brute_force(spark, tile_shingles):
    texts = make_near_duplicate_corpus()
    result_df = near_duplicates(
        documents(spark, texts), SimilarityConfig(85), tile_shingles
    )
    assert_rows(result_df, brute_force_dedup(enumerate(texts), 85))


def test_handles_edge_cases_and_threshold_boundary(spark):
    def make_text(prefix, n_shingles):
        return " ".join(f"{prefix}{i}" for i in range(n_shingles + 4))

    texts = [None, None, "", " \t\n", "A b", "a\x0bB", "a b ", "a\xa0b", "É", "é"]
    texts += ["x " * 9, "x " * 5]
    texts += [
        make_text("p", 100),
        make_text("p", 85),
        make_text("q", 100),
        make_text("q", 84),
    ]
    texts += [make_text("long", 60_000), make_text("long", 59_000)]
    rows = [*enumerate(texts), (12, texts[12]), (None, "a b")]
    docs = add_conflicting_columns(
        table(spark, DOCUMENT_SCHEMA, rows), "kept", "sketch", "result"
    )
    assert_rows(
        near_duplicates(docs, SimilarityConfig(85)),
        brute_force_dedup(enumerate(texts), 85),
    )


def test_uses_longest_text_for_duplicate_ids(spark):
    words = [f"w{i}" for i in range(100)]
    longest_rows = [(1, " ".join(words)), (2, " ".join(words[:95])), (3, "short one")]
    docs = table(
        spark, DOCUMENT_SCHEMA, [(1, None), (2, ""), (2, "short one"), *longest_rows]
    )
    assert_rows(near_duplicates(docs), brute_force_dedup(longest_rows, 80))


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    rows = [(1, "same"), (1, "same"), (2, "SAME"), (3, None), (4, None)]
    deduped_df = drop_near_duplicates(
        add_conflicting_columns(table(spark, DOCUMENT_SCHEMA, rows), "kept")
    )
    assert_rows(deduped_df, [(1, "same", "mine"), (3, None, "mine"), (4, None, "mine")])


def test_empty_input_returns_no_clusters(spark):
    assert_rows(near_duplicates(documents(spark, [])), [])


def test_counts_mismatches_in_union_sketch():
    rng = random.Random(1)
    sets = [set(rng.sample(range(16), rng.randint(1, 14))) for _ in range(60)]
    sketches = np.array(
        [(sorted(values) + [bottom_k.SKETCH_PADDING] * 8)[:8] for values in sets]
    )
    for left, sketch in zip(sets, sketches):
        expected = [
            len(set(sorted(left | right)[:8]) - (left & right)) for right in sets
        ]
        assert bottom_k.count_sketch_mismatches(sketch, sketches).tolist() == expected


def test_rejects_threshold_too_low_for_sketch_size():
    with pytest.raises(ValueError, match="sketch size"):
        SimilarityConfig(percent=10)


def test_document_classes_query_matches_brute_force(spark, data_dir):
    docs = pd.read_parquet(f"{data_dir}/documents.parquet")
    expected = brute_force_dedup(zip(docs.doc_id, docs.text), 85)
    assert_rows(queries.document_classes(spark, data_dir), expected)
