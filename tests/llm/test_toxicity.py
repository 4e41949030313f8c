import random

import numpy as np
import pandas as pd
import pytest

from riskframe.llm import queries
from riskframe.llm.segments import ExtremeValueLaw, find_maximal_segments
from riskframe.llm.toxicity import ToxicityModel, ToxicitySettings
from tests.llm.support import documents, add_conflicting_columns
from tests.support import assert_rows, pairwise_auc, collect_rows, table

LABEL_SCHEMA = "doc_id bigint, toxic int"
# These insults, like all other words in this file, are synthetic test data.
INSULTS = ["grok", "blarg", "snerk"]


def make_filler_words(rng, n_words):
    return [f"w{rng.randrange(3_000)}" for _ in range(n_words)]


DUPLICATED_TOXIC_PASSAGE = make_filler_words(random.Random(2), 77) + INSULTS


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(0)
    clean = [make_filler_words(rng, 80) for _ in range(400)]
    toxic_word_lists = (
        make_filler_words(rng, 77) + rng.choices(INSULTS, k=3) for _ in range(80)
    )
    toxic = [rng.sample(words, 80) for words in toxic_word_lists]
    texts = map(" ".join, clean + toxic + [DUPLICATED_TOXIC_PASSAGE] * 200)
    labels = [(doc_id, int(doc_id >= 400)) for doc_id in range(680)] + [
        (0, None),
        (None, 1),
    ]
    docs = add_conflicting_columns(documents(spark, texts), "toxic", "family")
    return docs, table(spark, LABEL_SCHEMA, labels)


@pytest.fixture(scope="module")
def model(labelled):
    return ToxicityModel.fit(*labelled)


def best_segments_by_recursion(scores, offset=0):
    spans = [(a, b) for a in range(len(scores)) for b in range(a, len(scores))]
    score, a, b = max(
        ((sum(scores[a : b + 1]), a, b) for a, b in spans), default=(0, 0, 0)
    )
    if score <= 0:
        return []
    left_segments = best_segments_by_recursion(scores[:a], offset)
    right_segments = best_segments_by_recursion(scores[b + 1 :], offset + b + 1)
    return [
        *left_segments,
        (offset + a, offset + b, pytest.approx(score)),
        *right_segments,
    ]


def test_maximal_segments_match_recursive_reference():
    rng = random.Random(0)
    for _ in range(300):
        scores = [rng.uniform(0, 4) if rng.random() < 0.3 else -1 for _ in range(30)]
        positive_scores = [
            (position, score) for position, score in enumerate(scores) if score > 0
        ]
        assert find_maximal_segments(positive_scores, -1) == best_segments_by_recursion(
            scores
        )


def test_segments_are_not_merged_without_score_gain():
    assert find_maximal_segments([(0, 2), (3, 2)], -1) == [(0, 0, 2), (3, 3, 2)]


def test_extreme_value_fit_recovers_gumbel_parameters():
    rng = np.random.default_rng(0)
    lengths = rng.integers(10, 2_000, 20_000)
    max_scores = rng.gumbel(np.log(0.002 * lengths) / 0.7, 1 / 0.7).clip(0)
    distribution = ExtremeValueLaw.fit(max_scores, np.ones(len(max_scores)), lengths)
    assert (distribution.rate, distribution.decay) == pytest.approx(
        (0.002, 0.7), rel=0.05
    )


def test_lexicon_excludes_filler_words_from_duplicated_text(model):
    assert (
        model.lexicon.log_odds.keys() & DUPLICATED_TOXIC_PASSAGE == set(INSULTS)
        and model.lexicon.other < 0
    )


def test_subsampled_fit_learns_same_words_with_lower_log_odds(labelled, model):
    sampled_log_odds = ToxicityModel.fit(
        *labelled, ToxicitySettings(max_examples=300)
    ).lexicon.log_odds
    assert sampled_log_odds.keys() & DUPLICATED_TOXIC_PASSAGE == set(INSULTS)
    assert all(
        sampled_log_odds[word] < model.lexicon.log_odds[word] for word in INSULTS
    )


def test_locates_all_toxic_passages_in_long_text(spark, model):
    filler = " ".join(make_filler_words(random.Random(1), 30_000))
    toxic_passages = ["Grok, blarg w1 snerk grok", "SNERK grok blarg blarg"]
    text = f"İ😀 {filler} {toxic_passages[0]} {filler} {toxic_passages[1]}"
    ((_, _, _, predicted, passages),) = collect_rows(
        model.score(documents(spark, [text]))
    )
    assert [
        text[passage["start"] : passage["end"]] for passage in passages
    ] == toxic_passages
    assert predicted == 1


def test_scoring_and_filtering_handle_edge_cases(spark, model):
    texts = [None, "", "?!", "w1 w2", "grok blarg", "grok blarg", "grok " * 20_000]
    docs = add_conflicting_columns(
        documents(spark, texts), "score", "scan", "row", "predicted"
    )
    scored = model.score(docs).toPandas().sort_values("doc_id")
    assert scored.score.is_monotonic_increasing and scored.score.between(0, 1).all()
    assert list(scored.predicted) == [0, 0, 0, 0, 1, 1, 1] and set(scored.scan) == {
        "mine"
    }
    assert_rows(model.drop_toxic(docs), collect_rows(docs.where("doc_id < 4")))
    assert_rows(model.score(documents(spark, [])), [])


@pytest.mark.parametrize("labels", [[], [(0, 1), (1, 1)]])
def test_predicts_non_toxic_when_training_data_lacks_a_class(spark, labels):
    docs = documents(spark, ["grok", None])
    degenerate_model = ToxicityModel.fit(docs, table(spark, LABEL_SCHEMA, labels))
    assert_rows(
        degenerate_model.score(docs).select("score", "predicted"), [(0, 0), (0, 0)]
    )


def test_toxicity_query_is_accurate_on_held_out_labels(spark, large_dir):
    scores = queries.toxicity_scores(spark, large_dir).toPandas()
    held_out = scores[scores.held_out].merge(
        pd.read_parquet(f"{large_dir}/labels.parquet")
    )
    assert pairwise_auc(zip(held_out.toxic, held_out.score)) > 0.95
    positive_rates = held_out.groupby("toxic").predicted.mean()
    assert positive_rates[1] > 0.9 and positive_rates[0] < 0.01
