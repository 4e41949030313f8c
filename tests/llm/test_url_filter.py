import itertools
import random
import re
from collections import Counter

import pytest

from riskframe.llm import queries
from riskframe.llm.url_filter import (
    RuleMiningConfig,
    classify_urls,
    mine_rules,
    with_listed_verdict,
)
from tests.llm.support import add_conflicting_columns
from tests.support import assert_rows, physical_plan, collect_rows, table

PAGE_SCHEMA = "page_id bigint, url string"
LABELLED_URL_SCHEMA = "url string, verdict string"


def make_labelled_urls(seed, n_urls):
    """Yield synthetic (url, verdict) pairs, blocking only "casino" or "free" with "pills"."""
    rng = random.Random(seed)
    for i in range(n_urls):
        host = rng.choice(["free", "news", "shop", "casino"])
        topic = rng.choice(["pills", "books", "sport"])
        is_blocked = host == "casino" or (host, topic) == ("free", "pills")
        yield f"http://{host}.test/{topic}/{i}", "block" if is_blocked else "allow"


def test_longest_matching_listed_rule_takes_precedence(spark):
    cases = [
        (
            "http://A.Example.COM/en/x?q#f",
            "a.example.com",
            "/en/x",
            "example.com/en/",
            "block",
        ),
        (
            "x://m.www.example.com/en/",
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        ("http://badexample.com/en/", "badexample.com", "/en/", "com/", "allow"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("://net/es/\n://b/", "net", "/es/\n://b/", "net/es/", "block"),
        ("http://É.com?x/y", "É.com", "", None, None),
        ("http://a.com:80/", "a.com:80", "/", None, None),
        ("example.com/en/", "", "", None, None),
        (None, "", "", None, None),
    ]
    urls = table(spark, "url string", [case[:1] for case in cases])
    assert_rows(with_listed_verdict(urls, queries.URL_LIST), cases)


def test_mined_rules_match_brute_force(spark):
    rows = list(make_labelled_urls(0, 400))
    counts = Counter()
    for url, verdict in rows:
        _, host, domain, topic = re.findall("[a-z]+", url)
        tokens = sorted([f"host:{host}", f"host:{domain}", f"path:{topic}"])
        for size in (1, 2, 3):
            counts.update(
                itertools.product(
                    itertools.combinations(tokens, size), [verdict, "any"]
                )
            )
    confident_rules = {
        (tokens, verdict): n / counts[tokens, "any"]
        for (tokens, verdict), n in counts.items()
        if verdict != "any" and n >= 32 and n / counts[tokens, "any"] >= 0.7
    }
    expected = [
        (list(tokens), verdict, confidence, counts[tokens, verdict] / 400)
        for (tokens, verdict), confidence in confident_rules.items()
        if all(
            confident_rules.get((subset, verdict), 0) < confidence
            for subset in itertools.combinations(tokens, len(tokens) - 1)
        )
    ]
    labelled = table(
        spark, LABELLED_URL_SCHEMA, [*rows, *rows[:50], ("http://free.test/", None)]
    )
    assert_rows(
        mine_rules(labelled, RuleMiningConfig(0.08, min_confidence=0.7)).drop("anchor"),
        expected,
    )


@pytest.mark.parametrize("min_confidence", [0.6, 0.95])
def test_mined_rules_match_brute_force_with_many_frequent_tokens(spark, min_confidence):
    # Synthetic paths of 11 to 15 words: some in every URL, some co-occurring, some random.
    rng = random.Random(0)
    rows = []
    counts = Counter()
    for i in range(120):
        words = [*"abcdef", *rng.choice(["ghijk", "jklmn"])]
        words += [word for word in "wxyz" if rng.random() < 0.6]
        is_blocked = {"g", "w", "x"} <= set(words) or rng.random() < 0.15
        verdict = "block" if is_blocked else "allow"
        rows.append((f"http://1/{'/'.join(words)}/{i}", verdict))
        tokens = [f"path:{word}" for word in words]
        for size in range(1, len(tokens) + 1):
            counts.update(
                itertools.product(
                    itertools.combinations(tokens, size), [verdict, "any"]
                )
            )
    confident_rules = {
        (tokens, verdict): n / counts[tokens, "any"]
        for (tokens, verdict), n in counts.items()
        if verdict != "any" and n >= 5 and n / counts[tokens, "any"] >= min_confidence
    }
    expected = [
        (list(tokens), verdict, confidence, counts[tokens, verdict] / len(rows))
        for (tokens, verdict), confidence in confident_rules.items()
        if all(
            confident_rules.get((subset, verdict), 0) < confidence
            for subset in itertools.combinations(tokens, len(tokens) - 1)
        )
    ]
    assert max(len(tokens) for tokens, *_ in expected) > 3
    rules = mine_rules(
        table(spark, LABELLED_URL_SCHEMA, rows),
        RuleMiningConfig(min_confidence=min_confidence),
    )
    assert_rows(rules.drop("anchor"), expected)


def test_long_url_template_does_not_mask_rules(spark):
    # Synthetic URLs. Each template word also gets its own URL, so no two share the same URL set.
    template = ["".join(letters) for letters in itertools.product("abcdef", repeat=2)]
    url_specs = [
        (f"blog.x.example.com/en/?{'&'.join(template)}", "block", 20),
        (f"www.x.example.com/en/?{'&'.join(template)}", "allow", 5),
        ("blog.x.example.com/de/?", "allow", 100),
        *((f"www.x.example.com/de/?{word}", "allow", 1) for word in template),
    ]
    rows = [
        (f"http://{url}={n}", verdict)
        for url, verdict, count in url_specs
        for n in range(count)
    ]
    rules = mine_rules(table(spark, LABELLED_URL_SCHEMA, rows))
    classified = classify_urls(
        table(spark, PAGE_SCHEMA, [(1, "http://blog.y.example.org/en/1")]), {}, rules
    )
    assert_rows(
        classified.select("verdict", "mined_rule"), [("block", "host:blog path:en")]
    )


def test_mined_rules_classify_unseen_urls_unless_listed_rule_matches(spark):
    rules = mine_rules(table(spark, LABELLED_URL_SCHEMA, make_labelled_urls(0, 400)))
    urls, verdicts = zip(*make_labelled_urls(1, 200))
    classified = classify_urls(
        table(spark, PAGE_SCHEMA, enumerate(urls)),
        {"casino.test/books": "allow"},
        rules,
    )
    expected = [
        "allow" if "casino.test/books" in url else v for url, v in zip(urls, verdicts)
    ]
    assert_rows(classified.select("page_id", "verdict"), enumerate(expected))
    assert not re.search("Python|NestedLoop|Cartesian", physical_plan(classified))


def test_frequent_long_url_does_not_cause_combinatorial_explosion(spark):
    long_path = "/".join(map("".join, itertools.product("abcdefghij", repeat=3)))
    rows = [(f"http://x.test/{long_path}/{i}", "block") for i in range(10)]
    rules = mine_rules(table(spark, LABELLED_URL_SCHEMA, rows))
    all_tokens = [
        "host:x",
        "host:test",
        *(f"path:{word}" for word in long_path.split("/")),
    ]
    assert_rows(rules.select("tokens"), [([token],) for token in all_tokens])
    pages = table(spark, PAGE_SCHEMA, [(1, rows[0][0])])
    assert_rows(classify_urls(pages, {}, rules).select("verdict"), [("block",)])


def test_confidence_counts_all_urls_containing_rule_tokens(spark):
    # Synthetic paths: the pair "a", "b" occurs alone in blocked URLs but with "z" in allowed ones.
    path_counts = {
        "block": {"a/b": 10, "y": 30},
        "allow": {"a/b/z": 6, "a": 8, "b": 8, "z": 30},
    }
    rows = [
        (f"http://1/{path}/{i}", verdict)
        for verdict, paths in path_counts.items()
        for path, count in paths.items()
        for i in range(count)
    ]

    def mine_pair_rules(min_confidence):
        config = RuleMiningConfig(min_confidence=min_confidence)
        rules = mine_rules(table(spark, LABELLED_URL_SCHEMA, rows), config)
        return rules.filter("size(tokens) = 2").drop("anchor")

    assert_rows(
        mine_pair_rules(0.6), [(["path:a", "path:b"], "block", 10 / 16, 10 / len(rows))]
    )
    assert_rows(mine_pair_rules(0.9), [])


def test_long_url_is_matched_without_truncation(spark):
    words = map("".join, itertools.product("abcdefghij", repeat=5))
    long_url = f"http://free.test/{'/'.join(words)}/pills"
    rules = mine_rules(
        table(
            spark,
            LABELLED_URL_SCHEMA,
            [*make_labelled_urls(0, 400), (long_url, "block")],
        )
    )
    classified = classify_urls(table(spark, PAGE_SCHEMA, [(1, long_url)]), {}, rules)
    assert_rows(
        classified.select("verdict", "mined_rule"), [("block", "host:free path:pills")]
    )


def test_classify_urls_handles_edge_cases_and_empty_input(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "http://net/fr/"),
        (3, "http://net/fr/"),
        (None, "x"),
    ]
    pages = add_conflicting_columns(
        table(spark, PAGE_SCHEMA, rows), "verdict", "host", "tokens"
    )
    classified = classify_urls(pages, queries.URL_LIST).select("page_id", "verdict")
    assert_rows(classified, [(1, "allow"), (2, "allow"), (3, "block"), (None, "allow")])
    assert_rows(classify_urls(table(spark, PAGE_SCHEMA, []), queries.URL_LIST), [])


def test_url_query_classifies_every_page(spark, data_dir):
    classified = queries.url_verdicts(spark, data_dir)
    expected = with_listed_verdict(
        queries.read_corpus_table(spark, data_dir, "pages"), queries.URL_LIST
    )
    actual = classified.selectExpr("page_id", "IF(rule IS NULL, NULL, verdict)")
    assert_rows(actual, collect_rows(expected.select("page_id", "verdict")))
    assert classified.filter("mined_rule IS NOT NULL").count() > 0
