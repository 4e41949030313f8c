"""Classify URLs as allowed or blocked using a curated list and mined association rules.

FP-growth finds the URL token sets associated with each verdict. Rules are pruned by support, by
confidence and by redundancy with more general rules. An inverted index keys each rule by its rarest
token, so each URL is checked only against candidate rules. Everything runs inside the JVM.
"""

from __future__ import annotations

import math
import string
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    bit_xor,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    expr,
    get,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_extract,
    regexp_extract_all,
    sort_array,
    struct,
    transform,
    translate,
    xxhash64,
)

from riskframe.functions.sql_text import array_literal
from riskframe.operators.joins import can_broadcast, lookup_join
from riskframe.sources.scratch import Store, materialize, workspace

ALLOW, BLOCK = "allow", "block"
URL_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"


@dataclass(frozen=True)
class RuleMiningConfig:
    """Rule thresholds: minimum support (as a fraction and as a URL count) and confidence."""

    min_support: float = 0.005
    min_urls: int = 5
    min_confidence: float = 0.95


def with_url_parts(pages: DataFrame) -> DataFrame:
    """Add ``host`` (ASCII-lowercased) and ``path``. Both are empty if the URL has no ``://``."""
    host = translate(
        _extract_url_part(1), string.ascii_uppercase, string.ascii_lowercase
    )
    return pages.withColumns({"host": host, "path": _extract_url_part(2)})


def with_listed_verdict(pages: DataFrame, url_list: Mapping[str, str]) -> DataFrame:
    """Add ``host``, ``path``, and the longest matching ``rule`` and its ``verdict`` (null if none).

    ``url_list`` maps rules such as ``example.com/en/`` to verdicts. A rule matches by path prefix
    on its host and all subdomains. Ties in rule length go to the longer host.
    """
    if not set(url_list.values()) <= {ALLOW, BLOCK}:
        raise ValueError(f"a verdict is {ALLOW!r} or {BLOCK!r}")
    entries = []
    for rule, verdict in url_list.items():
        host, slash, path = rule.partition("/")
        entries.append(
            {"rule": rule, "verdict": verdict, "host": host, "path": slash + path}
        )
    entries.sort(key=lambda entry: (-len(entry["rule"]), -len(entry["host"])))
    rules_sql = array_literal(
        entries, "struct<rule string, verdict string, host string, path string>"
    )
    match_sql = (
        "endswith('.' || host, '.' || _entry.host) AND startswith(path, _entry.path)"
    )
    best_match = expr(f"get(filter({rules_sql}, _entry -> {match_sql}), 0)")
    return with_url_parts(pages).withColumns(
        {"rule": best_match.rule, "verdict": best_match.verdict}
    )


def url_tokens() -> Column:
    """Return the distinct lowercase words of ``url``, prefixed by component, e.g. ``host:www``."""

    def tokenize(component: str, group: int) -> Column:
        words = regexp_extract_all(lower(_extract_url_part(group)), lit(r"\p{L}+"), 0)
        return transform(words, lambda word: concat(lit(f"{component}:"), word))

    return array_distinct(
        concat(tokenize("host", 1), tokenize("path", 2), tokenize("query", 3))
    )


def mine_rules(
    labelled_urls: DataFrame, config: RuleMiningConfig = RuleMiningConfig()
) -> DataFrame:
    """Mine rules ``(anchor, tokens, verdict, confidence, support)`` from ``(url, verdict)`` rows.

    Returns every rule, of any length, that meets the ``config`` thresholds on full URLs, unless
    dropping one of its tokens gives a rule with equal or higher confidence.

    ``anchor`` is the rule's rarest token. Input rows are deduplicated, and verdicts other than
    allow or block are ignored. The result is empty if there are too few rows.
    """
    spark = labelled_urls.sparkSession
    examples = labelled_urls.filter(col("verdict").isin(ALLOW, BLOCK)).select(
        "url", "verdict"
    )
    with workspace(spark, "url-rules") as store:
        examples = store(
            examples.distinct().withColumn("example", monotonically_increasing_id())
        )
        n_urls = examples.count()
        min_count = max(math.ceil(config.min_support * n_urls), config.min_urls)
        tokens_df = _explode_tokens(examples, "example", "verdict")
        frequent_tokens = store(_find_frequent_tokens(tokens_df, min_count))
        patterns_by_size = _grow_patterns(
            _build_initial_paths(tokens_df, frequent_tokens), min_count, store
        )
        rules = (
            reduce(DataFrame.unionByName, patterns_by_size)
            .filter(col("confidence") >= config.min_confidence)
            .filter("confidence > reached")
            .select(
                "items",
                "verdict",
                "confidence",
                (col("n_right") / n_urls).alias("support"),
            )
        )
        rules = _expand_items_to_tokens(rules, frequent_tokens, len(patterns_by_size))
        return materialize(_with_anchor(rules, frequent_tokens), "url-rules")


def match_rules(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Return ``(page_id, url, mined)``, where ``mined`` is the best matching rule or null.

    A rule matches if the URL contains all its tokens. Matches are ranked by confidence, then by
    support; block rules win ties.
    """
    pages = pages.selectExpr(
        "page_id", "url", "struct(page_id, xxhash64(url) AS digest) AS page"
    )
    matches = _find_matching_rules(_explode_tokens(pages, "page"), rules)
    best_matches = matches.groupBy("page").agg(F.max("mined").alias("mined"))
    return (
        pages.dropDuplicates(["page"]).join(best_matches, "page", "left").drop("page")
    )


def classify_urls(
    pages: DataFrame, url_list: Mapping[str, str], mined_rules: DataFrame | None = None
) -> DataFrame:
    """Return ``(page_id, host, path, rule, verdict, mined_rule, confidence)`` for each page.

    A matching ``rule`` from the curated list takes precedence over the best mined rule. Unmatched,
    null and empty URLs are allowed. If ``mined_rules`` is omitted, rules are mined from these pages
    using the list's verdicts as labels. Rows are deduplicated, a null id is treated as a regular
    id, and other columns are ignored. Empty input gives an empty result.
    """
    pages = pages.select("page_id", "url")
    if mined_rules is None:
        mined_rules = mine_rules(with_listed_verdict(pages, url_list))
    return with_listed_verdict(match_rules(pages, mined_rules), url_list).selectExpr(
        "page_id",
        "host",
        "path",
        "rule",
        f"coalesce(verdict, mined.verdict, '{ALLOW}') AS verdict",
        "IF(rule IS NULL, array_join(mined.tokens, ' '), NULL) AS mined_rule",
        "IF(rule IS NULL, mined.confidence, NULL) AS confidence",
    )


def _extract_url_part(group: int) -> Column:
    return regexp_extract(coalesce("url", lit("")), URL_PATTERN, group)


def _explode_tokens(urls: DataFrame, *id_cols: str) -> DataFrame:
    """Return ``(*id_cols, token)`` rows. Keeping the URL would make size quadratic in its length."""
    return urls.select(*id_cols, explode(url_tokens()).alias("token"))


def _find_matching_rules(tokens_df: DataFrame, rules: DataFrame) -> DataFrame:
    """Return ``(*id_cols, anchor, mined)`` for each rule that matches a URL's tokens.

    URL tokens are first filtered to those used by any rule, a set that is smaller than the index.
    """
    id_cols = [name for name in tokens_df.columns if name != "token"]
    index = rules.selectExpr(
        "anchor", "struct(confidence, support, verdict, tokens) AS mined"
    )
    rule_tokens = rules.select(explode("tokens").alias("token")).distinct()
    if can_broadcast(index):
        index = broadcast(index)
        rule_tokens = broadcast(rule_tokens)
    return (
        tokens_df.join(rule_tokens, "token")
        .groupBy(id_cols)
        .agg(collect_set("token").alias("tokens"))
        .withColumn("anchor", explode("tokens"))
        .join(index, "anchor")
        .filter("size(array_except(mined.tokens, tokens)) = 0")
        .select(*id_cols, "anchor", "mined")
    )


def _find_frequent_tokens(tokens_df: DataFrame, min_count: int) -> DataFrame:
    """Return ``(token, n_urls, item)`` for tokens that occur in at least ``min_count`` URLs.

    Tokens that occur in exactly the same URLs are mined as one ``item``. They are grouped by a
    128-bit digest of their URL set, and the smallest token represents the group.
    """
    digest = struct(*(bit_xor(xxhash64(lit(salt), "example")) for salt in range(2)))
    item = F.min("token").over(Window.partitionBy("n_urls", "digest"))
    return (
        tokens_df.groupBy("token")
        .agg(count("*").alias("n_urls"), digest.alias("digest"))
        .filter(col("n_urls") >= min_count)
        .select("token", "n_urls", item.alias("item"))
    )


def _build_initial_paths(tokens_df: DataFrame, frequent_tokens: DataFrame) -> DataFrame:
    """Build one FP-growth path ``(verdict, stem, rest, n_right, n_wrong)`` per URL and verdict.

    A path counts URLs that contain the prefix pattern ``stem`` (initially empty) and the candidate
    extensions in ``rest``. These are sorted by ascending frequency so paths often share a suffix.
    """
    return (
        lookup_join(tokens_df, frequent_tokens.filter("token = item"), "token")
        .dropna(subset="item")
        .groupBy("example", col("verdict").alias("label"))
        .agg(expr("sort_array(collect_list(struct(n_urls, item))).item AS rest"))
        .withColumn("verdict", explode(lit([ALLOW, BLOCK])))
        .selectExpr(
            "verdict",
            "CAST(array() AS array<string>) AS stem",
            "rest",
            "int(label = verdict) AS n_right",
            "int(label != verdict) AS n_wrong",
        )
    )


def _grow_patterns(paths: DataFrame, min_count: int, store: Store) -> list[DataFrame]:
    """Run FP-growth and return one DataFrame per pattern size.

    Each has columns ``(verdict, items, n_right, n_wrong, confidence, reached)``, where ``reached``
    is the highest confidence with one item removed. All conditional pattern bases of a given size
    share one table of paths.

    A pattern stops growing only when no superset can be a rule: it is below minimum support, it has
    no false positives, or one of its items eliminates no false positives. MLlib's FP-growth prunes
    on support alone and would enumerate every subset of the tokens in a URL template.
    """
    patterns_by_size = []
    while True:
        paths = _sum_counts(paths, "verdict", "stem", "rest")
        extensions = (
            store(paths.withColumn("path", monotonically_increasing_id()))
            .selectExpr("* EXCEPT (rest)", "posexplode(rest) AS (place, item)")
            .withColumn("items", expr("array_append(stem, item)"))
        )
        patterns = _sum_counts(extensions, "verdict", "items").filter(
            col("n_right") >= min_count
        )
        patterns = patterns.withColumn(
            "confidence", expr("n_right / (n_right + n_wrong)")
        )
        patterns = (
            _prune_redundant_patterns(patterns, patterns_by_size[-1])
            if patterns_by_size
            else patterns.withColumn("reached", lit(0.0))
        )
        patterns_by_size.append(store(patterns))
        extendable_patterns = (
            patterns_by_size[-1].filter("n_wrong > 0").select("verdict", "items")
        )
        if extendable_patterns.isEmpty():
            return patterns_by_size
        paths = _build_conditional_paths(extensions, extendable_patterns)


def _sum_counts(counts: DataFrame, *keys: str) -> DataFrame:
    return counts.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in ("n_right", "n_wrong"))
    )


def _prune_redundant_patterns(
    patterns: DataFrame, previous_patterns: DataFrame
) -> DataFrame:
    """Keep patterns in which every item reduces false positives, and add ``reached``."""
    subsets = patterns.selectExpr(
        "*", "explode(transform(items, _item -> array_remove(items, _item))) AS fewer"
    )
    subset_stats = previous_patterns.selectExpr(
        "items AS fewer",
        "verdict",
        "n_wrong AS n_wrong_before",
        "confidence AS reached",
    )
    return (
        subsets.join(subset_stats, ["fewer", "verdict"])
        .filter("n_wrong < n_wrong_before")
        .groupBy(*patterns.columns)
        .agg(count("*").alias("n_useful"), F.max("reached").alias("reached"))
        .filter("n_useful = size(items)")
        .drop("n_useful")
    )


def _build_conditional_paths(
    extensions: DataFrame, extendable_patterns: DataFrame
) -> DataFrame:
    """Build conditional pattern bases, keeping only items from extendable sibling patterns."""
    if can_broadcast(extendable_patterns):
        extendable_patterns = broadcast(extendable_patterns)
    return (
        extensions.join(extendable_patterns, ["verdict", "items"], "left_semi")
        .groupBy("path", "verdict", "stem", "n_right", "n_wrong")
        .agg(expr("sort_array(collect_list(struct(place, item))).item AS rest"))
        .selectExpr("*", "posexplode(slice(rest, 1, size(rest) - 1)) AS (place, item)")
        .withColumn("stem", expr("array_append(stem, item)"))
        .withColumn("rest", expr("slice(rest, place + 2, size(rest))"))
    )


def _expand_items_to_tokens(
    rules: DataFrame, frequent_tokens: DataFrame, max_items: int
) -> DataFrame:
    """Replace ``items`` with sorted ``tokens``, emitting one rule per combination of tokens."""
    token_cols = [f"token_{i}" for i in range(max_items)]
    for i, token_col in enumerate(token_cols):
        item_tokens = frequent_tokens.select("item", col("token").alias(token_col))
        rules = rules.withColumn("item", get("items", i)).join(
            item_tokens, "item", "left"
        )
    sorted_tokens = sort_array(array_compact(array(*token_cols)))
    return rules.select(
        sorted_tokens.alias("tokens"), "verdict", "confidence", "support"
    )


def _with_anchor(rules: DataFrame, frequent_tokens: DataFrame) -> DataFrame:
    token_counts = rules.withColumn("token", explode("tokens")).join(
        frequent_tokens, "token"
    )
    anchor = expr("min_by(token, struct(n_urls, token)) AS anchor")
    return (
        token_counts.groupBy(*rules.columns)
        .agg(anchor)
        .select("anchor", *rules.columns)
    )
