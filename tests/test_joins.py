import pytest
from pyspark.sql.functions import spark_partition_id

from riskframe.operators import joins
from tests.support import (
    assert_rows,
    physical_plan,
    collect_rows,
    session_settings,
    table,
)

SHUFFLE_JOIN_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}


def test_join_rollup_suffixes_only_colliding_columns_and_keeps_all_base_rows(spark):
    base = table(spark, "id int, owed double", [(1, 1.0), (2, 2.0)])
    rollup = table(spark, "id int, OWED double, n bigint", [(1, 10.0, 3), (9, 90.0, 1)])
    result = joins.join_rollup(base, rollup, "id", "_b")
    assert result.columns == ["id", "owed", "OWED_b", "n"]
    assert_rows(result, [(1, 1, 10, 3), (2, 2, None, None)])


def test_unresolved_name_collision_raises():
    with pytest.raises(ValueError, match="owed_b"):
        joins.resolve_name_collisions(["owed", "owed_b"], ["owed"], "_b")


def test_lookup_is_broadcast_only_within_size_threshold(spark, monkeypatch):
    facts = spark.range(10)
    lookup = spark.range(100).selectExpr("id", "repeat('x', 50) AS text")
    with session_settings(spark, SHUFFLE_JOIN_SETTINGS):
        assert "SortMergeJoin" not in physical_plan(
            joins.lookup_join(facts, lookup, "id")
        )
        monkeypatch.setattr(joins, "BROADCAST_BYTES", 5_000)
        assert "SortMergeJoin" in physical_plan(joins.lookup_join(facts, lookup, "id"))


def test_salted_join_distributes_skewed_key_and_preserves_rows(spark, monkeypatch):
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 50)
    facts = spark.range(6_000).selectExpr(
        "IF(id % 2 = 0, 7, nullif(id % 500, 3)) AS k", "id"
    )
    lookup = spark.range(400).selectExpr("id AS k", "-id AS answer")
    with session_settings(spark, SHUFFLE_JOIN_SETTINGS):
        salted = joins.salted_join(facts, lookup, "k", facts)
        assert_rows(salted, collect_rows(facts.join(lookup, "k", "left")))
        partition_sizes = collect_rows(salted.groupBy(spark_partition_id()).count())
    assert max(n_rows for _, n_rows in partition_sizes) < 1_500


def test_key_filter_is_skipped_when_too_large_to_broadcast(spark, monkeypatch):
    entities = spark.range(3)
    history = spark.range(10)
    assert joins.build_key_filter(entities, "id")(history).count() == 3
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    assert joins.build_key_filter(entities, "id")(history) is history


def test_key_filter_falls_back_to_bloom_filter_without_false_negatives(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 100 * joins.BLOOM_ROW_BYTES)
    entities = spark.range(-500, 500).selectExpr("int(id) AS id", "'card' AS kind")
    history = spark.range(-10_000, 10_000).selectExpr(
        "id", "'card' AS kind", "-id AS owed"
    )
    filtered = joins.build_key_filter(entities, ["id", "kind"])(history)
    assert_rows(
        filtered.join(entities, ["id", "kind"]),
        [(i, "card", -i) for i in range(-500, 500)],
    )
    assert filtered.count() < 3_000 and "SortMergeJoin" not in physical_plan(filtered)
