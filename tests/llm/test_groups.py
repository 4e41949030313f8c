import random

from pyspark.sql.functions import spark_partition_id

from riskframe.llm.groups import connected_components, with_group_totals
from riskframe.sources.scratch import workspace
from tests.llm.support import find_connected_components
from tests.support import assert_rows, collect_rows, session_settings, table
from tests.test_joins import SHUFFLE_JOIN_SETTINGS


def test_connected_components_handles_chains_hubs_self_loops_and_duplicate_edges(spark):
    chain = random.Random(0).sample(range(-30, 30), 60)
    edges = [*zip(chain, chain[1:]), *((n, 199) for n in range(100, 199)), (300, 300)]
    edges += [(400, 401), (401, 400), (400, 401)]
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    with workspace(spark, "test") as store:
        result = connected_components(table(spark, "a bigint, b bigint", edges), store)
        assert_rows(
            result, [(node, root) for node, root in expected.items() if node != root]
        )


def test_group_totals_distribute_skewed_key_across_partitions(spark):
    df = spark.range(8_000).selectExpr("IF(id % 4 = 0, id, -1) AS k", "id")
    with session_settings(spark, SHUFFLE_JOIN_SETTINGS):
        totals_df = with_group_totals(df, "k", "id", {"n": "count(1)"}, having="n > 1")
        partition_counts = collect_rows(
            totals_df.groupBy("n", spark_partition_id()).count()
        )
    assert (
        {n for n, _, _ in partition_counts}
        == {6_000}
        == {sum(count for *_, count in partition_counts)}
    )
    assert max(count for *_, count in partition_counts) < 2_000
