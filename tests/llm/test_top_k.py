import math
import random

import duckdb
import pytest

from riskframe.llm import queries
from riskframe.llm.top_k import quantize, top_inner_products
from tests.llm.support import add_conflicting_columns
from tests.support import assert_rows, physical_plan, table

INTEGER_VECTOR_SCHEMA = "vec_id bigint, embedding array<bigint>"
FLOAT_VECTOR_SCHEMA = "vec_id bigint, embedding array<float>"


def brute_force_top_k(query_vectors, candidates, k):
    for query_id, query in query_vectors:
        scored = {
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        }
        for rank, (neg_score, vec_id) in enumerate(sorted(scored)[:k], start=1):
            yield query_id, rank, vec_id, -neg_score


@pytest.mark.parametrize("schema", [INTEGER_VECTOR_SCHEMA, FLOAT_VECTOR_SCHEMA])
def test_tiled_multilevel_merge_matches_brute_force_with_ties(spark, schema):
    rng = random.Random(0)
    rows = [
        (vec_id, [rng.randint(-1, 1) for _ in range(3)]) for vec_id in range(-50, 150)
    ]
    vectors = add_conflicting_columns(
        table(spark, schema, rows + rows[:60]), "shard", "asks", "score"
    )
    result = top_inner_products(
        vectors.filter("vec_id < 0"), vectors, 7, tile_values=60, fan_in=3
    )
    assert_rows(result, brute_force_top_k(rows[:50], rows, 7))
    assert "Join" not in physical_plan(result)


def test_skips_invalid_vectors_and_pads_short_vectors(spark):
    invalid = [
        (4, None),
        (5, [1.0, None]),
        (6, [math.nan, 1.0]),
        (7, [-math.inf]),
        (None, [9.0]),
    ]
    vectors = quantize(
        table(
            spark,
            FLOAT_VECTOR_SCHEMA,
            [(1, [0.5, -0.3]), (2, [0.26]), (3, []), *invalid],
        ),
        4,
    )
    quantized = [(1, [2, -2]), (2, [1]), (3, [])]
    assert_rows(
        top_inner_products(vectors, vectors, 10),
        brute_force_top_k(quantized, quantized, 10),
    )


def test_scores_are_exact_beyond_double_precision(spark):
    rows = [(1, [2**30, 1]), (2, [2**30, 0]), (3, [2**30, 1])]
    vectors = table(spark, INTEGER_VECTOR_SCHEMA, rows)
    assert_rows(
        top_inner_products(vectors, vectors, 1), brute_force_top_k(rows, rows, 1)
    )


def test_empty_queries_or_candidates_return_no_rows(spark):
    empty_df = table(spark, INTEGER_VECTOR_SCHEMA, [])
    one_row_df = table(spark, INTEGER_VECTOR_SCHEMA, [(1, [1])])
    assert (
        top_inner_products(empty_df, one_row_df, 3).count()
        == top_inner_products(one_row_df, empty_df, 3).count()
        == 0
    )


def test_nearest_vectors_query_matches_reference_sql(spark, data_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/embeddings.parquet").create_view(
            "embeddings"
        )
        expected = connection.sql(queries.NEAREST_VECTORS_SQL).fetchall()
    assert_rows(queries.nearest_vectors(spark, data_dir), expected)
