import math

import numpy as np
import pytest

from riskframe.llm import queries
from riskframe.llm.embedding_dedup import (
    CosineSearchConfig,
    find_near_duplicate_vectors,
)
from riskframe.llm.product_quantizer import (
    ProductQuantizer,
    quantize_to_int8,
    normalize_rows,
)
from tests.llm.support import find_connected_components, add_conflicting_columns
from tests.support import assert_rows, table

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"


def rotate_to_cosine(unit_vectors, cosine, rng):
    """Randomly rotate each unit vector to the given cosine similarity with the original."""
    noise = rng.normal(size=unit_vectors.shape)
    orthogonal = normalize_rows(
        noise - unit_vectors * (noise * unit_vectors).sum(axis=1, keepdims=True)
    )
    return cosine * unit_vectors + math.sqrt(1 - cosine**2) * orthogonal


def brute_force_dedup(vectors):
    adjacency = normalize_rows(vectors) @ normalize_rows(vectors).T >= 0.95
    components = find_connected_components(
        range(len(vectors)), np.argwhere(np.triu(adjacency, 1)).tolist()
    )
    return [
        (i, adjacency[i].sum() - 1, root, i == root) for i, root in components.items()
    ]


def test_high_recall_just_above_threshold_and_no_matches_just_below(spark):
    rng = np.random.default_rng(0)
    base = normalize_rows(rng.normal(size=(2_000, 64)))
    near = rotate_to_cosine(base[:1_000], 0.9501, rng)
    far = rotate_to_cosine(base[1_000:], 0.9499, rng)
    rows = enumerate(np.concatenate([base, near, far]).tolist())
    result = (
        find_near_duplicate_vectors(table(spark, VECTOR_SCHEMA, rows))
        .toPandas()
        .set_index("vec_id")
    )
    matched = result[result.n_links > 0]
    assert (matched.n_links == 1).all() and (
        matched.component_id == matched.index % 2_000
    ).all()
    assert matched.component_id.max() < 1_000 and len(matched) / 2_000 > 0.95


@pytest.mark.parametrize("tile_rows", [CosineSearchConfig.tile_rows, 16])
def test_dense_sparse_and_exact_duplicate_clusters_match_brute_force(spark, tile_rows):
    rng = np.random.default_rng(1)
    base = normalize_rows(rng.normal(size=(100, 20)))
    cluster_specs = [(0, 150, 0.999), (0, 40, 0.96), (1, 40, 0.975)]
    clusters = [
        rotate_to_cosine(base[[row] * size], cosine, rng)
        for row, size, cosine in cluster_specs
    ]
    vectors = rng.permutation(
        np.concatenate([base, *clusters, clusters[1][:9], 3 * base[:5]])
    )
    config = CosineSearchConfig(recall=1, tile_rows=tile_rows)
    result = find_near_duplicate_vectors(
        table(spark, VECTOR_SCHEMA, enumerate(vectors.tolist())), config
    )
    assert_rows(result, brute_force_dedup(vectors))


def test_lookup_distance_error_is_bounded_by_quantization_error():
    unit_vectors = normalize_rows(np.random.default_rng(2).normal(size=(1_500, 16)))
    quantizer = ProductQuantizer.fit(
        unit_vectors, n_lists=4, min_cosine=0.95, recall=0.99
    )
    members = unit_vectors[quantizer.probes(unit_vectors)[:, 0] == 0]
    codes, errors = quantizer.encode(members, np.zeros(len(members), int))
    approximate = np.sqrt(
        quantizer.squared_distances(unit_vectors[:50], 0, codes).clip(0)
    )
    exact = np.linalg.norm(members[:, None] - unit_vectors[:50], axis=2)
    assert (
        np.abs(approximate - exact) <= errors[:, None] + 1e-3
    ).all() and errors.mean() < 0.6


def test_int8_quantization_reports_reconstruction_error():
    unit_vectors = normalize_rows(
        np.random.default_rng(3).standard_cauchy(size=(500, 64))
    )
    quantized, errors = quantize_to_int8(unit_vectors)
    distances = np.linalg.norm(
        unit_vectors - normalize_rows(quantized.astype(float)), axis=1
    )
    assert distances == pytest.approx(errors) and errors.max() < 0.03


def test_dedup_handles_edge_cases(spark):
    invalid = [
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 0.0],
    ]
    rows = [
        *enumerate(invalid),
        (10, [1e200, 0.0]),
        (11, [1e-200]),
        (11, [1e-200]),
        (None, [1.0]),
    ]
    result = find_near_duplicate_vectors(
        add_conflicting_columns(table(spark, VECTOR_SCHEMA, rows), "weight", "kept")
    )
    singletons = [(vec_id, 0, vec_id, True) for vec_id in range(len(invalid))]
    assert_rows(result, [*singletons, (10, 1, 10, True), (11, 1, 10, False)])
    assert_rows(find_near_duplicate_vectors(table(spark, VECTOR_SCHEMA, [])), [])


def test_dedup_query_reports_every_vector(spark, small_dir):
    embeddings = (
        queries.read_corpus_table(spark, small_dir, "embeddings")
        .orderBy("vec_id")
        .toPandas()
    )
    expected = brute_force_dedup(np.stack(embeddings.embedding).astype(float))
    assert_rows(queries.vector_classes(spark, small_dir), expected)
