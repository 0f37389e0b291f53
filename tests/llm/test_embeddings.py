"""Tests for quantised candidate search and vector deduplication against brute-force float64 cosine similarity."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from claimflow.llm.embeddings import (
    near_duplicate_vectors,
    find_candidate_pairs,
    quantise,
)
from claimflow.llm.queries import embedding_groups
from claimflow.operators.frames import create_literal_df
from tests.llm.samples import (
    find_min_reachable_ids,
    collect_sorted_tuples,
    with_clashing_columns,
)

VECTOR_SCHEMA = {"vec_id": "bigint", "embedding": "array<double>", "label": "int"}


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def generate_near_threshold_vectors(
    seed: int, count: int, dimensions: int
) -> np.ndarray:
    """Generate clusters with cosine similarities on both sides of 0.98. Some have one dominant component."""
    rng = np.random.default_rng(seed)
    centroids = normalize_vectors(rng.standard_cauchy((count // 20, dimensions)))
    noise = rng.normal(0, 0.15 / math.sqrt(dimensions), (count, dimensions))
    return centroids[rng.integers(len(centroids), size=count)] + noise


def deduplicate_brute_force(
    ids: list[int], vectors: np.ndarray, labels: np.ndarray
) -> list[tuple]:
    adjacency = (normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.98) & (
        labels[:, None] == labels
    )
    rows = zip(
        ids,
        (adjacency.sum(axis=1) - 1).tolist(),
        find_min_reachable_ids(ids, adjacency),
    )
    return sorted(
        (vec_id, n_links, min_id, vec_id == min_id) for vec_id, n_links, min_id in rows
    )


@pytest.mark.parametrize("dimensions", [2, 64, 1_500])
def test_candidate_search_has_full_recall_and_prunes_most_pairs(dimensions):
    vectors = normalize_vectors(generate_near_threshold_vectors(1, 600, dimensions))
    is_candidate = np.zeros((600, 600), bool)
    for left_indices, right_indices, mask in find_candidate_pairs(
        quantise(vectors), quantise(vectors), 0.98
    ):
        is_candidate[np.ix_(left_indices, right_indices)] = mask
    assert quantise(vectors).codes.dtype == np.int8
    assert (
        is_candidate[vectors @ vectors.T >= 0.98].all() and is_candidate.mean() < 0.15
    )


@pytest.mark.parametrize("tile_rows", [50, 4_096])
def test_skewed_label_with_duplicates_matches_brute_force(strained_spark, tile_rows):
    rng = np.random.default_rng(2)
    vectors = generate_near_threshold_vectors(3, 400, 16) * rng.uniform(
        0.1, 9, (400, 1)
    )
    vectors = np.vstack([vectors, *[vectors[:2]] * 100])
    ids = rng.permutation(600).tolist()
    labels = np.maximum(rng.integers(-4, 3, 600), 0)
    vectors_df = create_literal_df(
        strained_spark, list(zip(ids, vectors.tolist(), labels.tolist())), VECTOR_SCHEMA
    )
    actual = collect_sorted_tuples(
        near_duplicate_vectors(vectors_df, tile_rows=tile_rows)
    )
    assert actual == deduplicate_brute_force(ids, vectors, labels)


def test_large_near_duplicate_cluster_matches_brute_force(spark):
    rng = np.random.default_rng(4)
    cluster = 1 + rng.normal(0, 0.16, (1_500, 32))
    vectors = np.vstack(
        [cluster, generate_near_threshold_vectors(5, 1_000, 32), cluster[:100]]
    )
    ids = rng.permutation(len(vectors)).tolist()
    labels = np.zeros(len(vectors), int)
    vectors_df = create_literal_df(
        spark, list(zip(ids, vectors.tolist(), labels.tolist())), VECTOR_SCHEMA
    )
    actual = collect_sorted_tuples(near_duplicate_vectors(vectors_df, tile_rows=1_300))
    assert actual == deduplicate_brute_force(ids, vectors, labels)


def test_threshold_is_applied_in_double_precision(spark):
    cosines = {1: 0.98 + 1e-12, 2: 0.98 - 1e-12}
    rows = [
        (label, [cosine, math.sqrt(1 - cosine**2)], label)
        for label, cosine in cosines.items()
    ]
    rows += [(10 * label, [1.0, 0.0], label) for label in cosines]
    result_df = near_duplicate_vectors(
        create_literal_df(spark, rows, VECTOR_SCHEMA)
    ).select("vec_id", "n_links")
    assert collect_sorted_tuples(result_df) == [(1, 1), (2, 0), (10, 1), (20, 0)]


def test_handles_nulls_invalid_vectors_and_extreme_magnitudes(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ] * 2
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors)]
    rows += [(12, [1.0, 1.0], None), (13, [1.0, 1.0], None), (14, [1.0, 1.0, 0.0], 1)]
    rows += [
        (21, [1e300, 1e300], 1),
        *[(20, [1e-300, 1e-300], 1)] * 2,
        (None, [2.0, 2.0], 1),
    ]
    vectors_df = with_clashing_columns(
        create_literal_df(spark, rows, VECTOR_SCHEMA), "kept", "copies", "tile"
    )
    assert collect_sorted_tuples(near_duplicate_vectors(vectors_df)) == [
        (None, 3, 20, False),
        *[(vec_id, 0, vec_id, True) for vec_id in range(15)],
        *[(20, 3, 20, True)] * 2,
        (21, 3, 20, False),
    ]


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_vectors(create_literal_df(spark, [], VECTOR_SCHEMA)).isEmpty()


def test_embedding_groups_match_brute_force(spark, sample_dir):
    table = pq.read_table(f"{sample_dir}/embeddings.parquet").to_pydict()
    vectors = np.array(table["embedding"])
    labels = np.array(table["label"])
    expected = deduplicate_brute_force(table["vec_id"], vectors, labels)
    assert collect_sorted_tuples(embedding_groups(spark, sample_dir)) == expected
