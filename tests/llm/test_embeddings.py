import math

import numpy as np
import pytest

from tests.compare import assert_same_rows
from upledger.llm import embeddings, queries
from upledger.llm.collisions import Search

SCHEMA = "vec_id bigint, embedding array<double>, node string, vector int"


def create_embeddings_df(spark, rows):
    return spark.createDataFrame([(*row, "clash", None) for row in rows], SCHEMA)


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def rotate_vectors(vectors: np.ndarray, cosine: float, rng) -> np.ndarray:
    """Randomly rotate each unit vector to exactly the given cosine similarity with the original."""
    noise = rng.standard_normal(vectors.shape)
    orthogonal = normalize_rows(
        noise - vectors * (noise * vectors).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def brute_force_near_duplicates(vectors: np.ndarray) -> list[tuple]:
    adjacency = normalize_rows(vectors) @ normalize_rows(vectors).T >= 0.95
    labels = np.arange(len(vectors))
    while (
        (next_labels := np.where(adjacency, labels, len(labels)).min(axis=1)) < labels
    ).any():
        labels = next_labels
    degrees = (adjacency.sum(axis=1) - 1).tolist()
    return [
        (i, degrees[i], label, label == i) for i, label in enumerate(labels.tolist())
    ]


@pytest.mark.parametrize("block_size", [2048, 40])
def test_chains_and_dense_clusters_match_brute_force(spark, block_size):
    rng = np.random.default_rng(1)
    base = normalize_rows(rng.standard_normal((250, 24)))
    core = rotate_vectors(np.tile(base[0], (220, 1)), 0.998, rng)
    border = rotate_vectors(np.tile(base[0], (30, 1)), 0.97, rng)
    chain = [base[1:2]]
    for _ in range(25):
        chain.append(rotate_vectors(chain[-1], 0.97, rng))
    near_misses = rotate_vectors(base[2:40], 0.9499, rng)
    vectors = rng.permutation(
        np.vstack([base, core, core[:9], border, *chain, 3 * near_misses])
    )
    embeddings_df = create_embeddings_df(spark, enumerate(vectors.tolist()))
    result_df = embeddings.find_near_duplicates(
        embeddings_df, recall=0.99999, block_size=block_size
    )
    assert_same_rows(result_df.collect(), brute_force_near_duplicates(vectors))


def test_recall_at_threshold_matches_calibration(spark):
    rng = np.random.default_rng(2)
    originals = normalize_rows(rng.standard_normal((1500, 64)))
    vectors = np.vstack([originals, rotate_vectors(originals, 0.9501, rng)])
    result_df = embeddings.find_near_duplicates(
        create_embeddings_df(spark, enumerate(vectors.tolist())), block_size=200
    )
    matched_rows = result_df.filter("n_links > 0").collect()
    assert all(
        row.n_links == 1 and row.component_id == row.vec_id % 1500
        for row in matched_rows
    )
    assert len(matched_rows) >= 0.98 * len(vectors)


def test_collision_count_prunes_most_unrelated_pairs():
    vectors = np.random.default_rng(3).standard_normal((600, 64))
    calibrated = Search.calibrate(0.95, 0.99, cells=1)
    unverified = Search(
        -1.0, calibrated.reach, calibrated.min_collisions, cuts=0, layouts=1
    )
    n_candidates = sum(
        (left != right).sum()
        for left, right in unverified.close_pairs(vectors, vectors)
    )
    assert n_candidates < 0.001 * 600**2


def test_handles_edge_case_vectors_and_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors + invalid_vectors),
        (20, [1e300, 1e300]),
        (21, [1e-300, 1e-300]),
        (None, [2.0, 2.0]),
        (22, [1.0, 1.0, 0.0]),
        (23, [-1.0, -1.0]),
        (23, [-1.0, -1.0]),
        (None, [1.0, -1.0]),
    ]
    expected = [(vec_id, 0, vec_id, True) for vec_id in [*range(12), 22, None]]
    expected += [(20, 2, 20, True), (21, 2, 20, False), (None, 2, 20, False)]
    expected += [(23, 1, 23, True)] * 2
    assert_same_rows(
        embeddings.find_near_duplicates(create_embeddings_df(spark, rows)).collect(),
        expected,
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        embeddings.find_near_duplicates(create_embeddings_df(spark, [])).collect() == []
    )


def test_supplied_vectors_match_brute_force(spark, small_dir):
    rows = (
        queries.read_table(spark, small_dir, "embeddings").orderBy("vec_id").collect()
    )
    expected = brute_force_near_duplicates(np.array([row.embedding for row in rows]))
    assert_same_rows(queries.embedding_groups(spark, small_dir).collect(), expected)
