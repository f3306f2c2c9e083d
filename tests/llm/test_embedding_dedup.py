import math
from collections import defaultdict

import numpy as np

from millrace.llm import plans
from millrace.llm.embedding_dedup import ForestConfig, find_near_duplicate_vectors
from tests.llm.corpus import to_multiset, frame, find_component_min_ids, stored

SCHEMA = "vec_id long, embedding array<double>, label int"
SMALL_LEAVES = ForestConfig(leaf_size=16, tile_size=32)


def naive_dedup(rows, threshold=0.98):
    """Return the exact brute-force deduplication result and the number of near-duplicate pairs."""
    indices_by_group, edges = defaultdict(list), []
    for i, (_, vector, label) in enumerate(rows):
        if (
            label is not None
            and vector
            and all(x is not None and math.isfinite(x) for x in vector)
            and any(vector)
        ):
            indices_by_group[label, len(vector)].append(i)
    for indices in indices_by_group.values():
        normalized = np.array(
            [np.array(rows[i][1]) / math.hypot(*rows[i][1]) for i in indices]
        )
        edges += [
            (indices[a], indices[b])
            for a, b in np.argwhere(np.triu(normalized @ normalized.T >= threshold, 1))
        ]
    ids = [row[0] for row in rows]
    degrees = np.bincount(np.array(edges, int).ravel(), minlength=len(rows)).tolist()
    results = zip(ids, degrees, find_component_min_ids(ids, edges), strict=True)
    return to_multiset(
        (vec_id, degree, min_id, vec_id == min_id) for vec_id, degree, min_id in results
    ), len(edges)


def search(spark, rows, forest=ForestConfig()):
    return find_near_duplicate_vectors(
        frame(spark, rows, SCHEMA), within=["label"], forest=forest
    )


def test_embedding_components_match_brute_force(spark, data_dir):
    expected, _ = naive_dedup(
        stored(data_dir, "embeddings", "vec_id", "embedding", "label")
    )
    assert to_multiset(plans.embedding_components(spark, data_dir)) == expected


def test_deep_trees_have_high_recall_and_no_false_positives_near_threshold(spark):
    rng = np.random.default_rng(0)
    rows = []
    for pair_id in range(1500):
        vector, orthogonal = np.linalg.qr(rng.standard_normal((48, 2)))[0].T
        cosine = 0.9801 if pair_id % 3 else 0.9799
        neighbor = cosine * vector + math.sqrt(1 - cosine**2) * orthogonal
        rows += [
            (2 * pair_id, vector.tolist(), 0),
            (2 * pair_id + 1, (7 * neighbor).tolist(), 0),
        ]
    matched_ids = [
        row.vec_id
        for row in search(spark, rows, SMALL_LEAVES).filter("n_links > 0").collect()
    ]
    assert all(vec_id // 2 % 3 for vec_id in matched_ids)
    assert len(matched_ids) / 2 >= 0.995 * naive_dedup(rows)[1]


def test_edges_in_clusters_larger_than_tile_size_are_counted_once(spark):
    rng = np.random.default_rng(1)
    clusters = [
        rng.standard_normal(32) + noise * rng.standard_normal((size, 32))
        for size, noise in [
            (100, 0.0),
            (150, 0.01),
            (150, 0.08),
            (100, 0.13),
            (300, 5.0),
        ]
    ]
    vectors = np.concatenate([*clusters, clusters[2][:20]])
    rows = [
        (int(vec_id), vector.tolist(), 0)
        for vec_id, vector in zip(rng.permutation(820), vectors, strict=True)
    ]
    assert to_multiset(search(spark, rows, SMALL_LEAVES)) == naive_dedup(rows)[0]


def test_edge_case_vectors_match_brute_force(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [1.0, -math.inf],
    ]
    chain = [[math.cos(0.15 * step), math.sin(0.15 * step)] for step in range(5)]
    rows = [
        *((100 + n, vector, 0) for n, vector in enumerate(invalid_vectors * 2)),
        *((50 - n, vector, 0) for n, vector in enumerate(chain)),
        (1, [1.0, 0.0], None),
        (2, [1.0, 0.0], None),
        (3, [1.0, 0.0], 1),
        (4, [1.0, 0.0, 0.0], 1),
        (5, [1e300, 1e300], 2),
        (6, [1e-300, 1e-300], 2),
        (None, [3.0, 3.0], 2),
        (7, [0.0, 2.0], 3),
        (7, [-0.0, 2.0], 3),
        (7, [2.0, 0.0], 3),
        (None, None, None),
    ]
    assert to_multiset(search(spark, rows)) == naive_dedup(rows)[0]


def test_empty_input_returns_no_rows(spark):
    assert search(spark, []).collect() == []
