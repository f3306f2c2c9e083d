"""Tests for k-means against hand-computed examples, a Python reference implementation and Spark MLlib."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.mllib.clustering import StreamingKMeansModel
from pyspark.sql import functions as F

from millrace import Run
from millrace.jobs.learning import learn_online
from millrace.learning import distances
from millrace.learning.kmeans import KMeansModel, OnlineKMeans
from millrace.learning.scaled import ScaledKMeans
from millrace.operators.points import feature_points
from millrace.plans import clustering
from tests import naive_learning as naive
from tests.builders import at, frame
from tests.compare import assert_same_rows, run_sql, to_tuples

INITIAL_CENTERS = [
    [30_000.0 + 35_000 * cluster, 20.0 + 10 * cluster] for cluster in range(5)
]


@pytest.fixture
def training(tables):
    return naive.load(tables, "profile_train_lines", 2, labeled=False)


@pytest.fixture
def testing(tables):
    return naive.load(tables, "profile_test_lines", 2)


def make_features_df(spark, *features):
    return frame(spark, zip(features), "features array<double>")


def test_decay_discounts_every_cluster(spark):
    model = KMeansModel.at([[0], [100]], weights=[4, 4]).learn(
        make_features_df(spark, [10], [30]), decay=0.5
    )
    assert (model.centers.tolist(), model.weights.tolist()) == ([[10], [100]], [4, 2])


def test_update_with_cluster_split_matches_mllib(spark):
    centers = [[0.0, 0.0], [-50.0, -50.0], [99.0, 9.0]]
    batch = [[10.0, 2.0], [30.0, 4.0], [80.0, 1.0]]
    model = KMeansModel.at(centers).learn(make_features_df(spark, *batch))
    mllib_model = StreamingKMeansModel(centers, [0.0] * 3).update(
        spark.sparkContext.parallelize(batch, 1), 1.0, "batches"
    )
    assert model.weights.tolist() == list(mllib_model.clusterWeights) == [1, 1, 1]
    np.testing.assert_allclose(model.centers, mllib_model.centers, rtol=1e-15)


@pytest.mark.parametrize("size", [2, 50])
def test_assignment_methods_agree_and_break_ties_by_lowest_cluster_id(spark, size):
    centers = np.array([[9.0] * size, [1.0] * size, [-1.0] * size])
    points_df = make_features_df(spark, [0.0] * size, [-3.0] * size).withColumn(
        "centers", F.lit(centers.tolist())
    )
    for assigned_df in (
        distances.assign_fixed(points_df, centers),
        distances.assign_per_row(points_df, "centers", centers.shape),
    ):
        assert to_tuples(assigned_df.select("cluster_id", "squared_distance")) == [
            (1, size),
            (2, 4 * size),
        ]


def test_assignment_methods_agree_on_newly_split_high_dimensional_center(spark):
    vectors = np.random.default_rng(0).standard_normal((5001, 64))
    centers = KMeansModel.at([vectors[0]] * 2, weights=[1, 0]).learn(None).centers
    points_df = make_features_df(spark, *vectors[1:].tolist()).withColumn(
        "centers", F.lit(centers.tolist())
    )
    fixed, per_row = (
        to_tuples(assigned_df.select("cluster_id", "squared_distance"))
        for assigned_df in (
            distances.assign_fixed(points_df, centers),
            distances.assign_per_row(points_df, "centers", (2, 64)),
        )
    )
    assert fixed == per_row and {cluster for cluster, _ in fixed} == {0, 1}


def test_long_idle_gap_adds_one_version_once_model_is_stable(spark):
    points_df = frame(
        spark,
        [(0, True, [1.0]), (10**9, True, [5.0])],
        "second long, training boolean, features array<double>",
    )
    versions = list(OnlineKMeans(KMeansModel.at([[0]] * 3)).learn(points_df))
    assert [(v["second"], v["last_second"]) for v in versions] == [
        (0, 0),
        (1, 1),
        (2, 10**9 - 1),
        (10**9, 10**9),
    ]


@pytest.mark.parametrize(
    ("plan", "start", "decay"),
    [
        (clustering.kmeans_model_history, INITIAL_CENTERS, 1.0),
        (clustering.kmeans_with_decay, INITIAL_CENTERS, 0.5),
        (clustering.kmeans_cold_start, [[0.0, 0.0]] * 5, 1.0),
    ],
)
def test_model_history(spark, tables, training, plan, start, decay):
    expected = [
        (naive.to_utc_datetime(second), cluster, *centers[cluster], weights[cluster])
        for second, (centers, weights) in naive.kmeans_history(
            training, start, decay
        ).items()
        for cluster in range(5)
    ]
    assert_same_rows(plan(spark, tables), expected)


def test_each_batch_trains_before_scoring(spark, tables, training, testing):
    initial_centers = KMeansModel.random(5, 2).centers.tolist()
    history = naive.kmeans_history(training, initial_centers)
    expected = {
        p.seq: naive.find_nearest_center(
            naive.as_of(history, p.second, [initial_centers])[0], p.features
        )
        for p in testing
    }
    assert (
        dict(
            to_tuples(
                clustering.online_kmeans_job(spark, tables).select("seq", "cluster_id")
            )
        )
        == expected
    )

    post_training_points = [point for point in testing if point.second >= max(history)]
    clusters = [
        [p.features for p in group]
        for group in naive.group_by(
            post_training_points, lambda p: expected[p.seq]
        ).values()
    ]
    assert (
        naive.within_cluster_sum_of_squares(clusters)
        <= naive.within_cluster_sum_of_squares(
            [[point.features for point in post_training_points]]
        )
        / 4
    )


def test_error_by_batch(spark, tables, training, testing):
    initial_centers = KMeansModel.random(5, 2).centers.tolist()
    history = naive.kmeans_history(training, initial_centers)
    expected = []
    for second, points in naive.group_by(testing, lambda point: point.second).items():
        centers = naive.as_of(history, second, [initial_centers])[0]
        used_clusters = {
            naive.find_nearest_center(centers, point.features) for point in points
        }
        squared_errors = [
            min(naive.squared_distance(point.features, center) for center in centers)
            for point in points
        ]
        expected.append(
            (
                naive.to_utc_datetime(second),
                len(points),
                len(used_clusters),
                math.sqrt(np.mean(squared_errors)),
            )
        )
    assert_same_rows(clustering.kmeans_error_by_batch(spark, tables), expected)


def test_label_agreement(spark, tables, training, testing):
    centers, _ = naive.kmeans_history(training, INITIAL_CENTERS).popitem()[1]
    pair_counts = Counter(
        (
            min(int(point.label), 2**31 - 1),
            naive.find_nearest_center(centers, point.features),
        )
        for point in testing
    )
    assert_same_rows(
        clustering.kmeans_label_agreement(spark, tables),
        [(*pair, n) for pair, n in pair_counts.items()],
    )


def test_refit(spark, tables, training):
    def group_by_nearest_center(centers):
        return naive.group_by(
            [point.features for point in training],
            lambda vector: naive.find_nearest_center(centers, vector),
        )

    centers = INITIAL_CENTERS
    for _ in range(20):
        groups = group_by_nearest_center(centers)
        centers = [
            naive.centroid(groups[cluster]) or center
            for cluster, center in enumerate(centers)
        ]
    groups = group_by_nearest_center(centers)
    expected = [
        (
            cluster,
            *center,
            len(groups[cluster]),
            math.fsum(naive.squared_distance(v, center) for v in groups[cluster]),
        )
        for cluster, center in enumerate(centers)
    ]
    assert_same_rows(clustering.kmeans_refit(spark, tables), expected)


def test_high_dimensional_vectors(spark, tables):
    rows = to_tuples(
        run_sql(
            "SELECT vec_id, embedding FROM embeddings WHERE len(embedding) = 64 ORDER BY vec_id",
            tables,
        )
    )
    points = {
        vec_id: vector for vec_id, vector in rows if all(map(math.isfinite, vector))
    }
    centers, weights = list(points.values())[:10], [0.0] * 10
    for batch in range(4):
        centers, weights = naive.kmeans_step(
            centers, weights, [v for vec_id, v in points.items() if vec_id % 4 == batch]
        )
    assignments = {
        vec_id: naive.find_nearest_center(centers, vector)
        for vec_id, vector in points.items()
    }
    expected = [
        (vec_id, cluster, math.dist(points[vec_id], centers[cluster]))
        for vec_id, cluster in assignments.items()
    ]
    assert_same_rows(clustering.kmeans_wide_vectors(spark, tables), expected)


def test_scaled_cluster_inertia_does_not_exceed_ground_truth(spark, data_dir, root):
    assignments = dict(
        to_tuples(
            clustering.kmeans_scaled_features(spark, data_dir, root).select(
                "seq", "cluster_id"
            )
        )
    )
    assert assignments == dict(
        to_tuples(
            clustering.kmeans_scaled_features(spark, data_dir).select(
                "seq", "cluster_id"
            )
        )
    )

    training_features = np.array(
        [
            point.features
            for point in naive.load(data_dir, "profile_train_lines", 2, labeled=False)
        ]
    )
    scaler = ScaledKMeans.load(spark, root).scaler
    np.testing.assert_allclose(
        [scaler.means, scaler.deviations],
        [training_features.mean(axis=0), training_features.std(axis=0)],
    )

    def compute_inertia(key_fn):
        groups = naive.group_by(
            naive.load(data_dir, "profile_test_lines", 2), key_fn
        ).values()
        return naive.within_cluster_sum_of_squares(
            [
                [np.divide(point.features, scaler.deviations) for point in group]
                for group in groups
            ]
        )

    assert compute_inertia(lambda point: assignments[point.seq]) <= compute_inertia(
        lambda point: int(point.label)
    )


@pytest.mark.parametrize("first_feature", [0, 6])
def test_clusters_are_recovered_regardless_of_informative_feature_position(
    spark, first_feature
):
    true_centers = np.array([[0, 0], [0, 10], [10, 0], [10, 10], [5, 5]]).repeat(
        100, axis=0
    )
    features = np.ones((500, 8))
    features[:, first_feature : first_feature + 2] = (
        true_centers + np.random.default_rng(0).normal(0, 0.2, (500, 2))
    )
    points_df = make_features_df(spark, *features.tolist())
    cluster_ids = np.reshape(
        to_tuples(
            ScaledKMeans.fit(points_df, size=8, k=5)
            .assign(points_df)
            .select("cluster_id")
        ),
        (5, 100),
    )
    assert (cluster_ids == cluster_ids[:, :1]).all() and sorted(
        cluster_ids[:, 0]
    ) == list(range(5))


def test_scaling_handles_constant_feature_and_fewer_points_than_clusters(spark):
    model = ScaledKMeans.fit(
        make_features_df(spark, [0.1, 1], [0.1, 1], [0.1, 9]), size=2, k=5
    )
    low_cluster, outlier_cluster, high_cluster = (
        row.cluster_id
        for row in model.assign(
            make_features_df(spark, [0.1, 1], [1e9, 1], [0.1, 9])
        ).collect()
    )
    assert low_cluster == outlier_cluster != high_cluster


def test_training_resumes_and_deduplicates_redelivered_points(inbox, root):
    learner = OnlineKMeans(KMeansModel.at([[0], [100]]), decay=0.5)
    rows = [
        (seq, at(second), f"[{x}]")
        for seq, (second, x) in enumerate([(0, 1), (0, 99), (1, 3), (1.5, 5), (4, 90)])
    ]
    source = inbox("profile_train_lines").deliver(rows[:3])
    learn_online(
        learner,
        feature_points(source.stream(), 1),
        Run.catch_up(root),
        identity=["seq"],
    ).finish()
    job = learn_online(
        learner,
        feature_points(source.deliver(rows).stream(), 1),
        Run.backfill(root),
        identity=["seq"],
    )

    points = [
        naive.Point(seq, int(ts.timestamp()), 0, [float(line[1:-1])])
        for seq, ts, line in rows
    ]
    history = naive.kmeans_history(points, [[0], [100]], decay=0.5)
    expected = [
        (naive.to_utc_datetime(s), c, centers[c], weights[c])
        for s, (centers, weights) in history.items()
        for c in (0, 1)
    ]
    assert_same_rows(learner.history(job.finish()), expected)
