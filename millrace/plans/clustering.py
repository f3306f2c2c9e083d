"""K-means clustering of user profiles (income, age) and high-dimensional embeddings."""

from collections import deque

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.vectors import is_complete
from millrace.jobs import learning
from millrace.learning.kmeans import KMeansModel, OnlineKMeans, refit
from millrace.learning.scaled import ScaledKMeans
from millrace.operators.points import feature_points, labeled_points, with_class_label
from millrace.plans.replay import backfill
from millrace.session import make_scratch_path, staged
from millrace.sources.tables import read_table, stream_table
from millrace.streaming.batches import cached

# Five initial (income, age) cluster centers, evenly spaced over the plausible range.
PROFILE_CENTERS = KMeansModel.at([[30_000 + 35_000 * i, 20 + 10 * i] for i in range(5)])


def online_kmeans_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign test points to clusters using randomly initialized online k-means.

    Each point is scored by the model trained up to its own one-second batch.
    """
    return _run_online_kmeans(spark, data_dir).select(
        "seq", "batch_time", "label", "cluster_id"
    )


def kmeans_error_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the RMS distance to assigned centers and the number of clusters used per one-second test batch."""
    by_cluster = _run_online_kmeans(spark, data_dir).groupBy("batch_time", "cluster_id")
    totals = by_cluster.agg(
        F.count("*").alias("points"), F.sum("squared_distance").alias("error")
    )
    return totals.groupBy("batch_time").agg(
        F.sum("points").alias("points"),
        F.count("*").alias("clusters_used"),
        F.sqrt(F.sum("error") / F.sum("points")).alias("rms_distance"),
    )


def kmeans_model_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cluster centers and weights after each one-second batch of online training."""
    return _get_model_history(spark, data_dir, OnlineKMeans(PROFILE_CENTERS))


def kmeans_with_decay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model history with a one-second half-life on cluster weights, so centers track data drift."""
    return _get_model_history(spark, data_dir, OnlineKMeans(PROFILE_CENTERS, decay=0.5))


def kmeans_cold_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model history with zero-initialized centers, where empty clusters must be reseeded by splitting."""
    return _get_model_history(
        spark, data_dir, OnlineKMeans(KMeansModel.at([[0, 0]] * 5))
    )


def kmeans_assign(
    spark: SparkSession, data_dir: str, model: KMeansModel = PROFILE_CENTERS
) -> DataFrame:
    """Return each test point's nearest cluster in ``model`` and the distance to its center."""
    points = with_class_label(
        labeled_points(stream_table(spark, data_dir, "profile_test_lines"), size=2)
    )
    return learning.assign_clusters(
        points.drop("ts"), backfill(spark, "assignments"), model
    ).finish()


def kmeans_label_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count test points by ground-truth label and the cluster assigned by the final online model."""
    batches = _read_training_points(spark, data_dir).select(
        F.unix_seconds("ts").alias("second"), "features"
    )
    training_points = staged(batches, "training-points").withColumn(
        "training", F.lit(True)
    )
    learner = OnlineKMeans(PROFILE_CENTERS)
    model = learner.model(*deque(learner.learn(training_points), maxlen=1))
    assignments = model.assign(_read_test_points(spark, data_dir))
    return assignments.groupBy("label", "cluster_id").agg(F.count("*").alias("points"))


def kmeans_refit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit five clusters on the full training set in up to 20 iterations, as a baseline for the online model."""
    with cached(_read_training_points(spark, data_dir).select("features")) as points:
        model, stats = refit(points, PROFILE_CENTERS, passes=20)
    return with_income_and_age(
        model.describe(spark, points=stats.counts, squared_error=stats.errors)
    )


def kmeans_scaled_features(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Fit and save a k-means model, then assign test points to clusters.

    Features are standardized so that income does not dominate age.
    """
    with cached(_read_training_points(spark, data_dir).select("features")) as points:
        model = ScaledKMeans.fit(points, size=2, k=5)
    model.save(spark, model_path or make_scratch_path(spark, "scaled-kmeans"))
    return model.assign(_read_test_points(spark, data_dir)).select(
        "seq", "label", "cluster_id"
    )


def kmeans_wide_vectors(
    spark: SparkSession, data_dir: str, size: int = 64, k: int = 10, batches: int = 4
) -> DataFrame:
    """Train online k-means on mini-batches of embeddings and return each embedding's cluster and distance."""
    vectors = read_table(spark, data_dir, "embeddings").withColumn(
        "features", F.col("embedding").cast("array<double>")
    )
    points = vectors.filter(is_complete(F.col("features"), size)).select(
        "vec_id", "features"
    )
    with cached(points):
        initial_centers = [point.features for point in points.orderBy("vec_id").take(k)]
        model = KMeansModel.at(initial_centers or [[0.0] * size])
        for batch_id in range(batches):
            model = model.learn(
                points.filter(F.pmod("vec_id", F.lit(batches)) == batch_id)
            )
    return model.assign(points).select(
        "vec_id", "cluster_id", F.sqrt("squared_distance").alias("distance")
    )


def with_income_and_age(clusters: DataFrame) -> DataFrame:
    """Replace the ``center`` column with ``income`` and ``age``, preserving column order."""
    center_idx = clusters.columns.index("center")
    income = F.col("center")[0].alias("income")
    age = F.col("center")[1].alias("age")
    return clusters.select(
        *clusters.columns[:center_idx], income, age, *clusters.columns[center_idx + 1 :]
    )


def _run_online_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    training, testing = (
        stream_table(spark, data_dir, name)
        for name in ("profile_train_lines", "profile_test_lines")
    )
    return learning.online_kmeans(
        training, testing, backfill(spark, "online-kmeans"), identity=()
    ).finish()


def _get_model_history(
    spark: SparkSession, data_dir: str, learner: OnlineKMeans
) -> DataFrame:
    points = feature_points(
        stream_table(spark, data_dir, "profile_train_lines"), size=2
    )
    model_versions = learning.learn_online(
        learner, points, backfill(spark, "kmeans-history")
    ).finish()
    return with_income_and_age(learner.history(model_versions))


def _read_training_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return feature_points(read_table(spark, data_dir, "profile_train_lines"), size=2)


def _read_test_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_class_label(
        labeled_points(read_table(spark, data_dir, "profile_test_lines"), size=2)
    )
