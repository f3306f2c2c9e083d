"""Jobs that train a model on one stream of points and score another."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.learning.kmeans import KMeansModel, OnlineKMeans
from millrace.learning.regression import LinearModel, OnlineRegression
from millrace.learning.versions import Learner, score
from millrace.operators.points import feature_points, labeled_points, with_class_label
from millrace.operators.ranking import ARRIVAL_ORDER, top_k
from millrace.operators.windows import with_batch_time
from millrace.streaming.closing import ClosedWindows, WindowedStream
from millrace.streaming.run import HEAD_ROWS, Job, Run
from millrace.streaming.sinks import write_to_table
from millrace.streaming.tables import BatchTable, SeriesTable


def learn_online(
    learner: Learner,
    training: DataFrame,
    run: Run,
    testing: DataFrame | None = None,
    identity: Sequence[str] = (),
    echo: int = 0,
) -> Job:
    """Train on each batch of ``training`` points, then score the matching batch of ``testing`` points.

    Both streams run in one query to guarantee that order. Every model version is stored with its
    batch, and a restart resumes from the latest one. ``identity`` lists the deduplication key columns
    for sources that can redeliver a point.

    The result is the predictions or, without ``testing``, the model versions. The side output ``models``
    always holds the versions, and ``late`` holds points that arrived after their batch was trained on.
    The first ``echo`` points of each training batch are printed and stored in the side output ``heads``.
    """
    spark = training.sparkSession
    models_table = SeriesTable(spark, run.path("models"), "second")
    predictions_table = BatchTable(spark, run.path("predictions"))
    heads_table = BatchTable(spark, run.path("training_heads"))
    points = training.withColumn("training", F.lit(True))
    if testing is not None:
        points = points.unionByName(
            testing.withColumn("training", F.lit(False)), allowMissingColumns=True
        )
    preview_cols = [name for name in ("label", "features") if name in training.columns]

    def train_then_score(closed: ClosedWindows) -> None:
        if echo:
            preview_df = _first_points_per_batch(
                closed.panes.filter("training").select(
                    "second", "ts", "seq", *preview_cols
                ),
                echo,
            )
            run.show(
                "training",
                heads_table.append(preview_df, closed.batch.id),
                ["batch_time", "position"],
            )
        previous_df = models_table.last_row(before=closed.batch.id)
        new_versions = learner.learn(
            closed.panes,
            None if previous_df is None else previous_df.first().asDict(),
            run.path("work"),
        )
        arrow_versions = pa.Table.from_pylist(list(new_versions), learner.schema)
        versions_df = models_table.append(
            spark.createDataFrame(arrow_versions).coalesce(1), closed.batch.id
        )
        if testing is not None:
            scored_df = score(
                learner,
                closed.panes.filter(~F.col("training")),
                versions_df,
                arrow_versions.nbytes,
            )
            written_df = predictions_table.append(
                with_batch_time(scored_df).drop("training", "features"), closed.batch.id
            )
            run.show_heads("predictions", written_df, "batch_time", ARRIVAL_ORDER)

    stream = WindowedStream.batches(
        points, learner.batch_seconds, ("training", *identity) if identity else ()
    )
    read_result = models_table.read if testing is None else predictions_table.read
    return stream.each_closed(
        run,
        train_then_score,
        read_result,
        models=models_table.read,
        heads=heads_table.read,
    )


def online_kmeans(
    training: DataFrame,
    testing: DataFrame | None,
    run: Run,
    k: int = 5,
    size: int = 2,
    decay: float = 1.0,
    seed: int = 0,
    echo: int = HEAD_ROWS,
    identity: Sequence[str] | None = None,
) -> Job:
    """Train k-means on lines of vectors from random initial centers, and assign labeled test points to clusters.

    Lines are deduplicated on ``identity``, which defaults to ``ts`` and ``seq`` if every stream has ``seq``.
    """
    learner = OnlineKMeans(KMeansModel.random(k, size, seed), decay)
    test_points = (
        None if testing is None else with_class_label(labeled_points(testing, size))
    )
    identity = _get_order_columns(training, testing) if identity is None else identity
    return learn_online(
        learner, feature_points(training, size), run, test_points, identity, echo
    )


def online_regression(
    training: DataFrame,
    testing: DataFrame | None,
    run: Run,
    size: int = 1,
    step: float = 0.1,
    iterations: int = 50,
    warm_intercept: bool = False,
    echo: int = HEAD_ROWS,
    identity: Sequence[str] | None = None,
) -> Job:
    """Train a linear model on lines of labeled points, and predict the labels of a second stream.

    Lines are deduplicated on ``identity``, which defaults to ``ts`` and ``seq`` if every stream has ``seq``.
    """
    learner = OnlineRegression(size, step, iterations, warm_intercept=warm_intercept)
    test_points = None if testing is None else labeled_points(testing, size)
    identity = _get_order_columns(training, testing) if identity is None else identity
    return learn_online(
        learner, labeled_points(training, size), run, test_points, identity, echo
    )


def assign_clusters(points: DataFrame, run: Run, model: KMeansModel) -> Job:
    """Write each point's ``cluster_id`` and ``distance`` to that cluster's center, using a fixed model."""
    assigned_df = model.assign(points).withColumn(
        "distance", F.sqrt("squared_distance")
    )
    return write_to_table(
        assigned_df.drop("features", "squared_distance"), run, "assignments"
    )


def predict_labels(points: DataFrame, run: Run, model: LinearModel) -> Job:
    """Write each point's ``prediction`` using a fixed model. Invalid features yield null."""
    scored_df = points.withColumn("prediction", model.prediction(F.col("features")))
    return write_to_table(scored_df.drop("features"), run, "predictions")


def _get_order_columns(*streams: DataFrame | None) -> Sequence[str]:
    return (
        ARRIVAL_ORDER
        if all(stream is None or "seq" in stream.columns for stream in streams)
        else ()
    )


def _first_points_per_batch(points: DataFrame, limit: int) -> DataFrame:
    """Return the first ``limit`` points of each batch, with their ``position`` and the batch size as ``points``."""
    batch_sizes_df = points.groupBy("second").agg(F.count("*").alias("points"))
    head_df = top_k(points, "second", ARRIVAL_ORDER, limit).join(
        batch_sizes_df, "second"
    )
    return with_batch_time(
        head_df.select(
            F.col("rank").alias("position"), *points.drop("ts").columns, "points"
        )
    )
