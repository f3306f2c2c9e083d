"""Regression plans that predict visitor spend from page performance metrics."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.vectors import is_complete, is_finite
from millrace.jobs import learning
from millrace.learning.regression import LeastSquares, LinearModel, OnlineRegression
from millrace.learning.scaled import ScaledRegression
from millrace.learning.versions import Learner
from millrace.operators.points import labeled_points
from millrace.operators.windows import with_batch_time
from millrace.plans.replay import backfill
from millrace.session import make_scratch_path
from millrace.sources.tables import read_table, stream_table
from millrace.streaming.run import Job

# Predicts spend from load time in seconds, page size in bytes and pages viewed.
VISIT_MODEL = LinearModel(weights=(-10, -0.00001, 4), intercept=90)


def online_regression_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each test point's label and prediction, using the model trained up to its one-second batch."""
    train_df, test_df = (
        stream_table(spark, data_dir, name)
        for name in ("spend_train_lines", "spend_test_lines")
    )
    job = learning.online_regression(
        train_df, test_df, backfill(spark, "online-regression"), identity=()
    )
    return job.finish().select("seq", "batch_time", "label", "prediction")


def training_batch_heads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten training points of each batch, as output by the regression and k-means jobs."""

    def get_batch_heads(table_name: str, learn: Callable[..., Job]) -> DataFrame:
        job = learn(
            stream_table(spark, data_dir, table_name),
            None,
            backfill(spark, "training-heads"),
            identity=(),
        )
        return job.finish("heads").select(F.lit(table_name).alias("feed"), "*")

    spend_df = get_batch_heads("spend_train_lines", learning.online_regression)
    return spend_df.unionByName(
        get_batch_heads("profile_train_lines", learning.online_kmeans),
        allowMissingColumns=True,
    )


def regression_error_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the online model's test RMSE and MAE for each one-second batch during training."""
    error = F.col("prediction") - F.col("label")
    return (
        online_regression_job(spark, data_dir)
        .groupBy("batch_time")
        .agg(
            F.count("*").alias("points"),
            F.sqrt(F.avg(error * error)).alias("rmse"),
            F.avg(F.abs(error)).alias("mae"),
        )
    )


def regression_model_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model coefficients and gradient descent iteration count after each one-second batch."""
    return _get_gradient_descent_history(spark, data_dir, OnlineRegression())


def regression_warm_intercept(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model history with both the weights and the intercept warm-started from the previous batch."""
    return _get_gradient_descent_history(
        spark, data_dir, OnlineRegression(warm_intercept=True)
    )


def least_squares_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact cumulative least squares fit after each second, as a baseline for the online model."""
    slope = F.col("weights")[0].alias("slope")
    return _versions(spark, data_dir, LeastSquares()).select(
        "batch_time", "points", slope, "intercept", "r_squared"
    )


def regression_score(
    spark: SparkSession, data_dir: str, model: LinearModel = VISIT_MODEL
) -> DataFrame:
    """Score each visit with the given model and return its label and prediction."""
    points_df = stream_table(spark, data_dir, "visit_points").drop("ts")
    return learning.predict_labels(
        points_df, backfill(spark, "predictions"), model
    ).finish()


def scaled_regression(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Train on standardized features and labels, then predict spend for each visit with complete features."""
    learner = OnlineRegression(size=3)
    complete_df = read_table(spark, data_dir, "visit_points").filter(
        is_complete(F.col("features"), learner.size)
    )
    model = ScaledRegression.fit(complete_df.filter(is_finite(F.col("label"))), learner)
    if model is None:
        return complete_df.select("seq", F.lit(None).cast("double").alias("prediction"))
    model.save(spark, model_path or make_scratch_path(spark, "scaled-regression"))
    return model.predict(complete_df).select("seq", "prediction")


def _get_gradient_descent_history(
    spark: SparkSession, data_dir: str, learner: OnlineRegression
) -> DataFrame:
    weight = F.col("weights")[0].alias("weight")
    return _versions(spark, data_dir, learner).select(
        "batch_time", "points", weight, "intercept", "iterations"
    )


def _versions(spark: SparkSession, data_dir: str, learner: Learner) -> DataFrame:
    points_df = labeled_points(
        stream_table(spark, data_dir, "spend_train_lines"), size=1
    )
    return with_batch_time(
        learning.learn_online(
            learner, points_df, backfill(spark, "regression")
        ).finish()
    )
