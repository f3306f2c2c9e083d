"""Test linear regression against worked examples and Python and NumPy reference implementations."""

import math
from pathlib import Path
from statistics import fmean, pstdev

import numpy as np
import pytest
from pyspark.sql import functions as F

from millrace import Run
from millrace.jobs.learning import learn_online, online_regression
from millrace.learning.regression import LeastSquares, LinearModel, OnlineRegression
from millrace.learning.scaled import ScaledRegression
from millrace.operators.points import labeled_points
from millrace.plans import regression
from tests import naive_learning as naive
from tests.builders import at, frame
from tests.compare import assert_same_rows, run_sql, to_tuples


def batches(spark, rows):
    return frame(
        spark, rows, "second long, label double, features array<double>"
    ).withColumn("training", F.lit(True))


def test_gradient_descent_matches_worked_example(spark):
    points_df = batches(
        spark, [(0, y, [x]) for x, y in [(-1, 2), (0, 0.5), (1, -1), (2, -2)]]
    )
    (model,) = OnlineRegression().learn(
        points_df, {"trained": True, "weights": [0.3], "intercept": 7.0}
    )
    assert (*model["weights"], model["intercept"]) == pytest.approx(
        (-1.1172, 0.4604), abs=5e-5
    )
    (no_intercept_model,) = OnlineRegression(fit_intercept=False).learn(points_df)
    assert no_intercept_model["intercept"] == 0


@pytest.mark.parametrize(
    ("plan", "warm"),
    [
        (regression.regression_model_history, False),
        (regression.regression_warm_intercept, True),
    ],
)
def test_model_history(spark, tables, plan, warm):
    history = naive.gradient_descent_history(
        naive.load(tables, "spend_train_lines", 1), warm
    )
    expected = [
        (naive.to_utc_datetime(second), num_points, *theta, steps)
        for second, (num_points, theta, steps) in history.items()
    ]
    assert_same_rows(plan(spark, tables), expected)


def test_each_batch_trains_before_scoring(spark, tables):
    history = naive.gradient_descent_history(naive.load(tables, "spend_train_lines", 1))
    expected = [
        (
            p.seq,
            naive.to_utc_datetime(p.second),
            p.label,
            naive.predict(
                naive.as_of(history, p.second, (0, [0.0, 0.0]))[1], p.features
            ),
        )
        for p in naive.load(tables, "spend_test_lines", 1)
    ]
    assert_same_rows(regression.online_regression_job(spark, tables), expected)

    errors = {
        batch_time: [row[3] - row[2] for row in rows]
        for batch_time, rows in naive.group_by(expected, lambda row: row[1]).items()
    }
    expected_metrics = [
        (batch_time, len(e), math.sqrt(fmean(np.square(e))), fmean(np.abs(e)))
        for batch_time, e in errors.items()
    ]
    assert_same_rows(
        regression.regression_error_by_batch(spark, tables), expected_metrics
    )


def test_scaled_regression(spark, tables, root):
    rows = to_tuples(
        run_sql(
            "SELECT seq, ts, label, features FROM visit_points WHERE len(features) = 3",
            tables,
        )
    )
    valid_rows = [
        row for row in rows if all(x is not None and math.isfinite(x) for x in row[3])
    ]
    labeled_rows = [
        row for row in valid_rows if row[2] is not None and math.isfinite(row[2])
    ]
    columns = list(
        zip(
            *([*features, label] for _, _, label, features in labeled_rows), strict=True
        )
    )
    means = np.array([fmean(c) for c in columns])
    scales = np.array([pstdev(c) or 1 for c in columns])

    def standardize(features):
        return list((features - means[:3]) / scales[:3])

    points = [
        naive.Point(
            seq, int(ts.timestamp()), (y - means[3]) / scales[3], standardize(x)
        )
        for seq, ts, y, x in labeled_rows
    ]
    _, theta, _ = naive.gradient_descent_history(points).popitem()[1]
    expected = [
        (seq, naive.predict(theta, standardize(features)) * scales[3] + means[3])
        for seq, _, _, features in valid_rows
    ]
    assert_same_rows(regression.scaled_regression(spark, tables, root), expected)
    assert ScaledRegression.load(spark, root).scaler.means == pytest.approx(means)


def test_least_squares_is_numerically_stable_with_large_feature_offset(spark):
    features = np.random.default_rng(4).normal(size=(90, 2)) + [1e8, 0]
    rows = [
        (n % 3, 2 * (x[0] - 1e8) - 3 * x[1], list(x)) for n, x in enumerate(features)
    ]
    *_, final_model = LeastSquares(size=2).learn(batches(spark, rows))
    assert (*final_model["weights"], final_model["r_squared"]) == pytest.approx(
        (2, -3, 1), rel=1e-6
    )


def test_least_squares_returns_no_weights_for_collinear_features(spark):
    (model,) = LeastSquares(size=2).learn(
        batches(spark, [(0, n * n, [n, 2 * n]) for n in range(5)])
    )
    assert "weights" not in model


@pytest.mark.parametrize(
    "learner",
    [OnlineRegression(warm_intercept=True), LeastSquares()],
    ids=["descent", "exact"],
)
def test_restart_resumes_from_saved_model(spark, inbox, root, learner):
    points = [
        (0, 1.0, -1.0),
        (0, 0.0, 0.5),
        (1, -1.0, 1.0),
        (1, 2.0, -2.0),
        (3, 0.5, 0.0),
    ]
    rows = [
        (seq, at(second), f"{label},{x}")
        for seq, (second, label, x) in enumerate(points)
    ]
    source = inbox("spend_train_lines").deliver(rows[:3])
    learn_online(
        learner, labeled_points(source.stream(), 1), Run.catch_up(root)
    ).finish()
    resumed_df = learn_online(
        learner,
        labeled_points(source.deliver(rows[3:]).stream(), 1),
        Run.backfill(root),
    ).finish()

    expected_models = learner.learn(
        batches(spark, [(second, label, [x]) for second, label, x in points])
    )
    columns = ("points", "intercept", "weights")
    assert_same_rows(
        resumed_df.select(*columns),
        [[model[name] for name in columns] for model in expected_models],
    )


def test_scoring_across_micro_batches_retains_only_pending_points(inbox, root):
    seconds = [0, 0.5, 1, 1.5, 3, 3.5, 4]
    points = [
        naive.Point(seq, int(second), 2.0 - seq, [seq / 4])
        for seq, second in enumerate(seconds)
    ]
    source = inbox("spend_train_lines")
    for point, second in zip(points, seconds, strict=True):
        source.deliver([(point.seq, at(second), f"{point.label},{point.features[0]}")])

    def start_job(run):
        return online_regression(
            source.stream(files_per_batch=1), source.stream(files_per_batch=1), run
        )

    assert start_job(Run.catch_up(root)).finish().count() == 6
    assert len(list(Path(root, "panes").glob("batch_id=*"))) <= 3
    history = naive.gradient_descent_history(points)
    expected = [
        (point.seq, naive.predict(history[point.second][1], point.features))
        for point in points
    ]
    assert_same_rows(
        start_job(Run.backfill(root)).finish().select("seq", "prediction"), expected
    )


def test_high_dimensional_model_scores_only_vectors_of_matching_size(spark):
    points_df = batches(spark, [(0, 0, [2.0] * 500), (0, 0, [2.0] * 499)])
    assert to_tuples(
        points_df.select(LinearModel([0.5] * 500, 1).prediction(F.col("features")))
    ) == [(501,), (None,)]
