"""Test sketch estimates against exact results, within their documented error bounds."""

import math
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from millrace import Run
from millrace.jobs import posts as post_jobs
from millrace.operators.sketches import HeavyHitters
from millrace.plans import (
    posts,
    posts_sql,
    rankings,
    rankings_sql,
    traffic,
    traffic_sql,
)
from tests.builders import at
from tests.compare import run_sql, to_tuples


def assert_heavy_hitters(estimates, exact_counts, min_support, tolerance):
    total = sum(exact_counts.values())
    assert {
        value for value, count in exact_counts.items() if count >= min_support * total
    } <= {value for value, _, _ in estimates}
    for value, estimate, reported_total in estimates:
        assert reported_total == total
        assert exact_counts[value] >= (min_support - tolerance) * total
        assert abs(estimate - exact_counts[value]) <= tolerance / 2 * total


def test_heavy_hitter_urls(spark, tables):
    exact_counts = dict(to_tuples(run_sql(rankings_sql.URL_HITS, tables)))
    assert_heavy_hitters(
        to_tuples(rankings.approx_heavy_urls(spark, tables)), exact_counts, 0.005, 0.001
    )


def test_heavy_hitter_bounds_hold_beyond_sketch_capacity(spark):
    # Fifty values are exactly at the support threshold, ten are just too rare to report, and the rest are unique.
    id_col = F.col("id")
    value_col = (
        F.when(id_col % 4 == 0, id_col % 200)
        .when((id_col % 4 == 1) & (id_col < 63_600), id_col % 40)
        .otherwise(id_col + 1000)
    )
    values_df = spark.range(400_000, numPartitions=4).select(
        value_col.cast("string").alias("value")
    )
    estimator = HeavyHitters(0.005, 0.001)
    exact_counts = Counter(value for (value,) in to_tuples(values_df))
    partial_df = estimator.merge(
        estimator.sketch(
            values_df.withColumn("key", F.pmod(F.hash("value"), 3)), "value", "key"
        ),
        "key",
    )
    merged_df = estimator.merge(partial_df.withColumn("key", F.lit(0)), "key")
    for result_df in (
        estimator.find(values_df, "value", "n"),
        estimator.report(merged_df, "value", "n"),
    ):
        estimates = to_tuples(result_df)
        assert len(estimates) == 50
        assert_heavy_hitters(estimates, exact_counts, 0.005, 0.001)


def test_heavy_hitter_words(spark, tables):
    exact_counts = defaultdict(dict)
    estimates = defaultdict(list)
    for minute, word, count in to_tuples(
        run_sql(posts_sql.WORD_COUNTS_PER_MINUTE, tables)
    ):
        exact_counts[minute][word] = count
    for minute, *row in to_tuples(posts.approx_trending_words(spark, tables)):
        estimates[minute].append(row)
    for minute in exact_counts.keys() | estimates.keys():
        assert_heavy_hitters(estimates[minute], exact_counts[minute], 0.01, 0.002)


def test_distinct_visitors(spark, tables):
    exact_counts = sorted(
        to_tuples(run_sql(traffic_sql.EXACT_DISTINCT_VISITORS, tables))
    )
    estimates = sorted(to_tuples(traffic.approx_distinct_visitors(spark, tables)))
    assert [row[:2] for row in estimates] == [row[:2] for row in exact_counts]
    for (_, _, estimate), (_, _, exact_count) in zip(
        estimates, exact_counts, strict=True
    ):
        assert estimate >= 1
        assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)


def test_length_quantiles(spark, tables):
    lengths = defaultdict(list)
    for ts, length in sorted(
        to_tuples(run_sql(posts_sql.POST_LENGTHS, tables)), key=lambda row: row[1]
    ):
        lengths[ts.replace(second=0, microsecond=0)].append(length)
    estimates = to_tuples(posts.approx_post_length_quantiles(spark, tables))
    assert sorted(row[:2] for row in estimates) == sorted(
        (minute, len(values)) for minute, values in lengths.items()
    )
    for minute, n, *quantiles in estimates:
        for q, estimate in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            assert (
                estimate
                in lengths[minute][
                    max(math.floor((q - 0.005) * n) - 1, 0) : math.ceil((q + 0.005) * n)
                    + 1
                ]
            )


def test_sketch_state_persists_across_restarts(inbox, root):
    source = inbox("posts").deliver([(0, at(1), None, "a b a")])
    post_jobs.dominant_words(source.stream(), Run.catch_up(root)).finish()
    job = post_jobs.dominant_words(
        source.deliver([(1, at(2), None, "A")]).stream(), Run.catch_up(root)
    )
    assert sorted(to_tuples(job.finish())) == [(at(0), "a", 3, 4), (at(0), "b", 1, 4)]
