"""Tests that empty input yields an empty result without errors, using one representative plan per mechanism."""

import pytest

from millrace.plans import (
    alarms,
    clustering,
    ingestion,
    posts,
    rankings,
    regression,
    requests,
    sessions,
    traffic,
)
from millrace.sources.tables import SCHEMAS
from tests.builders import Inbox


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("empty")
    for table in SCHEMAS:
        Inbox(spark, input_dir, table).deliver([])
    return str(input_dir)


@pytest.mark.parametrize(
    "plan",
    [
        traffic.hourly_status_counts_job,
        traffic.batch_row_counts,
        rankings.broker_top_urls_job,
        rankings.approx_heavy_urls,
        alarms.no_traffic_periods,
        requests.sql_per_batch,
        requests.request_json_archive,
        sessions.live_sessions_job,
        posts.post_text_archive,
        ingestion.ingest_post_json,
        ingestion.quarantine_malformed_lines,
        clustering.online_kmeans_job,
        clustering.kmeans_scaled_features,
        clustering.kmeans_wide_vectors,
        regression.scaled_regression,
    ],
)
def test_empty_input_returns_empty_result(spark, empty_dir, plan):
    assert plan(spark, empty_dir).collect() == []
