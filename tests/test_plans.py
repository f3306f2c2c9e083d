"""Tests that compare every plan with an exact result against its DuckDB reference query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from millrace.plans import (
    alarms,
    alarms_sql,
    clustering,
    clustering_sql,
    ingestion,
    ingestion_sql,
    posts,
    posts_sql,
    rankings,
    rankings_sql,
    regression,
    regression_sql,
    requests,
    requests_sql,
    sessions,
    sessions_sql,
    traffic,
    traffic_sql,
)
from tests.compare import assert_matches_sql

REFERENCE_SQL_BY_PLAN = {
    traffic.hourly_status_counts: traffic_sql.HOURLY_STATUS_COUNTS,
    traffic.hourly_status_counts_job: traffic_sql.HOURLY_STATUS_COUNTS,
    traffic.hourly_counts_with_late_lines: traffic_sql.ON_TIME_AND_LATE_COUNTS,
    traffic.all_feeds_status_counts: traffic_sql.STATUS_COUNTS_PER_FEED,
    traffic.sliding_status_counts: traffic_sql.SLIDING_STATUS_COUNTS,
    traffic.sliding_health_counts: traffic_sql.SLIDING_HEALTH_COUNTS,
    traffic.status_classes: traffic_sql.STATUS_CLASSES,
    traffic.batch_row_counts: traffic_sql.ROWS_PER_BATCH,
    traffic.log_monitor_dashboard: traffic_sql.MINUTE_OVERVIEW,
    rankings.top_urls_job: rankings_sql.TOP_URLS,
    rankings.broker_top_urls_job: rankings_sql.BROKER_TOP_URLS,
    rankings.shard_top_urls_job: rankings_sql.SHARD_TOP_URLS,
    rankings.collector_top_urls_job: rankings_sql.COLLECTOR_TOP_URLS,
    rankings.custom_source_top_urls_job: rankings_sql.TOP_URLS,
    rankings.url_count_changes_job: rankings_sql.URL_COUNT_CHANGES,
    rankings.top_ips_per_window: rankings_sql.TOP_ADDRESSES,
    rankings.top_urls_by_logged_time: rankings_sql.TOP_URLS_BY_EVENT_TIME,
    rankings.url_hit_counts: rankings_sql.URL_HITS,
    alarms.log_alarm_job: alarms_sql.THREE_SECOND_VERDICTS,
    alarms.five_minute_error_alarm: alarms_sql.FIVE_MINUTE_VERDICTS,
    alarms.alarm_notifications: alarms_sql.NOTIFICATIONS,
    alarms.alarm_episodes: alarms_sql.ALARM_EPISODES,
    alarms.no_traffic_periods: alarms_sql.SILENT_PERIODS,
    alarms.alarm_failing_urls: alarms_sql.FAILING_URLS,
    alarms.origin_silence_periods: alarms_sql.ORIGIN_SILENCES,
    requests.agent_counts_job: requests_sql.AGENT_COUNTS,
    requests.sql_per_batch: requests_sql.HOURLY_STATUS_DISTINCT_COUNTS,
    requests.request_json_archive: requests_sql.ARCHIVE_INVENTORY,
    requests.latest_request_upsert_job: requests_sql.MERGED_STORE,
    requests.latest_request_per_ip: requests_sql.LATEST_REQUESTS,
    sessions.sessionize: sessions_sql.SESSIONS,
    sessions.live_sessions_job: sessions_sql.LIVE_SESSIONS,
    sessions.closed_sessions_stream: sessions_sql.CLOSED_SESSIONS,
    sessions.session_change_feed: sessions_sql.SESSIONS_MARKED_CLOSED,
    sessions.session_state_updates: sessions_sql.STATE_AFTER_EACH_HIT,
    sessions.visitor_totals: sessions_sql.VISITOR_TOTALS,
    sessions.sessions_with_late_lines: sessions_sql.EVENT_TIME_SESSIONS,
    sessions.session_snapshots: sessions_sql.HALF_HOURLY_SNAPSHOTS,
    sessions.session_entry_urls: sessions_sql.ENTRY_URLS,
    sessions.clickstream_transitions: sessions_sql.TRANSITIONS,
    sessions.sessions_hit_by_alarms: sessions_sql.SESSIONS_AFFECTED_BY_ALARMS,
    posts.trending_hashtags_job: posts_sql.TRENDING_HASHTAGS,
    posts.trending_words_job: posts_sql.TRENDING_WORDS,
    posts.hashtag_counts: posts_sql.HASHTAG_COUNTS,
    posts.word_counts: posts_sql.WORD_COUNTS,
    posts.rising_hashtags: posts_sql.RISING_HASHTAGS,
    posts.hashtag_top_ten_spells: posts_sql.TOP_TEN_STREAKS,
    posts.print_posts_job: posts_sql.RENDERED_POSTS,
    posts.post_length_stats_job: posts_sql.RUNNING_LENGTH_STATISTICS,
    posts.post_length_histogram: posts_sql.LENGTH_HISTOGRAM,
    posts.archive_posts_job: posts_sql.CAPPED_ARCHIVE,
    posts.post_text_archive: posts_sql.TEXT_ARCHIVE,
    posts.post_feed_dashboard: posts_sql.FEED_OVERVIEW,
    ingestion.parse_access_logs: ingestion_sql.TYPED_LOG,
    ingestion.quarantine_malformed_lines: ingestion_sql.MALFORMED_LINES,
    ingestion.log_event_times: ingestion_sql.ARRIVAL_DELAYS,
    ingestion.arrival_delay_by_origin: ingestion_sql.DELAYS_PER_ORIGIN,
    ingestion.ingest_broker_messages: ingestion_sql.LANDED_BROKER_LINES,
    ingestion.ingest_shard_records: ingestion_sql.LANDED_SHARD_LINES,
    ingestion.ingest_collector_events: ingestion_sql.LANDED_COLLECTOR_LINES,
    ingestion.collector_resend_filter: ingestion_sql.FIRST_ARRIVALS,
    ingestion.ingest_post_json: ingestion_sql.LANDED_POSTS,
    ingestion.broker_offset_audit: ingestion_sql.OFFSET_AUDIT,
    ingestion.load_feature_table: ingestion_sql.FEATURE_TABLE,
    ingestion.load_labeled_table: ingestion_sql.LABELED_TABLE,
    clustering.kmeans_assign: clustering_sql.NEAREST_CENTERS,
    regression.training_batch_heads: regression_sql.TRAINING_BATCH_PREVIEWS,
    regression.least_squares_fit: regression_sql.RUNNING_LEAST_SQUARES,
    regression.regression_score: regression_sql.VISIT_PREDICTIONS,
}


@pytest.fixture(scope="module")
def comparisons(spark, request):
    """Yield futures for the selected comparisons, run four at a time since one plan on small tables leaves most cores idle."""

    def run_comparison(plan, input_dir):
        assert_matches_sql(
            plan(spark, input_dir), REFERENCE_SQL_BY_PLAN[plan], input_dir
        )

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    cases = [
        (params["plan"], request.getfixturevalue(params["tables"]))
        for params in selected_params
    ]
    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(run_comparison, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("plan", REFERENCE_SQL_BY_PLAN)
def test_plan_matches_reference_sql(comparisons, tables, plan):
    comparisons[plan, tables].result()
