"""DuckDB SQL for the ingestion plans."""

from millrace.plans.common_sql import (
    FEED_POSTS,
    LOGS,
    PAYLOAD_TEXT,
    period_start_sql,
    points,
)

TYPED_LOG = f"""
SELECT seq, ts, valid, ip, client, user_name, logged_time, request, status, byte_count, referer, agent FROM {LOGS}
"""

MALFORMED_LINES = f"SELECT seq, ts, origin, line FROM {LOGS} WHERE NOT valid"

ARRIVAL_DELAYS = f"""
SELECT seq, logged_time, true_time, {period_start_sql(1)} - {period_start_sql(1, "true_time")} AS delay_seconds FROM {LOGS} WHERE valid
"""

DELAYS_PER_ORIGIN = f"""
SELECT origin, count(*) AS line_count, min(delay) AS min_delay, max(delay) AS max_delay,
       count(*) FILTER (delay < 0) AS ahead, count(*) FILTER (delay > 10) AS over_10s,
       count(*) FILTER (delay > 60) AS over_60s, count(*) FILTER (delay > 600) AS over_600s
FROM (SELECT origin, {period_start_sql(1)} - {period_start_sql(1, "true_time")} AS delay FROM {LOGS} WHERE true_time IS NOT NULL)
GROUP BY origin
"""

LANDED_BROKER_LINES = f"""
SELECT DISTINCT topic, partition_id, msg_offset, ts, {PAYLOAD_TEXT} AS line
FROM broker_messages WHERE topic IN ('web.access', 'web.access.staging')
"""

LANDED_SHARD_LINES = f"""
SELECT DISTINCT shard_id, sequence_no, ts, {PAYLOAD_TEXT} AS line, try(decode(payload)) IS NULL AS repaired
FROM shard_records
"""

LANDED_COLLECTOR_LINES = f"SELECT seq, ts, headers['host'] AS host, {PAYLOAD_TEXT} AS line FROM collector_events"

FIRST_ARRIVALS = f"""
SELECT seq, ts, headers['id'] AS event_id, {PAYLOAD_TEXT} AS line FROM collector_events
QUALIFY event_id IS NULL OR row_number() OVER (PARTITION BY event_id ORDER BY ts, seq) = 1
"""

LANDED_POSTS = f"SELECT * FROM {FEED_POSTS} WHERE text IS NOT NULL"

OFFSET_AUDIT = """
SELECT topic, partition_id, count(DISTINCT msg_offset) AS messages, count(*) FILTER (step = 0) AS copies,
       min(msg_offset) AS first_offset, max(msg_offset) AS last_offset, count(*) FILTER (step > 1) AS gaps,
       CAST(coalesce(sum(step - 1) FILTER (step > 1), 0) AS BIGINT) AS missing
FROM (SELECT *, msg_offset - lag(msg_offset) OVER (PARTITION BY topic, partition_id ORDER BY msg_offset) AS step
      FROM broker_messages)
GROUP BY topic, partition_id
"""

FEATURE_TABLE = (
    f"SELECT seq, ts, features FROM {points('profile_train_lines', 2, labeled=False)}"
)

LABELED_TABLE = f"""
SELECT 'profile_test_lines' AS feed, * FROM {points("profile_test_lines", 2)}
UNION ALL SELECT 'spend_train_lines', * FROM {points("spend_train_lines", 1)}
UNION ALL SELECT 'spend_test_lines', * FROM {points("spend_test_lines", 1)}
"""
