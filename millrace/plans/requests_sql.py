"""DuckDB SQL for the request plans."""

from millrace.plans.common_sql import LOGS, time_spine_sql, period_start_sql

RECORDS = f"""(
    SELECT seq, ts, if(valid, ip, 'error') AS ip, if(valid, lenient_url, 'error') AS url,
           coalesce(status, 0) AS status, if(valid, agent, 'error') AS agent
    FROM {LOGS})"""

AGENT_COUNTS = f"SELECT to_timestamp({period_start_sql(1)}) AS batch_time, agent, count(*) AS total FROM {RECORDS} GROUP BY ALL"

HOURLY_STATUS_DISTINCT_COUNTS = f"""
SELECT to_timestamp({period_start_sql(3600)}) AS batch_time, status,
       count(*) AS requests, count(DISTINCT url) AS urls, count(DISTINCT agent) AS agents
FROM {RECORDS}
GROUP BY ALL
"""

ARCHIVE_INVENTORY = f"""
SELECT to_timestamp(start) AS batch_time, count(seq) AS records,
       count(*) FILTER (status = 0) AS error_records, count(DISTINCT url) AS urls
FROM {time_spine_sql(300)} LEFT JOIN {RECORDS} ON {period_start_sql(300)} = start
GROUP BY start
"""

LATEST_REQUESTS = f"""
SELECT ip, url, status, agent, ts, seq FROM {RECORDS} WHERE ip IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ip ORDER BY ts DESC, seq DESC) = 1
"""

MERGED_STORE = f"""
SELECT ip, url, status, agent, ts
FROM (({LATEST_REQUESTS}) UNION ALL BY NAME SELECT * FROM stored_requests)
QUALIFY row_number() OVER (PARTITION BY ip ORDER BY ts DESC, seq DESC NULLS LAST) = 1
"""
