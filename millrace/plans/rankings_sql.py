"""DuckDB SQL for the ranking plans."""

from millrace.plans.common_sql import (
    BROKER_LINES,
    COLLECTOR_LINES,
    LOGS,
    SHARD_LINES,
    parse_logs_sql,
    period_start_sql,
    top_ten_sql,
)

TOP_URLS = top_ten_sql(LOGS, "url", 300, 1)
BROKER_TOP_URLS = top_ten_sql(parse_logs_sql(BROKER_LINES), "url", 300, 1)
SHARD_TOP_URLS = top_ten_sql(parse_logs_sql(SHARD_LINES), "url", 300, 1)
COLLECTOR_TOP_URLS = top_ten_sql(parse_logs_sql(COLLECTOR_LINES), "url", 300, 1)
TOP_ADDRESSES = top_ten_sql(f"{LOGS} WHERE ip IS NOT NULL", "ip", 300, 300)
TOP_URLS_BY_EVENT_TIME = top_ten_sql(LOGS, "url", 300, 60, time="true_time")
URL_HITS = f"SELECT url, count(*) AS hits FROM {LOGS} GROUP BY url"

URL_COUNT_CHANGES = f"""
WITH hit AS (SELECT url, {period_start_sql(1)} AS second FROM {LOGS})
SELECT to_timestamp(tick) AS window_end, url, count(*) FILTER (second = tick - 1) AS entered,
       count(*) FILTER (second = tick - 301) AS expired, count(*) FILTER (second >= tick - 300) AS hits
FROM (SELECT DISTINCT url, second + unnest([1, 301]) AS tick FROM hit) JOIN hit USING (url)
WHERE second BETWEEN tick - 301 AND tick - 1
GROUP BY tick, url
HAVING entered <> expired
"""
