"""DuckDB SQL equivalents of the session plans."""

from millrace.plans.alarms_sql import ALARMS
from millrace.plans.common_sql import LOGS, time_spine_sql, period_start_sql


def _sessionize_hits_sql(time_col: str) -> str:
    """Build a subquery of hits with their timestamp ``t``, ``session`` index and position ``nth`` in the session."""
    return f"""(
    SELECT *, row_number() OVER (PARTITION BY ip, session ORDER BY t, seq) AS nth
    FROM (SELECT *, count(*) FILTER (pause > 1800e6) OVER (PARTITION BY ip ORDER BY t, seq) AS session
          FROM (SELECT ip, seq, ts, {time_col} AS t, status, lenient_url AS url,
                       epoch_us(t) - lag(epoch_us(t)) OVER (PARTITION BY ip ORDER BY t, seq) AS pause
                FROM {LOGS} WHERE ip IS NOT NULL AND t IS NOT NULL)))"""


_SESSIONIZED_HITS = _sessionize_hits_sql("ts")

_SESSION_AGGREGATES = """count(*) AS hits, list(url ORDER BY t, seq)[1:10] AS clickstream,
    count(*) FILTER (status // 100 = 2) AS successes, count(*) FILTER (status // 100 = 3) AS redirects,
    count(*) FILTER (status // 100 IN (4, 5)) AS errors"""

_IDLE_MICROS = "(SELECT epoch_us(max(ts)) FROM access_lines) - epoch_us(last_ts)"

SESSIONS = f"SELECT ip, min(t) AS first_ts, max(t) AS last_ts, {_SESSION_AGGREGATES} FROM {_SESSIONIZED_HITS} GROUP BY ip, session"
LIVE_SESSIONS = f"SELECT * EXCLUDE (first_ts, last_ts) FROM ({SESSIONS}) WHERE {_IDLE_MICROS} <= 1800e6"
CLOSED_SESSIONS = f"SELECT * FROM ({SESSIONS}) WHERE {_IDLE_MICROS} > 1800e6"
SESSIONS_MARKED_CLOSED = (
    f"SELECT *, {_IDLE_MICROS} > 1800e6 AS closed FROM ({SESSIONS})"
)
VISITOR_TOTALS = (
    f"SELECT ip, {_SESSION_AGGREGATES} FROM {_SESSIONIZED_HITS} GROUP BY ip"
)

STATE_AFTER_EACH_HIT = f"""
SELECT seq, ip, min(t) OVER so_far AS first_ts, nth AS hits,
       (list(url ORDER BY nth) FILTER (nth <= 10) OVER so_far) AS clickstream,
       count(*) FILTER (status // 100 = 2) OVER so_far AS successes,
       count(*) FILTER (status // 100 = 3) OVER so_far AS redirects,
       count(*) FILTER (status // 100 IN (4, 5)) OVER so_far AS errors
FROM {_SESSIONIZED_HITS}
WINDOW so_far AS (PARTITION BY ip, session ORDER BY nth)
"""

EVENT_TIME_SESSIONS = f"""
SELECT ip, min(t) AS first_time, max(t) AS last_time, count(*) AS hits,
       count(*) FILTER (epoch_us(ts) - epoch_us(t) > 60e6) AS late_hits, list(url ORDER BY nth)[1:10] AS clickstream
FROM {_sessionize_hits_sql("true_time")}
GROUP BY ip, session
"""

HALF_HOURLY_SNAPSHOTS = f"""
SELECT to_timestamp(start) AS as_of, ip, {_SESSION_AGGREGATES}
FROM {time_spine_sql(1800)} JOIN {_SESSIONIZED_HITS} ON t <= to_timestamp(start)
GROUP BY start, ip, session
HAVING max(t) >= to_timestamp(start - 1800)
"""

ENTRY_URLS = f"""
SELECT clickstream[1] AS entry_url, count(*) AS sessions, count(*) FILTER (hits = 1) AS bounces,
       count(*) FILTER (errors > 0) AS error_sessions, CAST(sum(hits) AS BIGINT) AS hits,
       avg(epoch_us(last_ts) - epoch_us(first_ts)) / 1e6 AS mean_seconds
FROM ({SESSIONS})
GROUP BY entry_url
"""

TRANSITIONS = f"""
SELECT from_url, url AS to_url, count(*) AS transitions, count(DISTINCT (ip, session)) AS sessions
FROM (SELECT *, lag(url) OVER (PARTITION BY ip, session ORDER BY nth) AS from_url FROM {_SESSIONIZED_HITS})
WHERE nth BETWEEN 2 AND 10
GROUP BY ALL
"""

SESSIONS_AFFECTED_BY_ALARMS = f"""
SELECT ip, min(t) AS first_ts, count(*) AS hits, count(*) FILTER (struck) AS alarm_failures,
       coalesce(max(nth) FILTER (status // 100 = 2) > max(nth) FILTER (struck), false) AS recovered
FROM (SELECT *, status // 100 = 5 AND {period_start_sql(3)} IN (SELECT start FROM {ALARMS}) AS struck FROM {_SESSIONIZED_HITS})
GROUP BY ip, session
HAVING alarm_failures > 0
"""
