"""DuckDB reference queries for the alarm plans."""

from millrace.plans.common_sql import (
    LOGS,
    time_spine_sql,
    explode_windows_sql,
    period_start_sql,
)

_TOTALS = "count(*) FILTER (status // 100 = 2) AS successes, count(*) FILTER (status // 100 = 5) AS failures"


def _build_verdicts_sql(window: int, threshold: float) -> str:
    return f"""
    SELECT window_end, successes, failures, failures / nullif(successes, 0) AS ratio,
           CASE WHEN successes + failures = 0 THEN 'no_traffic'
                WHEN successes + failures <= 100 THEN 'insufficient'
                WHEN successes = 0 OR ratio > {threshold} THEN 'alarm'
                ELSE 'ok' END AS verdict
    FROM (SELECT window_end, {_TOTALS}
          FROM (SELECT to_timestamp(start + 3) AS window_end FROM {time_spine_sql(3)})
          LEFT JOIN {explode_windows_sql(f"(SELECT ts, status FROM {LOGS})", window, 3)} USING (window_end)
          GROUP BY window_end)"""


THREE_SECOND_VERDICTS = _build_verdicts_sql(3, 0.5)
FIVE_MINUTE_VERDICTS = _build_verdicts_sql(300, 0.25)

ALARMS = f"""(
    SELECT {period_start_sql(3)} AS start, {_TOTALS} FROM {LOGS}
    GROUP BY start HAVING successes + failures > 100 AND 2 * failures > successes)"""

ALARM_EPISODES = f"""
SELECT to_timestamp(min(start)) AS episode_start, to_timestamp(max(start) + 3) AS episode_end, count(*) AS windows,
       CAST(sum(successes) AS BIGINT) AS successes, CAST(sum(failures) AS BIGINT) AS failures
FROM (SELECT *, start - 3 * row_number() OVER (ORDER BY start) AS episode FROM {ALARMS})
GROUP BY episode
"""

NOTIFICATIONS = f"""
WITH RECURSIVE alarms AS MATERIALIZED {ALARMS},
sent(start) AS (
    SELECT min(start) FROM alarms
    UNION ALL
    SELECT (SELECT min(start) FROM alarms WHERE start >= sent.start + 1800) FROM sent WHERE sent.start IS NOT NULL)
SELECT to_timestamp(start + 3) AS window_end, successes, failures,
       (SELECT count(*) FROM alarms later WHERE later.start - sent.start BETWEEN 1 AND 1799) AS suppressed
FROM sent JOIN alarms USING (start)
"""

SILENT_PERIODS = f"""
SELECT to_timestamp(min(start)) AS period_start, to_timestamp(max(start) + 3) AS period_end, count(*) AS windows,
       CAST(sum(lines) AS BIGINT) AS other_lines
FROM (SELECT start, count(seq) AS lines, start - 3 * row_number() OVER (ORDER BY start) AS silence
      FROM {time_spine_sql(3)} LEFT JOIN {LOGS} ON {period_start_sql(3)} = start
      GROUP BY start HAVING count(*) FILTER (status // 100 IN (2, 5)) = 0)
GROUP BY silence
"""

FAILING_URLS = f"""
SELECT to_timestamp(start + 3) AS window_end,
       CAST(row_number() OVER (PARTITION BY start ORDER BY failures DESC, url) AS INT) AS rank, url, failures, successes
FROM (SELECT {period_start_sql(3)} AS start, url, {_TOTALS} FROM {LOGS} GROUP BY start, url)
WHERE failures > 0 AND start IN (SELECT start FROM {ALARMS})
QUALIFY rank <= 10
"""

ORIGIN_SILENCES = """
SELECT origin, ts AS last_seen, lead(ts) OVER (PARTITION BY origin ORDER BY ts) AS back_at
FROM (SELECT DISTINCT origin, ts FROM access_lines WHERE origin IS NOT NULL)
QUALIFY epoch_us(coalesce(back_at, (SELECT max(ts) FROM access_lines))) - epoch_us(ts) > 300e6
"""
