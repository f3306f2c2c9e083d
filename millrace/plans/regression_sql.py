"""DuckDB SQL for the non-iterative regression plans."""

from millrace.plans.common_sql import period_start_sql, points

RUNNING_LEAST_SQUARES = f"""
SELECT to_timestamp({period_start_sql(1)}) AS batch_time, count(*) OVER so_far AS points,
       CASE WHEN min(x) OVER so_far < max(x) OVER so_far THEN regr_slope(label, x) OVER so_far END AS slope,
       CASE WHEN slope IS NOT NULL THEN regr_intercept(label, x) OVER so_far END AS intercept,
       CASE WHEN slope IS NOT NULL AND min(label) OVER so_far < max(label) OVER so_far
            THEN regr_r2(label, x) OVER so_far END AS r_squared
FROM (SELECT seq, ts, label, features[1] AS x FROM {points("spend_train_lines", 1)})
WINDOW so_far AS (ORDER BY {period_start_sql(1)})
QUALIFY row_number() OVER (PARTITION BY batch_time ORDER BY seq) = 1
"""

VISIT_PREDICTIONS = """
SELECT seq, label,
       CASE WHEN len(features) = 3 AND len(list_filter(features, lambda x: isfinite(x))) = 3
            THEN -10 * features[1] - 0.00001 * features[2] + 4 * features[3] + 90 END AS prediction
FROM visit_points
"""

TRAINING_BATCH_PREVIEWS = f"""
SELECT feed, to_timestamp({period_start_sql(1)}) AS batch_time,
       CAST(row_number() OVER (PARTITION BY feed, batch_time ORDER BY ts, seq) AS INT) AS position,
       seq, label, features, count(*) OVER (PARTITION BY feed, batch_time) AS points
FROM (SELECT 'spend_train_lines' AS feed, seq, ts, label, features FROM {points("spend_train_lines", 1)}
      UNION ALL
      SELECT 'profile_train_lines', seq, ts, NULL, features FROM {points("profile_train_lines", 2, labeled=False)})
QUALIFY position <= 10
"""
