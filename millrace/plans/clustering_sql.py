"""DuckDB SQL for cluster assignment, the only clustering plan that requires no training."""

from millrace.plans.common_sql import points

NEAREST_CENTERS = f"""
SELECT seq, CAST(greatest(least(trunc(label), 2147483647), -2147483648) AS INT) AS label, CAST(j AS INT) AS cluster_id,
       sqrt((features[1] - (30000 + 35000 * j)) ** 2 + (features[2] - (20 + 10 * j)) ** 2) AS distance
FROM (SELECT *, unnest(range(5)) AS j FROM {points("profile_test_lines", 2)})
QUALIFY row_number() OVER (PARTITION BY seq ORDER BY distance, j) = 1
"""
