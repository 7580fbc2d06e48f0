"""DuckDB SQL reference queries for ``profiling``."""

from loanloom.plans.encoding_sql import (
    MODE_IMPUTED,
    FINITE_OR_ZERO,
    NUMERIC_COLUMNS,
    STRINGS,
    each,
)
from loanloom.plans.evaluation_sql import RANKING_METRICS, threshold_counts_sql

_UNPIVOTED_NUMERIC_FEATURES = f"""(
    SELECT target, unnest({NUMERIC_COLUMNS}) AS column_name,
           unnest([{each(FINITE_OR_ZERO, NUMERIC_COLUMNS)}]) AS score
    FROM application_train)"""

FEATURE_SEPARATION = f"""
SELECT * FROM (SELECT unnest({NUMERIC_COLUMNS}) AS column_name) LEFT JOIN (
    SELECT column_name, sum(pos * threshold) / nullif(sum(pos), 0) AS mean_positive,
           sum(neg * threshold) / nullif(sum(neg), 0) AS mean_negative, {RANKING_METRICS}
    FROM {threshold_counts_sql(_UNPIVOTED_NUMERIC_FEATURES, "column_name")} GROUP BY column_name
) USING (column_name)
"""

CLASS_BALANCE_BY_CATEGORY = f"""
WITH cells AS (
    SELECT target, unnest({STRINGS}) AS column_name,
           unnest([{each(MODE_IMPUTED, STRINGS)}]) AS category_value
    FROM application_train
)
SELECT column_name, category_value, count(*) FILTER (target = 1) AS positives,
       count(*) FILTER (target <> 1) AS negatives, positives / count(*) AS positive_rate,
       negatives / nullif(positives, 0) AS positive_weight
FROM cells WHERE category_value IS NOT NULL GROUP BY column_name, category_value
"""
