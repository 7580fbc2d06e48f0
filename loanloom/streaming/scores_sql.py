"""DuckDB SQL equivalent of the final daily metrics table produced by ``scores``."""

from loanloom.plans.evaluation_sql import CORRECT_COUNT, labelled_scores_sql

DAILY_SCORE_QUALITY = f"""
SELECT model_name, scored_at::DATE AS score_date, count(*) AS case_count,
       count(*) FILTER (target = 1) AS positives, avg(score) AS mean_score,
       avg((score - target) ** 2) AS brier, {CORRECT_COUNT} / count(*) AS accuracy
FROM {labelled_scores_sql()} GROUP BY model_name, score_date
"""
