"""DuckDB SQL reference queries for ``evaluation``."""

from loanloom.plans.history_sql import is_number

_IS_VALID_SCORE = f"score BETWEEN 0 AND 1 AND {is_number('score')}"


def labelled_scores_sql(table: str = "model_scores") -> str:
    return f"""(SELECT * FROM {table} JOIN application_train USING (sk_id_curr)
                WHERE {_IS_VALID_SCORE})"""


def threshold_counts_sql(source: str, group_by: str) -> str:
    """Build a subquery of confusion counts and rates per group and distinct ``score`` in ``source``."""
    return f"""(
    SELECT *, tp / nullif(all_pos, 0) AS tpr, fp / nullif(all_neg, 0) AS fpr, tp / (tp + fp) AS hits
    FROM (
        SELECT *,
               (sum(pos) OVER (PARTITION BY {group_by} ORDER BY threshold DESC))::BIGINT AS tp,
               (sum(neg) OVER (PARTITION BY {group_by} ORDER BY threshold DESC))::BIGINT AS fp,
               (sum(pos) OVER (PARTITION BY {group_by}))::BIGINT AS all_pos,
               (sum(neg) OVER (PARTITION BY {group_by}))::BIGINT AS all_neg
        FROM (SELECT {group_by}, score AS threshold, count(*) FILTER (target = 1) AS pos,
                     count(*) FILTER (target <> 1) AS neg
              FROM {source} GROUP BY {group_by}, score)
    ))"""


# Mann-Whitney AUC: for each positive, count the negatives with a lower score, with ties counting as half.
_AUC = "sum(pos * (all_neg - fp + neg / 2)) / nullif(sum(pos) * sum(neg), 0)"
RANKING_METRICS = f"{_AUC} AS auc, 2 * {_AUC} - 1 AS gini, max(abs(tpr - fpr)) AS ks"
_COUNTS = "sum(pos + neg)::BIGINT AS case_count, sum(pos)::BIGINT AS positives"
_BRIER = (
    "sum(pos * (1 - threshold) ** 2 + neg * threshold ** 2) / sum(pos + neg) AS brier"
)
_F1 = "2 * hits * tpr / (hits + tpr + 1e-9)"
CORRECT_COUNT = "count(*) FILTER ((score > 0.5) = (target = 1))"
_LOG_LOSS = """avg(-ln(least(greatest(CASE WHEN target = 1 THEN score ELSE 1 - score END, 1e-15),
                             1 - 1e-15)))"""
_THRESHOLDS_BY_MODEL = threshold_counts_sql(labelled_scores_sql(), "model_name")

METRIC_REPORT = f"""
SELECT model_name, {_COUNTS}, {RANKING_METRICS}, {_BRIER}, max({_F1}) AS best_f1
FROM {_THRESHOLDS_BY_MODEL} GROUP BY model_name
"""

METRICS_BY_SEGMENT = f"""
SELECT model_name, segment, contract_type, {_COUNTS}, {RANKING_METRICS}, {_BRIER}
FROM {threshold_counts_sql(labelled_scores_sql(), "model_name, segment, contract_type")}
GROUP BY model_name, segment, contract_type
"""

ACCURACY_AND_LOG_LOSS = f"""
SELECT model_name, count(*) AS case_count, {CORRECT_COUNT} AS correct, {CORRECT_COUNT} / count(*) AS accuracy,
       {_LOG_LOSS} AS log_loss
FROM {labelled_scores_sql()} GROUP BY model_name
"""

SCORE_CALIBRATION = f"""
SELECT model_name, least(floor(score * 10), 9)::BIGINT AS score_band, count(*) AS case_count,
       count(*) FILTER (target = 1) AS positives, avg(score) AS mean_score,
       avg((score - target) ** 2) AS brier, avg(target) AS positive_rate
FROM {labelled_scores_sql()} GROUP BY model_name, score_band
"""

THRESHOLD_TABLE = f"""
SELECT model_name, threshold, pos, neg, tp, fp, all_pos - tp AS fn, all_neg - fp AS tn
FROM {_THRESHOLDS_BY_MODEL}
"""

ROC_CURVE = f"""
SELECT model_name, fp, tp, threshold, fpr, tpr FROM {_THRESHOLDS_BY_MODEL}
WINDOW falling AS (PARTITION BY model_name ORDER BY threshold DESC)
QUALIFY coalesce(lag(fp) OVER falling + lead(fp) OVER falling <> 2 * fp
                 OR lag(tp) OVER falling + lead(tp) OVER falling <> 2 * tp, true)
UNION ALL
SELECT DISTINCT model_name, 0, 0, NULL, 0 * fpr, 0 * tpr FROM {_THRESHOLDS_BY_MODEL}
"""

PRECISION_RECALL_CURVE = f"""
SELECT model_name, tp + fp AS flagged, threshold, hits AS "precision", tpr AS recall
FROM {_THRESHOLDS_BY_MODEL}
UNION ALL
SELECT DISTINCT model_name, 0, NULL, 1, 0 FROM {labelled_scores_sql()}
"""

KS_CUTOFF = f"""
WITH best AS (
    SELECT model_name, threshold, tpr, fpr, abs(tpr - fpr) AS ks
    FROM {_THRESHOLDS_BY_MODEL} WHERE all_pos > 0 AND all_neg > 0
    QUALIFY row_number() OVER (
        PARTITION BY model_name ORDER BY abs(tp * all_neg - fp * all_pos) DESC, threshold DESC) = 1
)
SELECT * FROM (SELECT DISTINCT model_name FROM {labelled_scores_sql()}) LEFT JOIN best USING (model_name)
"""

BEST_F1_CUTOFF = f"""
WITH best AS (
    SELECT model_name, threshold, tp + fp AS flagged, hits AS "precision", tpr AS recall, {_F1} AS f1
    FROM {_THRESHOLDS_BY_MODEL} WHERE all_pos > 0
    QUALIFY row_number() OVER (
        PARTITION BY model_name ORDER BY tp / (tp + fp + all_pos) DESC, threshold DESC) = 1
)
SELECT * FROM (SELECT DISTINCT model_name FROM {labelled_scores_sql()}) LEFT JOIN best USING (model_name)
"""

FLAGGED_NEW_APPLICANTS = f"""
SELECT model_name, sk_id_curr, score, threshold, score >= threshold AS is_flagged
FROM model_scores JOIN application_new USING (sk_id_curr)
LEFT JOIN ({BEST_F1_CUTOFF}) USING (model_name)
WHERE {_IS_VALID_SCORE}
QUALIFY row_number() OVER (
    PARTITION BY model_name, sk_id_curr ORDER BY scored_at DESC, score DESC) = 1
"""

CHECKPOINT_LEARNING_CURVE = f"""
WITH ranking AS (
    SELECT run_name, dataset, step, {_AUC} AS auc
    FROM {threshold_counts_sql(labelled_scores_sql("checkpoint_scores"), "run_name, dataset, step")}
    GROUP BY run_name, dataset, step
)
SELECT run_name, dataset, step, count(*) AS case_count, auc, {CORRECT_COUNT} / count(*) AS accuracy,
       {_LOG_LOSS} AS log_loss
FROM {labelled_scores_sql("checkpoint_scores")} JOIN ranking USING (run_name, dataset, step)
GROUP BY run_name, dataset, step, auc
"""

EARLY_STOPPING_STEPS = f"""
WITH RECURSIVE watched AS (
    SELECT *, row_number() OVER (PARTITION BY run_name, metric, patience ORDER BY step) AS place
    FROM (SELECT run_name, step, unnest(['auc', 'auc', 'accuracy']) AS metric,
                 unnest([50, 30, 10])::BIGINT AS patience, unnest([auc, auc, accuracy]) AS x
          FROM ({CHECKPOINT_LEARNING_CURVE}) WHERE dataset = 'val')
    WHERE x IS NOT NULL
), walk AS (
    SELECT run_name, metric, patience, place, step, step AS best_step, x AS best_value, 0 AS waited
    FROM watched WHERE place = 1
    UNION ALL
    SELECT run_name, metric, patience, w.place, w.step, if(x > best_value, w.step, best_step),
           greatest(x, best_value), if(x > best_value, 0, waited + 1)
    FROM walk JOIN watched w USING (run_name, metric, patience)
    WHERE w.place = walk.place + 1 AND waited < patience
)
SELECT run_name, metric, patience, best_step, best_value, step AS stop_step,
       waited = patience AS stopped_early
FROM walk QUALIFY place = max(place) OVER (PARTITION BY run_name, metric, patience)
"""
