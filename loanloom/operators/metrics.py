"""Exact binary classification metrics for any grouping.

A *case* is a row with a ``score`` and a ``label``, where 1 is positive. The ranking metrics and
all curves are derived from one *threshold table*: a row per group and distinct score, with the
confusion counts from predicting positive at or above that score.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from loanloom.functions.expressions import (
    exprs,
    literal_array,
    partition_by_clause,
    quote,
)
from loanloom.operators.ordering import add_running_totals

# Added to the F1 denominator to avoid division by zero when precision and recall are both 0.
F1_EPSILON = 1e-9
# Probabilities are clipped this far from 0 and 1 to keep the log loss finite.
PROBABILITY_CLIP = 1e-15
# A score above this predicts the positive class.
DECISION_CUTOFF = 0.5

TPR = "try_divide(tp, total_pos)"
FPR = "try_divide(fp, total_neg)"
PRECISION = "(tp / (tp + fp))"
F1 = f"(2 * {PRECISION} * {TPR} / ({PRECISION} + {TPR} + {F1_EPSILON}))"

_CASE_COUNT = "sum(pos + neg)"
_AUC = "try_divide(sum(neg * (tp - pos / 2)), double(sum(pos)) * sum(neg))"
_CORRECT_COUNT = f"sum(IF(threshold > {DECISION_CUTOFF}, pos, neg))"


def _clipped_neg_log(probability: str) -> str:
    return f"-ln(least(greatest({probability}, {PROBABILITY_CLIP}), 1 - {PROBABILITY_CLIP}))"


# Order-independent aggregates that need only the per-score counts.
POINTWISE_METRICS = {
    "case_count": _CASE_COUNT,
    "positives": "sum(pos)",
    "mean_score": f"sum((pos + neg) * threshold) / {_CASE_COUNT}",
    "mean_positive": "try_divide(sum(pos * threshold), sum(pos))",
    "mean_negative": "try_divide(sum(neg * threshold), sum(neg))",
    "brier": f"sum(pos * pow(1 - threshold, 2) + neg * pow(threshold, 2)) / {_CASE_COUNT}",
    "correct": _CORRECT_COUNT,
    "accuracy": f"{_CORRECT_COUNT} / {_CASE_COUNT}",
    "log_loss": f"sum(pos * {_clipped_neg_log('threshold')} + neg * {_clipped_neg_log('1 - threshold')}) / {_CASE_COUNT}",
}

# Aggregates over the threshold table. They are null when a required class is absent.
RANKING_METRICS = {
    "auc": _AUC,
    "gini": f"2 * {_AUC} - 1",
    "ks": f"max(abs({TPR} - {FPR}))",
    "best_f1": f"max({F1})",
}

# The sketch approximates each class with this many quantiles, with a relative rank error of at most
# 1 / SKETCH_ACCURACY. The error in each class's CDF is then at most 0.0005 + 0.0001, and the error
# in AUC and KS at most the sum over both classes, 0.0012.
SKETCH_POINTS = 1_000
SKETCH_ACCURACY = 10_000


def _to_threshold_counts(cases: DataFrame, by: Sequence[str]) -> DataFrame:
    return cases.selectExpr(
        *map(quote, by),
        "score AS threshold",
        "bigint(label <=> 1) AS pos",
        "bigint(NOT label <=> 1) AS neg",
    )


def threshold_counts(cases: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Build the threshold table.

    ``pos`` and ``neg`` count the cases scoring exactly ``threshold``, ``tp`` and ``fp`` count those
    at or above it, and ``total_pos`` and ``total_neg`` are the group totals. ``next_pos`` and
    ``next_neg`` are the counts at the next lower threshold. Ties are aggregated before the shuffle,
    and a large group's thresholds are distributed across tasks.
    """
    counts_df = (
        _to_threshold_counts(cases, by)
        .groupBy(*map(quote, by), "threshold")
        .agg(*exprs("sum(pos) AS pos", "sum(neg) AS neg"))
    )
    cumulative_df = add_running_totals(counts_df, by, desc("threshold"), ["pos", "neg"])
    return cumulative_df.withColumnsRenamed({"running_pos": "tp", "running_neg": "fp"})


def summarize_thresholds(
    thresholds: DataFrame, by: Sequence[str], metrics: Sequence[str]
) -> DataFrame:
    """Aggregate a threshold table into one row per group with the requested metrics."""
    metric_exprs = POINTWISE_METRICS | RANKING_METRICS
    if unknown := [name for name in metrics if name not in metric_exprs]:
        raise ValueError(
            f"Unknown metrics {unknown}; use any of {', '.join(metric_exprs)}."
        )
    return thresholds.groupBy(*map(quote, by)).agg(
        *exprs(*(f"{metric_exprs[name]} AS {name}" for name in metrics))
    )


def evaluate(cases: DataFrame, by: Sequence[str], metrics: Sequence[str]) -> DataFrame:
    """Compute the requested metrics, returning one row per group.

    Without a ranking metric this is a single aggregation, which also works on a stream.
    """
    needs_ranking = any(name in RANKING_METRICS for name in metrics)
    return summarize_thresholds(
        (threshold_counts if needs_ranking else _to_threshold_counts)(cases, by),
        by,
        metrics,
    )


def approximate_ranking_metrics(cases: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute exact case counts, and AUC and KS within 0.0012, in one pass that shuffles only sketches.

    Quantiles adapt to the score distribution, so the error bound also holds for skewed or tied scores.
    """
    group_columns = [quote(name) for name in by]
    quantile_levels = literal_array(
        ((i + 0.5) / SKETCH_POINTS for i in range(SKETCH_POINTS)), "double"
    )
    quantiles_df = (
        cases.selectExpr(*group_columns, "score", "label <=> 1 AS is_positive")
        .groupBy(*group_columns, "is_positive")
        .agg(
            *exprs(
                "count(*) AS size",
                f"percentile_approx(score, {quantile_levels}, {SKETCH_ACCURACY}) AS quantiles",
            )
        )
        .selectExpr(
            *group_columns, "is_positive", "size", "explode(quantiles) AS threshold"
        )
    )
    # Each group now has at most 2 * SKETCH_POINTS rows, so a plain window is sufficient.
    descending_window = f"OVER ({partition_by_clause(by)} ORDER BY threshold DESC)"
    ascending_window = f"OVER ({partition_by_clause(by)} ORDER BY threshold)"
    rates_df = quantiles_df.selectExpr(
        "*",
        f"count_if(is_positive) {descending_window} / {SKETCH_POINTS} AS tpr",
        f"count_if(NOT is_positive) {descending_window} / {SKETCH_POINTS} AS fpr",
        f"1 - count_if(is_positive) {ascending_window} / {SKETCH_POINTS} AS tpr_above",
    )
    has_both_classes = f"count(*) = {2 * SKETCH_POINTS}"
    auc = f"IF({has_both_classes}, avg(IF(is_positive, NULL, (tpr + tpr_above) / 2)), NULL)"
    positives = "max(IF(is_positive, size, 0))"
    return rates_df.groupBy(*group_columns).agg(
        *exprs(
            f"{positives} + max(IF(is_positive, 0, size)) AS case_count",
            f"{positives} AS positives",
            f"{auc} AS auc",
            f"2 * {auc} - 1 AS gini",
            f"IF({has_both_classes}, max(abs(tpr - fpr)), NULL) AS ks",
        )
    )
