"""Apply early stopping rules to logged scores to find where each run should have stopped."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from loanloom.functions.expressions import exprs, literal, partition_by_clause, quote
from loanloom.functions.numeric import widen_count, fraction_sort_key
from loanloom.operators.metrics import POINTWISE_METRICS, threshold_counts

# (numerator, denominator) expressions over the threshold counts, so metrics can be compared exactly.
_METRIC_FRACTIONS = {
    "auc": (
        f"sum({widen_count('neg')} * (2 * tp - pos))",
        f"2 * {widen_count('sum(pos)')} * sum(neg)",
    ),
    "accuracy": (POINTWISE_METRICS["correct"], POINTWISE_METRICS["case_count"]),
}


@dataclass(frozen=True)
class EarlyStoppingRule:
    """Stop after ``patience`` consecutive steps without a strict improvement in ``metric``."""

    metric: str
    patience: int

    def __post_init__(self) -> None:
        if self.metric not in _METRIC_FRACTIONS:
            raise ValueError(
                f"Cannot watch {self.metric!r}; use one of {', '.join(_METRIC_FRACTIONS)}."
            )
        if self.patience < 1:
            raise ValueError("Patience must be at least 1.")


def find_stopping_points(
    scores_df: DataFrame, by: Sequence[str], rules: Sequence[EarlyStoppingRule]
) -> DataFrame:
    """Return the best step, its metric value and the stop step for each run and rule.

    ``scores_df`` contains validation scores with a ``step`` column, and the ``by`` columns identify
    a run. Steps where the metric is undefined are skipped. If a rule never triggers, ``stop_step``
    is the last step and ``stopped_early`` is false.
    """
    run_cols = [quote(name) for name in by]
    rule_structs = ", ".join(
        f"struct({literal(rule.metric)} AS metric, {literal(rule.patience)} AS patience, "
        f"{widen_count(_METRIC_FRACTIONS[rule.metric][0])} AS part, {widen_count(_METRIC_FRACTIONS[rule.metric][1])} AS whole)"
        for rule in rules
    )
    step_metrics_df = (
        threshold_counts(scores_df, [*by, "step"])
        .groupBy(*run_cols, "step")
        .agg(*exprs(f"array({rule_structs}) AS watched"))
        .selectExpr(*run_cols, "step", "inline(watched)")
        .filter("whole > 0")
        .selectExpr(
            "*", f"{fraction_sort_key('part', 'whole', digit_bits=30)} AS merit"
        )
    )

    # Each window partition has one row per step, regardless of how many scores the run logged.
    partition_cols = [*by, "metric", "patience"]
    window_spec = f"{partition_by_clause(partition_cols)} ORDER BY step"
    previous_best = f"max(merit) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    progress_df = (
        step_metrics_df.selectExpr(
            "*",
            f"row_number() OVER ({window_spec}) AS place",
            f"coalesce(merit > {previous_best}, true) AS improves",
        )
        .selectExpr(
            "*",
            "max(IF(improves, struct(place, step, double(part) / double(whole) AS value), NULL))"
            f" OVER ({window_spec}) AS best",
        )
        .selectExpr(
            "*",
            "struct(step, best) AS state",
            "place - best.place >= patience AS fires",
        )
    )
    return (
        progress_df.groupBy(*map(quote, partition_cols))
        .agg(
            *exprs(
                "coalesce(min(IF(fires, state, NULL)), max(state)) AS final",
                "bool_or(fires) AS stopped_early",
            )
        )
        .selectExpr(
            *map(quote, partition_cols),
            "final.best.step AS best_step",
            "final.best.value AS best_value",
            "final.step AS stop_step",
            "stopped_early",
        )
    )
