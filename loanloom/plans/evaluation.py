"""Evaluate the lender's scoring models and past training runs from their logged scores."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from loanloom.functions.expressions import exprs
from loanloom.operators import curves
from loanloom.operators.joins import can_broadcast_keys, lookup_join
from loanloom.operators.metrics import (
    approximate_ranking_metrics,
    evaluate,
    threshold_counts,
)
from loanloom.operators.stopping import EarlyStoppingRule, find_stopping_points
from loanloom.runtime import checkpoint
from loanloom.sources.tables import APPLICANT_KEY, TARGET, load_tables

MODEL_KEY = ["model_name"]
NUM_SCORE_BANDS = 10

# Early stopping rules for the boosted trees, the neural network and the interaction model.
STOPPING_RULES = (
    EarlyStoppingRule("auc", 50),
    EarlyStoppingRule("auc", 30),
    EarlyStoppingRule("accuracy", 10),
)


def filter_valid_scores(scores_df: DataFrame) -> DataFrame:
    """Keep scores in [0, 1]. Logs also contain failures, NaN and scores on the wrong scale."""
    return scores_df.filter("score BETWEEN 0 AND 1")


def join_scores_with_labels(
    scores_df: DataFrame, applications_df: DataFrame, also: Sequence[str] = ()
) -> DataFrame:
    """Inner-join valid scores to the applications, adding the target as ``label``.

    Filter the scores before calling: Spark cannot push a filter below the salting of skewed applicant keys.
    """
    labels_df = applications_df.selectExpr(APPLICANT_KEY, f"{TARGET} AS label", *also)
    return lookup_join(
        filter_valid_scores(scores_df), labels_df, APPLICANT_KEY, "inner"
    )


def _load_labelled_scores(
    spark: SparkSession,
    data_dir: str,
    table_name: str = "model_scores",
    also: Sequence[str] = (),
) -> DataFrame:
    tables = load_tables(spark, data_dir, table_name, "application_train")
    return join_scores_with_labels(
        tables[table_name], tables["application_train"], also
    )


def load_validation_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the labelled validation scores logged by past training runs."""
    scores_df, applications_df = load_tables(
        spark, data_dir, "checkpoint_scores", "application_train"
    ).values()
    return join_scores_with_labels(scores_df.filter("dataset = 'val'"), applications_df)


def _load_threshold_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return threshold_counts(_load_labelled_scores(spark, data_dir), MODEL_KEY)


def metric_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact AUC, Gini, KS statistic, Brier score and best F1."""
    metrics = ["case_count", "positives", "auc", "gini", "ks", "brier", "best_f1"]
    return evaluate(_load_labelled_scores(spark, data_dir), MODEL_KEY, metrics)


def metrics_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute metrics per model, customer segment and contract type. Nulls form their own group."""
    segment_columns = ["segment", "contract_type"]
    metrics = ["case_count", "positives", "auc", "gini", "ks", "brier"]
    return evaluate(
        _load_labelled_scores(spark, data_dir, also=segment_columns),
        [*MODEL_KEY, *segment_columns],
        metrics,
    )


def accuracy_and_log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's accuracy at a 0.5 threshold and its log loss."""
    metrics = ["case_count", "correct", "accuracy", "log_loss"]
    return evaluate(_load_labelled_scores(spark, data_dir), MODEL_KEY, metrics)


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's mean score with the observed positive rate in ten equal-width score bands.

    The Brier score summarises overall calibration; this shows where a model is miscalibrated.
    """
    band_expr = (
        f"least(floor(score * {NUM_SCORE_BANDS}), {NUM_SCORE_BANDS - 1}) AS score_band"
    )
    metrics = ["case_count", "positives", "mean_score", "brier"]
    bands_df = evaluate(
        _load_labelled_scores(spark, data_dir).selectExpr("*", band_expr),
        [*MODEL_KEY, "score_band"],
        metrics,
    )
    return bands_df.selectExpr("*", "positives / case_count AS positive_rate")


def ranking_metrics_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each model's AUC, Gini and KS with bounded error, without sorting the scores."""
    return approximate_ranking_metrics(
        _load_labelled_scores(spark, data_dir), MODEL_KEY
    )


def threshold_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion matrix counts at every distinct threshold."""
    return curves.confusion_counts(_load_threshold_counts(spark, data_dir), MODEL_KEY)


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact ROC curve, dropping redundant intermediate points."""
    return curves.roc_points(_load_threshold_counts(spark, data_dir), MODEL_KEY)


def roc_curve_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's ROC curve, downsampled for plotting."""
    return curves.compact_roc_points(_load_threshold_counts(spark, data_dir), MODEL_KEY)


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact precision-recall curve."""
    return curves.precision_recall_points(
        _load_threshold_counts(spark, data_dir), MODEL_KEY
    )


def ks_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the threshold that maximises the KS separation between the classes for each model."""
    return curves.ks_cutoffs(_load_threshold_counts(spark, data_dir), MODEL_KEY)


def best_f1_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the threshold that maximises each model's F1, with its precision and recall."""
    return curves.f1_cutoffs(_load_threshold_counts(spark, data_dir), MODEL_KEY)


def flag_new_applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag new applicants whose latest valid score is at or above the model's best-F1 threshold."""
    tables = load_tables(
        spark, data_dir, "model_scores", "application_train", "application_new"
    )
    labelled_df = join_scores_with_labels(
        tables["model_scores"], tables["application_train"]
    )
    cutoffs_df = checkpoint(
        curves.f1_cutoffs(threshold_counts(labelled_df, MODEL_KEY), MODEL_KEY).select(
            *MODEL_KEY, "threshold"
        )
    )
    latest_scores_df = (
        filter_valid_scores(tables["model_scores"])
        .groupBy(*MODEL_KEY, APPLICANT_KEY)
        .agg(*exprs("max(struct(scored_at, score)).score AS score"))
        .join(tables["application_new"], APPLICANT_KEY, "left_semi")
    )
    if can_broadcast_keys(cutoffs_df):
        joined_df = latest_scores_df.join(broadcast(cutoffs_df), MODEL_KEY, "left")
    else:
        joined_df = lookup_join(latest_scores_df, cutoffs_df, *MODEL_KEY)
    return joined_df.selectExpr(
        *MODEL_KEY,
        APPLICANT_KEY,
        "score",
        "threshold",
        "score >= threshold AS is_flagged",
    )


def checkpoint_learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute training and validation metrics at each logged step of each past run."""
    labelled_df = _load_labelled_scores(spark, data_dir, "checkpoint_scores")
    metrics = ["case_count", "auc", "accuracy", "log_loss"]
    return evaluate(labelled_df, ["run_name", "dataset", "step"], metrics)


def early_stopping_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each past run's stop step and best step under each early stopping rule."""
    return find_stopping_points(
        load_validation_scores(spark, data_dir), ["run_name"], STOPPING_RULES
    )
