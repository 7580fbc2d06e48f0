"""Controlled experiments that vary one factor at a time, with a fixed data split and model type."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from loanloom.functions.frames import create_local_df, replace_columns
from loanloom.models.base import fit_until_no_progress
from loanloom.models.blocks import FitData
from loanloom.models.classifier import Classifier
from loanloom.operators.splitting import TEST
from loanloom.plans.preparation import (
    PreparedData,
    ImbalanceStrategy,
    create_workspace,
    prepare_data,
)
from loanloom.plans.training import (
    COMPACT_TREES,
    TEST_METRICS_SCHEMA,
    compute_test_metrics,
    compute_test_thresholds,
)
from loanloom.runtime import run_in_parallel


def _fit_and_evaluate(data: PreparedData, fit_data: FitData) -> tuple:
    """Fit the compact tree model and return the test set size followed by the five test metrics."""
    fit_result = fit_until_no_progress(COMPACT_TREES, fit_data, data.seed)
    scores_df = Classifier(COMPACT_TREES, fit_result.parameters).score(
        data.of_split(TEST)
    )
    return (
        data.sizes[TEST].total,
        *compute_test_metrics(compute_test_thresholds(scores_df)).values(),
    )


def compare_imbalance_remedies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare test metrics for no imbalance handling, class weights, balanced sampling and oversampling."""
    data = prepare_data(create_workspace(spark, data_dir))

    def run_trial(strategy: ImbalanceStrategy) -> tuple:
        fit_data = data.for_fitting(strategy)
        results = _fit_and_evaluate(data, fit_data)
        return strategy.value, fit_data.counts.total, fit_data.positive_weight, *results

    return create_local_df(
        spark,
        run_in_parallel(
            spark, *(partial(run_trial, strategy) for strategy in ImbalanceStrategy)
        ),
        "remedy string, train_rows bigint, positive_weight double, test_rows bigint, "
        + TEST_METRICS_SCHEMA,
    )


def history_feature_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare test metrics for application features alone and with history features added."""
    data = prepare_data(create_workspace(spark, data_dir))
    roles = data.preparation.roles

    def run_trial(feature_set: str, feature_count: int) -> tuple:
        # Application features come first in the matrix and include all categorical features.
        slice_expr = f"slice(continuous, 1, {feature_count - len(roles.categorical)})"
        trial_data = replace(
            data, rows=replace_columns(data.rows, {"continuous": slice_expr})
        )
        results = _fit_and_evaluate(
            trial_data, trial_data.for_fitting(ImbalanceStrategy.CLASS_WEIGHT)
        )
        return feature_set, feature_count, *results

    trial_results = run_in_parallel(
        spark,
        lambda: run_trial(
            "application", len(data.preparation.layout.application_columns)
        ),
        lambda: run_trial("full", len(roles.features)),
    )
    schema = f"feature_set string, feature_count bigint, test_rows bigint, {TEST_METRICS_SCHEMA}"
    return create_local_df(spark, trial_results, schema)
