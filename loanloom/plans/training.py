"""Training job: fit and save a model, score all applicants, and record the test metrics."""

import logging
import uuid
from dataclasses import asdict, astuple, dataclass, fields
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from loanloom import __version__
from loanloom.functions.expressions import literal
from loanloom.functions.frames import create_local_df, union_all
from loanloom.models.base import Fit, ModelSettings, fit_until_no_progress
from loanloom.models.blocks import FitData
from loanloom.models.classifier import DEFAULT_MODEL, MODELS, Classifier, model_settings
from loanloom.models.networks import InteractionModel, NeuralNet
from loanloom.models.progress import StepQuality
from loanloom.models.trees import BoostedTrees
from loanloom.operators.curves import precision_recall_points, roc_points
from loanloom.operators.metrics import summarize_thresholds, threshold_counts
from loanloom.operators.neighbours import EXACT, SearchScope
from loanloom.operators.splitting import TEST, VAL
from loanloom.plans.preparation import (
    PreparedData,
    ImbalanceStrategy,
    create_workspace,
    prepare_data,
)
from loanloom.plans.risk_model import RiskModel
from loanloom.plans.sampling import SEED
from loanloom.runtime import run_in_parallel
from loanloom.sources.files import Location
from loanloom.sources.store import StoredTable
from loanloom.sources.tables import APPLICANT_KEY, TARGET

# A small model for comparisons and trial runs that trains much faster than the baseline.
COMPACT_TREES = BoostedTrees(
    max_steps=40, patience=40, depth=4, learning_rate=0.2, track_train_auc=False
)

# Maps each test metric field in the run record to its source metric.
TEST_METRICS = {
    "test_auc": "auc",
    "test_gini": "gini",
    "test_ks": "ks",
    "test_brier": "brier",
    "test_f1": "best_f1",
}
TEST_METRICS_SCHEMA = ", ".join(f"{name} double" for name in TEST_METRICS)

_RECORD_SCHEMA = f"""
    run_id string, library_version string, model_name string, settings map<string, string>,
    remedy string, seed bigint, split_fingerprint string, positive_weight double, best_step bigint,
    train_rows bigint, val_rows bigint, test_rows bigint, test_positives bigint, {TEST_METRICS_SCHEMA}"""

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Run:
    """A completed training run, with its settings and test metrics in ``record``.

    The run directory contains ``model`` and the tables ``scores``, ``learning_curve``, ``roc_curve``
    and ``pr_curve``.
    """

    folder: Location
    record: dict[str, Any]

    def table(self, name: str) -> DataFrame:
        return StoredTable(self.folder / name).read()


def train(
    workspace: Location,
    model_name: str = DEFAULT_MODEL,
    *,
    remedy: str = ImbalanceStrategy.OVERSAMPLE,
    seed: int = SEED,
    reach: SearchScope = EXACT,
    **overrides: Any,
) -> Run:
    """Train the named model on the workspace's feature matrix and split, and save it as a new run.

    ``overrides`` replace model settings. ``reach`` sets the scope of the nearest-neighbour search
    used for oversampling.
    """
    settings = model_settings(model_name, **overrides)
    remedy = ImbalanceStrategy(remedy)
    data = prepare_data(workspace, seed)
    return train_prepared(
        workspace, settings, data, data.for_fitting(remedy, reach), remedy
    )


def train_prepared(
    workspace: Location,
    settings: ModelSettings,
    data: PreparedData,
    fit_data: FitData,
    remedy: ImbalanceStrategy,
) -> Run:
    """Train a model on already prepared data, so that several models can share the preparation step."""
    run_id = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{settings.name}-{uuid.uuid4().hex[:8]}"
    run_dir = workspace / "runs" / run_id
    fit = fit_until_no_progress(settings, fit_data, data.seed)
    classifier = Classifier(settings, fit.parameters)
    curve_df = learning_curve(workspace.spark, fit).coalesce(1)
    metrics, *_ = run_in_parallel(
        workspace.spark,
        lambda: _score_and_evaluate_model(run_dir, classifier, data),
        lambda: RiskModel(data.preparation, classifier).save(run_dir / "model"),
        lambda: StoredTable(run_dir / "learning_curve").replace(curve_df),
    )
    record = {
        "run_id": run_id,
        "library_version": __version__,
        "model_name": settings.name,
        "settings": asdict(settings),
        "remedy": remedy,
        "seed": data.seed,
        "split_fingerprint": data.split_fingerprint,
        "positive_weight": fit_data.positive_weight,
        "best_step": fit.best_step,
        "train_rows": fit_data.counts.total,
        "val_rows": data.sizes[VAL].total,
        "test_rows": data.sizes[TEST].total,
        "test_positives": data.sizes[TEST].positives,
        **metrics,
    }
    (workspace / "records" / f"{run_id}.json").write_json(record)
    log.info("Finished run %s: %s", run_id, metrics)
    return Run(run_dir, record)


def _score_and_evaluate_model(
    run_dir: Location, classifier: Classifier, data: PreparedData
) -> dict[str, float | None]:
    scores_df = StoredTable(run_dir / "scores").replace(classifier.score(data.rows))
    thresholds_df = compute_test_thresholds(scores_df, data.preparation.layout.label)
    metrics, *_ = run_in_parallel(
        run_dir.spark,
        lambda: compute_test_metrics(thresholds_df),
        lambda: StoredTable(run_dir / "roc_curve").replace(roc_points(thresholds_df)),
        lambda: StoredTable(run_dir / "pr_curve").replace(
            precision_recall_points(thresholds_df)
        ),
    )
    return metrics


def compute_test_thresholds(scores_df: DataFrame, label_col: str = TARGET) -> DataFrame:
    """Return the counts at each score threshold for the test split."""
    return threshold_counts(
        scores_df.filter(f"split = '{TEST}'").withColumnRenamed(label_col, "label")
    )


def compute_test_metrics(thresholds_df: DataFrame) -> dict[str, float | None]:
    return dict(
        zip(
            TEST_METRICS,
            summarize_thresholds(
                thresholds_df, [], list(TEST_METRICS.values())
            ).first(),
        )
    )


def learning_curve(spark: SparkSession, fit: Fit) -> DataFrame:
    """Return the training and validation metrics for each step, with the best step flagged."""
    metrics_schema = ", ".join(f"{field.name} double" for field in fields(StepQuality))
    return create_local_df(
        spark,
        (
            (step, *astuple(metrics), step == fit.best_step)
            for step, metrics in enumerate(fit.curve)
        ),
        f"step bigint, {metrics_schema}, is_best boolean",
    )


def load_run_records(workspace: Location) -> DataFrame:
    """Load the settings and test metrics of every completed run in the workspace."""
    return workspace.spark.read.json((workspace / "records").uri, _RECORD_SCHEMA)


def train_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the boosted baseline on oversampled data and return every applicant's score."""
    return train(create_workspace(spark, data_dir), BoostedTrees.name).table("scores")


def train_neural_net(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the neural net on oversampled data and return every applicant's score."""
    return train(create_workspace(spark, data_dir), NeuralNet.name).table("scores")


def train_interaction_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the interaction model on oversampled data and return every applicant's score."""
    return train(create_workspace(spark, data_dir), InteractionModel.name).table(
        "scores"
    )


def train_class_weighted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the boosted baseline with an upweighted positive class instead of oversampling."""
    run = train(
        create_workspace(spark, data_dir),
        BoostedTrees.name,
        remedy=ImbalanceStrategy.CLASS_WEIGHT,
    )
    weight_expr = f"{literal(run.record['positive_weight'])} AS positive_weight"
    return run.table("scores").selectExpr(
        APPLICANT_KEY, TARGET, "split", weight_expr, "score"
    )


def train_and_compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train every model type on the same feature matrix and split, and compare their test metrics."""
    workspace = create_workspace(spark, data_dir)
    data = prepare_data(workspace)
    fit_data = data.for_fitting(ImbalanceStrategy.OVERSAMPLE)
    # Train sequentially, because each fit caches the full dataset and holds its own intermediate results.
    for name in MODELS:
        train_prepared(
            workspace,
            model_settings(name),
            data,
            fit_data,
            ImbalanceStrategy.OVERSAMPLE,
        )
    return load_run_records(workspace).select(
        "model_name",
        "train_rows",
        "val_rows",
        "test_rows",
        "test_positives",
        *TEST_METRICS,
    )


def boosting_learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the boosted trees and return the training and validation AUC for each boosting round."""
    data = prepare_data(create_workspace(spark, data_dir))
    fit = fit_until_no_progress(BoostedTrees(), data.for_fitting(), data.seed)
    return learning_curve(spark, fit).select("step", "train_auc", "val_auc", "is_best")


def neural_learning_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the neural net and interaction model and return their losses and validation metrics per epoch."""
    data = prepare_data(create_workspace(spark, data_dir))
    fit_data = data.for_fitting()

    def compute_curve(settings: ModelSettings) -> DataFrame:
        fit = fit_until_no_progress(settings, fit_data, data.seed)
        return learning_curve(spark, fit).selectExpr(
            f"{literal(settings.name)} AS model_name",
            *("step", "train_loss", "val_loss", "val_auc", "val_accuracy", "is_best"),
        )

    return union_all(
        run_in_parallel(
            spark,
            lambda: compute_curve(NeuralNet()),
            lambda: compute_curve(InteractionModel()),
        )
    )
