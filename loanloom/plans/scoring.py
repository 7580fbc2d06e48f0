"""Standalone batch scoring of new applications with a saved model."""

from pyspark.sql import DataFrame, SparkSession

from loanloom.models.base import ModelSettings, fit_until_no_progress
from loanloom.models.classifier import Classifier
from loanloom.plans.history import History
from loanloom.plans.matrix import load_new_applications
from loanloom.plans.preparation import create_workspace, prepare_data
from loanloom.plans.risk_model import RiskModel
from loanloom.plans.training import COMPACT_TREES
from loanloom.sources.files import Location
from loanloom.sources.store import StoredTable
from loanloom.sources.tables import InputConventions, load_tables


def fit_and_save(
    workspace: Location, settings: ModelSettings, model_dir: Location
) -> None:
    """Fit on the workspace's oversampled training set and save the model, without evaluating it."""
    data = prepare_data(workspace)
    fit_result = fit_until_no_progress(settings, data.for_fitting(), data.seed)
    RiskModel(data.preparation, Classifier(settings, fit_result.parameters)).save(
        model_dir
    )


def score_applications(
    model_dir: Location, data_dir: str, output: Location, multiline: bool = False
) -> DataFrame:
    """Score ``application_new`` using its history features and overwrite the scores at ``output``.

    Nothing is refitted: the schema, counted categories, fill values and category codes come from the saved model.
    """
    model = RiskModel.load(model_dir)
    spark = model_dir.spark
    layout = model.preparation.layout
    applications = load_new_applications(spark, data_dir, layout)
    conventions = InputConventions(layout.key, layout.label, multiline)
    history = History(
        load_tables(spark, data_dir, *layout.rollups, conventions=conventions)
    )
    features = history.focused_on(applications, layout.key).all_features(layout.rollups)
    return StoredTable(output).replace(model.score(applications, features))


def score_new_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a boosted trees model, then reload it to score the new applications."""
    workspace = create_workspace(spark, data_dir)
    fit_and_save(workspace, COMPACT_TREES, workspace / "model")
    return score_applications(workspace / "model", data_dir, workspace / "new_scores")
