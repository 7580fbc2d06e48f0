"""Score applications as they arrive and monitor daily quality metrics for logged scores."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.streaming import DataStreamWriter

from loanloom.functions.expressions import exprs
from loanloom.operators.joins import can_broadcast_keys, hint_shuffle_unless_tiny
from loanloom.operators.metrics import evaluate
from loanloom.plans.evaluation import join_scores_with_labels
from loanloom.plans.history import ROLLUPS, History
from loanloom.plans.layout import MatrixLayout
from loanloom.plans.matrix import FeatureMatrix, load_new_applications
from loanloom.plans.preparation import create_workspace
from loanloom.plans.risk_model import RiskModel
from loanloom.plans.scoring import fit_and_save
from loanloom.plans.training import COMPACT_TREES
from loanloom.runtime import run_in_parallel, new_scratch_location
from loanloom.sources.files import Location
from loanloom.sources.store import StoredTable
from loanloom.sources.tables import APPLICANT_KEY, load_tables
from loanloom.streaming.backfill import backfill
from loanloom.streaming.sinks import write_exactly_once


def write_history_features(
    history: History, layout: MatrixLayout, features_dir: Location
) -> None:
    """Materialize the six feature tables so that scoring does not have to re-aggregate the history."""

    def write_table(name: str) -> None:
        StoredTable(features_dir / name).replace(
            history.features(name, layout.rollups[name])
        )

    run_in_parallel(
        features_dir.spark, *(partial(write_table, name) for name in ROLLUPS)
    )


def read_history_features(features_dir: Location) -> list[DataFrame]:
    return [StoredTable(features_dir / name).read() for name in ROLLUPS]


def score_application_stream(
    application_stream: DataFrame,
    model_dir: Location,
    features_dir: Location,
    output: Location,
) -> DataStreamWriter:
    """Score each micro-batch with the saved model and the history features stored at that time."""
    model = RiskModel.load(model_dir)

    def score_batch(batch_df: DataFrame) -> DataFrame:
        feature_dfs, keys_df = read_history_features(features_dir), batch_df.select(
            APPLICANT_KEY
        )
        if can_broadcast_keys(keys_df):
            # Filter each feature table to the batch's keys so a small batch does not shuffle the whole table.
            feature_dfs = [
                df.join(broadcast(keys_df), APPLICANT_KEY, "left_semi")
                for df in feature_dfs
            ]
        return model.score(batch_df, feature_dfs)

    return write_exactly_once(application_stream, score_batch, output)


def track_daily_quality(
    score_stream: DataFrame, labels_df: DataFrame, output: Location
) -> DataStreamWriter:
    """Incrementally update each model's daily metrics. Late scores count toward their event date.

    Each micro-batch is joined separately, so a skewed applicant key is split in the batch where it is hot.
    """
    group_cols = ["model_name", "score_date"]
    count_cols = ["case_count", "positives"]
    mean_cols = ["mean_score", "brier", "accuracy"]
    merge_exprs = [f"sum({name}) AS {name}" for name in count_cols]
    merge_exprs += [
        f"sum({name} * case_count) / sum(case_count) AS {name}" for name in mean_cols
    ]

    def compute_updated_metrics(batch_df: DataFrame) -> DataFrame:
        labelled_df = join_scores_with_labels(batch_df, labels_df).selectExpr(
            "*", "date(scored_at) AS score_date"
        )
        metrics_df = evaluate(labelled_df, group_cols, [*count_cols, *mean_cols])
        table = StoredTable(output)
        if not table.exists():
            return metrics_df
        combined_df = metrics_df.selectExpr("*", "true AS is_new").unionByName(
            table.read(), allowMissingColumns=True
        )
        return (
            combined_df.groupBy(group_cols)
            .agg(*exprs(*merge_exprs, "any(is_new) AS is_new"))
            .filter("is_new")
            .drop("is_new")
        )

    return write_exactly_once(
        score_stream, compute_updated_metrics, output, key=group_cols
    )


def stream_score_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream new applications through a saved model and return the streaming and batch score for each."""
    workspace = create_workspace(spark, data_dir)
    model_dir, features_dir, scores_dir = (
        workspace / name for name in ("model", "features", "new_scores")
    )
    layout = FeatureMatrix.read(workspace / "matrix").layout
    run_in_parallel(
        spark,
        lambda: fit_and_save(workspace, COMPACT_TREES, model_dir),
        lambda: write_history_features(
            History.load(spark, data_dir), layout, features_dir
        ),
    )

    applications_df = load_new_applications(spark, data_dir, layout)
    backfill(
        applications_df,
        workspace,
        lambda stream: score_application_stream(
            stream, model_dir, features_dir, scores_dir
        ),
    )
    batch_scores_df = RiskModel.load(model_dir).score(
        applications_df, read_history_features(features_dir)
    )
    stream_scores_df = hint_shuffle_unless_tiny(
        StoredTable(scores_dir).read().select(APPLICANT_KEY, "score")
    )
    return stream_scores_df.join(
        batch_scores_df.selectExpr(APPLICANT_KEY, "score AS batch_score"), APPLICANT_KEY
    )


def stream_daily_score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the score log, with restarts, and return each model's stored daily metrics."""
    work_dir = new_scratch_location(spark, "score-stream")
    scores_df, labels_df = load_tables(
        spark, data_dir, "model_scores", "application_train"
    ).values()
    output = work_dir / "quality"
    backfill(
        scores_df,
        work_dir,
        lambda stream: track_daily_quality(stream, labels_df, output),
    )
    return StoredTable(output).read()
