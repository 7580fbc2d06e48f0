"""Resumable end-to-end pipeline from raw tables to a saved model."""

from collections.abc import Iterator
from dataclasses import asdict
from itertools import islice
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from loanloom.functions.frames import create_local_df
from loanloom.models.base import ModelSettings
from loanloom.operators.splitting import TEST, get_or_create_split
from loanloom.plans.matrix import FeatureMatrix, preprocess
from loanloom.plans.preparation import ImbalanceStrategy
from loanloom.plans.sampling import SEED
from loanloom.plans.training import COMPACT_TREES, train
from loanloom.runtime import new_scratch_location
from loanloom.sources.files import Location
from loanloom.sources.store import StoredTable


class StageResult(NamedTuple):
    """The result of a completed stage. ``row_count`` is computed from the stage's stored output."""

    name: str
    reused: bool
    row_count: int
    split_fingerprint: str | None


def run_stages(
    workspace: Location,
    data_dir: str | None,
    settings: ModelSettings,
    strategy: ImbalanceStrategy = ImbalanceStrategy.OVERSAMPLE,
    seed: int = SEED,
) -> Iterator[StageResult]:
    """Store the matrix, the split and a trained model, yielding a result after each stage.

    A committed matrix or split in the workspace is reused, and ``data_dir`` is only needed to
    build the matrix. Partially written output has no manifest, so it is rebuilt.
    """
    has_matrix = StoredTable(workspace / "matrix").exists()
    if not has_matrix and data_dir is not None:
        preprocess(data_dir, workspace / "matrix")
    matrix = FeatureMatrix.read(workspace / "matrix")
    yield StageResult("matrix", has_matrix, matrix.rows.count(), None)

    split = get_or_create_split(
        matrix.rows, matrix.layout.key, matrix.layout.label, workspace / "split", seed
    )
    yield StageResult(
        "split", split.reused, split.assignments.count(), split.fingerprint
    )

    run = train(
        workspace, settings.name, remedy=strategy, seed=seed, **asdict(settings)
    )
    test_row_count = run.table("scores").filter(f"split = '{TEST}'").count()
    yield StageResult("model", False, test_row_count, run.record["split_fingerprint"])


def resume_training_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a run after the split stage, resume it using only the workspace, and return the stage results."""
    workspace = new_scratch_location(spark, "workspace")
    attempts = (
        islice(
            run_stages(
                workspace, data_dir, COMPACT_TREES, ImbalanceStrategy.CLASS_WEIGHT
            ),
            2,
        ),
        run_stages(workspace, None, COMPACT_TREES, ImbalanceStrategy.CLASS_WEIGHT),
    )
    return create_local_df(
        spark,
        (
            (attempt, *stage)
            for attempt, stages in enumerate(attempts, start=1)
            for stage in stages
        ),
        "attempt bigint, stage string, reused boolean, row_count bigint, fingerprint string",
    )
