"""End-to-end tests for the training jobs."""

import json
import re
from collections import Counter
from functools import partial

import numpy as np
import pyarrow.parquet as pq
import pytest

from loanloom import cli
from loanloom.operators.classes import ClassCounts
from loanloom.plans import experiments, training
from loanloom.plans.encoding_sql import ENCODED_NEW_APPLICATIONS
from loanloom.plans.preparation import (
    create_workspace,
    prepare_data,
    prepare_training_data,
)
from loanloom.plans.restart import resume_training_run
from loanloom.plans.scoring import score_applications, score_new_applications
from loanloom.sources.store import StoredTable
from loanloom.streaming.scores import stream_score_applications
from tests.support import (
    pairwise_auc,
    get_executed_plan,
    collect_rows,
    started_together,
)

# Class counts for the training split of the smallest dataset (200 applicants, 16 positives).
TRAINING_CLASS_COUNTS = ClassCounts(negatives=128, positives=12)


@pytest.fixture(scope="module")
def large_result_of(spark, data_root):
    """Run jobs concurrently on a dataset large enough to assess model quality and yield a result getter."""
    jobs = (
        training.train_class_weighted_trees,
        stream_score_applications,
        experiments.compare_imbalance_remedies,
        score_new_applications,
    )
    with started_together(
        {job: partial(job, spark, str(data_root / "sf0.1")) for job in jobs}
    ) as futures:
        yield lambda job: futures[job].result()


@pytest.fixture(scope="module")
def workspace(spark, rough_dir):
    return create_workspace(spark, rough_dir)


@pytest.fixture(scope="module")
def run(workspace):
    return training.train(workspace, remedy="class_weight", max_steps=8, depth=3)


def test_reading_training_minority_class_prunes_partitions_and_columns(workspace):
    minority_df = (
        prepare_data(workspace)
        .of_split("train")
        .where("target = 1")
        .select("continuous")
    )
    assert re.search(
        r"PartitionFilters: \[.*split#\d+ = train.*target#\d+L = 1",
        get_executed_plan(minority_df),
    )
    assert "ReadSchema: struct<continuous:array<double>>" in get_executed_plan(
        minority_df
    )


def test_run_records_settings_curves_and_correct_test_metrics(workspace, run):
    scores_df = run.table("scores")
    labels, probabilities = zip(
        *collect_rows(scores_df.where("split = 'test'").select("target", "score"))
    )
    record = (
        training.load_run_records(workspace)
        .where(f"run_id = '{run.record['run_id']}'")
        .first()
    )

    assert record.test_auc == pytest.approx(pairwise_auc(labels, probabilities))
    assert record.test_brier == pytest.approx(
        np.square(np.subtract(probabilities, labels)).mean()
    )
    assert (record.settings["depth"], record.positive_weight) == (
        "3",
        TRAINING_CLASS_COUNTS.positive_weight,
    )
    assert collect_rows(
        run.table("learning_curve").where("is_best").select("step")
    ) == [(record.best_step,)]
    assert run.table("pr_curve").count() == len(set(probabilities)) + 1
    assert {(0, 0), (28, 2)} <= set(
        collect_rows(run.table("roc_curve").select("fp", "tp"))
    )


def test_cli_trains_lists_runs_and_scores_in_existing_workspace(
    rough_dir, workspace, run, folder, capsys
):
    options = ["--model", "neural_net", "--remedy", "none", "--seed", "7"]
    cli.main(
        [
            "train",
            workspace.uri,
            *options,
            "--set",
            "max_steps=2",
            "--set",
            "hidden_sizes=[4]",
        ]
    )
    record = json.loads(capsys.readouterr().out)
    assert record["split_fingerprint"] == run.record["split_fingerprint"]

    cli.main(["runs", workspace.uri])
    runs_output = capsys.readouterr().out
    assert record["run_id"] in runs_output and run.record["run_id"] in runs_output

    cli.main(["score", record["model"], rough_dir, folder.uri])
    assert StoredTable(folder).read().where("score BETWEEN 0 AND 1").count() == 30


def test_training_and_scoring_errors_name_missing_upstream_job(rough_dir, folder):
    with pytest.raises(FileNotFoundError, match="preprocess job"):
        prepare_data(folder)
    with pytest.raises(FileNotFoundError, match="train job"):
        score_applications(folder / "model", rough_dir, folder / "scores")


def assert_early_stopped(
    curve: list, metric: str, patience: int, max_steps: int
) -> None:
    best_step = int(np.argmax([row[metric] for row in curve]))
    assert [row.step for row in curve] == list(
        range(min(best_step + patience + 1, max_steps))
    )
    assert [row.step for row in curve if row.is_best] == [best_step]


@pytest.mark.parametrize(
    "job", [score_new_applications, stream_score_applications], ids=["batch", "stream"]
)
def test_predicted_risk_is_negatively_correlated_with_external_score(
    large_result_of, data_root, job
):
    applications_pdf = pq.read_table(
        data_root / "sf0.1" / "application_new.parquet"
    ).to_pandas()
    scored_pdf = (
        large_result_of(job).toPandas().merge(applications_pdf, on="sk_id_curr")
    )
    assert (
        len(scored_pdf) == len(applications_pdf)
        and scored_pdf["score"].corr(scored_pdf["ext_score_2"]) < -0.2
    )


def test_class_weighted_model_meets_auc_threshold_and_overpredicts_positive_rate(
    large_result_of,
):
    rows = large_result_of(training.train_class_weighted_trees).collect()
    assert Counter(row.split for row in rows) == {
        "train": 14_000,
        "val": 3_000,
        "test": 3_000,
    }
    assert (
        pairwise_auc(
            *zip(*((row.target, row.score) for row in rows if row.split == "test"))
        )
        >= 0.70
    )
    assert np.mean([row.score for row in rows]) > np.mean([row.target for row in rows])


def test_all_imbalance_strategies_meet_auc_threshold_on_test_set(large_result_of):
    trials = large_result_of(experiments.compare_imbalance_remedies).collect()
    assert len(trials) == 4 and min(trial.test_auc for trial in trials) >= 0.70
