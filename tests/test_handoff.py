"""Tests for custom ID and label column names and flat CSV feature matrices. The CSV contents are synthetic."""

import json

import numpy as np
import pyarrow.parquet as pq
import pytest

from loanloom import cli
from loanloom.plans.matrix import INPUT_TABLES, FeatureMatrix
from loanloom.plans.matrix_sql import FEATURE_MATRIX
from loanloom.sources.store import StoredTable
from tests.support import assert_matches_sql


def test_cli_supports_custom_id_and_label_columns(data_root, folder, tmp_path, capsys):
    column_mapping = {"sk_id_curr": "Client No.", "target": "label"}
    for name in (*INPUT_TABLES, "application_new"):
        table = pq.read_table(data_root / "sf0.001" / f"{name}.parquet")
        renamed = table.rename_columns(
            [column_mapping.get(column, column) for column in table.column_names]
        )
        pq.write_table(renamed, tmp_path / f"{name}.parquet")
    work_dir, csv_work_dir, export_dir, scores_dir = (
        (folder / name).uri for name in ("ours", "theirs", "csv", "scores")
    )
    fast_train_args = ["--set", "max_steps=2", "--set", "depth=2"]

    cli.main(
        [
            "preprocess",
            folder.uri,
            work_dir,
            "--id-column",
            "Client No.",
            "--label-column",
            "label",
        ]
    )
    packed_df = FeatureMatrix.read(folder / "ours" / "matrix").packed()
    assert packed_df.columns[:2] == ["client no.", "label"]
    assert_matches_sql(
        packed_df.toDF(*column_mapping, *packed_df.columns[2:]),
        FEATURE_MATRIX,
        str(data_root / "sf0.001"),
    )

    cli.main(["train", work_dir, *fast_train_args])
    run_record = json.loads(capsys.readouterr().out)
    cli.main(["score", run_record["model"], folder.uri, scores_dir])
    assert (
        StoredTable(folder / "scores").read().select("`client no.`").distinct().count()
        == 30
    )

    column_args = ["--id-column", "id", "--label-column", "bad"]
    cli.main(["export", work_dir, export_dir, *column_args])
    cli.main(
        [
            "train",
            csv_work_dir,
            "--csv",
            export_dir,
            *column_args,
            "--remedy",
            "none",
            *fast_train_args,
        ]
    )
    assert (
        json.loads(capsys.readouterr().out)["split_fingerprint"]
        == run_record["split_fingerprint"]
    )
