import csv
import io
import logging
from collections import Counter, defaultdict
from contextlib import suppress
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from loanloom.functions.columns import find_ambiguous_names
from loanloom.plans.history import ROLLUPS
from loanloom.plans.layout import MatrixLayout
from loanloom.plans.matrix import (
    INPUT_TABLES,
    FeatureMatrix,
    build_feature_matrix,
    feature_matrix_from_deliveries,
    load_inputs,
    preprocess,
)
from loanloom.plans.matrix_sql import FEATURE_MATRIX
from loanloom.plans.profiling import history_feature_separation
from loanloom.sources.csv_fields import MISSING_TOKENS
from loanloom.sources.tables import TABLES, load_table
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    pairwise_auc,
    get_executed_plan,
    collect_rows,
)


def export_as_csv(source_dir: Path, target_dir: Path) -> None:
    """Write each input table as CSV in its own encoding, with upper-case names and history columns reversed."""
    target_dir.mkdir()
    for name in INPUT_TABLES:
        table = pq.read_table(source_dir / f"{name}.parquet")
        columns = table.column_names[:: -1 if name in ROLLUPS else 1]
        with open(
            target_dir / f"{name.upper()}.csv",
            "w",
            newline="",
            encoding=TABLES[name].encoding,
        ) as file:
            writer = csv.writer(file)
            writer.writerow(column.upper() for column in columns)
            writer.writerows(
                [row[column] for column in columns] for row in table.to_pylist()
            )


def test_csv_inputs_match_parquet_and_rerun_overwrites_matrix(
    data_root, folder, tmp_path, caplog
):
    export_as_csv(data_root / "sf0.001", tmp_path / "csv")
    preprocess(str(data_root / "sf0.01"), folder / "matrix")
    with caplog.at_level(logging.INFO, "loanloom"):
        preprocess(str(tmp_path / "csv"), folder / "matrix")

    matrix = FeatureMatrix.read(folder / "matrix")
    assert_matches_sql(matrix.packed(), FEATURE_MATRIX, str(data_root / "sf0.001"))
    columns = matrix.rows.columns
    assert len(columns) == 164 + sum(map(len, matrix.layout.categories.values()))
    assert (
        not find_ambiguous_names(columns)
        and "array" not in matrix.rows.schema.simpleString()
    )
    assert {"amt_credit_x", "amt_credit_y", "sk_dpd_max_x", "sk_dpd_max_y"} <= set(
        columns
    )
    assert sum(": 200 rows" in message for message in caplog.messages) == 7
    assert caplog.messages[-1].endswith(f"{len(columns)} columns")


@pytest.mark.parametrize(
    "emptied", [list(ROLLUPS), INPUT_TABLES], ids=["no history", "nothing at all"]
)
def test_preprocess_handles_empty_inputs(data_root, folder, tmp_path, emptied):
    for name in INPUT_TABLES:
        table = pq.read_table(data_root / "sf0.001" / f"{name}.parquet")
        pq.write_table(
            table[:0] if name in emptied else table, tmp_path / f"{name}.parquet"
        )
    matrix = preprocess(str(tmp_path), folder / "matrix")
    assert_matches_sql(matrix.packed(), FEATURE_MATRIX, str(tmp_path))


def parse_reference_column(
    texts: list[str | None], declared_type: str | None
) -> pa.Array:
    """Parse a column without Spark, using the declared type or else the first type that fits all values."""
    boolean_parser = (lambda text: ["false", "true"].index(text.lower()), pa.int64())
    parsers_by_type = {
        "bigint": [(lambda text: int(text.removesuffix(".0")), pa.int64())],
        "double": [(float, pa.float64())],
        "string": [],
        None: [(int, pa.int64()), (float, pa.float64()), boolean_parser],
    }
    texts = [None if text in MISSING_TOKENS else text for text in texts]
    for parse, arrow_type in parsers_by_type[
        declared_type if declared_type or any(texts) else "double"
    ]:
        with suppress(ValueError):
            return pa.array([text and parse(text) for text in texts], arrow_type)
    return pa.array(texts, pa.string())


def test_matrix_from_csv_payloads_matches_reference_reader(spark, data_root, tmp_path):
    records_by_feed = defaultdict(list)
    for file in pq.read_table(data_root / "sf0.01" / "input_files.parquet").to_pylist():
        text = (
            file["payload"]
            .decode(TABLES[file["feed"]].encoding)
            .removeprefix("\N{BYTE ORDER MARK}")
        )
        for record in csv.DictReader(io.StringIO(text.lstrip("\r\n"), newline="")):
            records_by_feed[file["feed"]].append(
                {name.lower(): field for name, field in record.items()}
            )
    for name, rows in records_by_feed.items():
        columns = {
            col: parse_reference_column(
                [row[col] for row in rows], TABLES[name].columns.get(col)
            )
            for col in rows[0]
        }
        pq.write_table(pa.table(columns), tmp_path / f"{name}.parquet")

    expected = collect_rows(build_feature_matrix(spark, str(tmp_path)))
    assert_rows_equal(
        feature_matrix_from_deliveries(spark, str(data_root / "sf0.01")), expected
    )
    assert len(expected) == len(records_by_feed["application_train"])


def test_matrix_with_wrong_row_count_is_not_committed(data_root, folder, monkeypatch):
    monkeypatch.setattr(
        MatrixLayout,
        "assemble",
        lambda _, applications, features: applications.limit(3),
    )
    with pytest.raises(RuntimeError, match="has 3 rows, not 200"):
        preprocess(str(data_root / "sf0.001"), folder / "matrix")
    with pytest.raises(FileNotFoundError):
        FeatureMatrix.read(folder / "matrix")


def test_history_feature_auc_treats_missing_history_as_zero(spark, data_root):
    source_dir = data_root / "sf0.001"
    report = {
        row.column_name: row
        for row in history_feature_separation(spark, str(source_dir)).collect()
    }
    applications = pq.read_table(source_dir / "application_train.parquet").to_pydict()
    credit_counts = Counter(
        pq.read_table(source_dir / "bureau.parquet")["sk_id_curr"].to_pylist()
    )

    expected = pairwise_auc(
        applications["target"],
        (credit_counts[key] for key in applications["sk_id_curr"]),
    )
    assert report["bureau_count"].auc == pytest.approx(expected)
    assert "amt_credit_y" in report and not {"amt_credit_x", "cnt_enquiry_6"} & set(
        report
    )


def test_feature_joins_add_only_one_shuffle_for_applications(
    spark, rough_dir, as_on_a_cluster
):
    applications_df, history = load_inputs(spark, rough_dir)
    layout = MatrixLayout.fit(applications_df, history)
    plan = get_executed_plan(
        layout.assemble(applications_df, history.all_features(layout.rollups))
    )
    # One shuffle per table on the applicant ID, plus two on the credit ID to map bureau_balance rows to applicants.
    assert plan.count("Exchange hashpartitioning(sk_id_curr") == 7
    assert plan.count("Exchange") == 9


def test_missing_input_column_or_matrix_raises_descriptive_error(spark, folder):
    with pytest.raises(FileNotFoundError, match="Input application_train is absent"):
        preprocess(folder.uri, folder / "matrix")
    (folder / "bureau_balance.csv").write_bytes(b"SK_ID_BUREAU\n1\n")
    with pytest.raises(ValueError, match="lacks the columns months_balance, status"):
        load_table(spark, folder.uri, "bureau_balance")
    with pytest.raises(FileNotFoundError, match="Run the preprocess job"):
        FeatureMatrix.read(folder / "matrix")
