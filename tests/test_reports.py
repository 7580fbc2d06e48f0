"""Tests for the reports, using a synthetic four-applicant dataset small enough to verify by hand."""

from datetime import datetime
from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from loanloom.plans import audits
from loanloom.plans.evaluation import flag_new_applicants, score_calibration
from loanloom.plans.profiling import class_balance_by_category
from loanloom.sources.tables import TABLES
from tests.support import INF, NAN, assert_rows_equal, collect_rows, started_together

MONDAY = datetime(2024, 1, 1)
TUESDAY = datetime(2024, 1, 2)

# Applicants 1 to 4 are labelled, 5 and 6 are new, and 9 is in neither application table. Omitted columns are null.
SAMPLE_TABLES = {
    "application_train": {
        "sk_id_curr": [1, 2, 3, 4],
        "target": [1, 0, 1, 0],
        "amt_credit": [10.0, NAN, None, INF],
        "home": ["flat", "flat", None, "boat"],
    },
    "application_new": {"sk_id_curr": [5, 6]},
    "bureau": {
        "sk_id_bureau": [11, 12, 13, 14, 15],
        "sk_id_curr": [1, 1, 5, 9, None],
        "credit_active": ["Active", "active", "Active", None, None],
    },
    "bureau_balance": {
        "sk_id_bureau": [11, 11, 12, 13, 15, 99],
        "status": ["C", "C", "C", "C", "C", "X"],
    },
    "previous_application": {
        "sk_id_prev": [21, 21, 22],
        "sk_id_curr": [2, 2, 3],
        "amt_credit": [5.0, 5.0, None],
    },
    "credit_card_balance": {"sk_id_curr": []},
    "pos_cash_balance": {"sk_id_curr": [9]},
    "installments_payments": {
        "sk_id_curr": [1, 4],
        "amt_instalment": [0.0, 4.0],
        "amt_payment": [3.0, 2.0],
    },
    "model_scores": {
        "sk_id_curr": [1, 2, 3, 4, 4, 9, 5, 5, 6, 6],
        "model_name": ["m"] * 10,
        "score": [1.0, 0.9, 0.35, 0.3, -1.0, 0.5, 0.9, 0.2, 0.35, NAN],
        "scored_at": [*[MONDAY] * 7, TUESDAY, MONDAY, TUESDAY],
    },
}
REPORTS = [
    audits.audit_history_keys,
    audits.matrix_stage_shapes,
    audits.matrix_column_catalog,
    audits.matrix_gap_report,
    flag_new_applicants,
    score_calibration,
    class_balance_by_category,
]


@pytest.fixture(scope="module")
def report(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("lender")
    arrow_types = {
        "bigint": pa.int64(),
        "double": pa.float64(),
        "string": pa.string(),
        "timestamp_ntz": pa.timestamp("us"),
    }
    for name, sample in SAMPLE_TABLES.items():
        nulls = [None] * len(next(iter(sample.values())))
        required = {
            col: pa.array(sample.get(col, nulls), arrow_types[sql_type])
            for col, sql_type in TABLES[name].columns.items()
        }
        pq.write_table(pa.table(sample | required), data_dir / f"{name}.parquet")

    def run_report(job) -> list[tuple]:
        return collect_rows(job(spark, str(data_dir)))

    with started_together(
        {job: partial(run_report, job) for job in REPORTS}
    ) as futures:
        yield lambda job: futures[job].result()


def test_key_audit_maps_history_rows_to_applicants(report):
    assert_rows_equal(
        report(audits.audit_history_keys),
        [
            # Total rows; rows with a null, training, new or unknown applicant; duplicates; applicants with no rows.
            ("bureau", 5, 1, 2, 1, 1, 0, 3),
            ("bureau_balance", 6, 2, 3, 1, 0, 1, 3),
            ("previous_application", 3, 0, 3, 0, 0, 1, 2),
            ("credit_card_balance", 0, 0, 0, 0, 0, 0, 4),
            ("pos_cash_balance", 1, 0, 0, 0, 1, 0, 4),
            ("installments_payments", 2, 0, 2, 0, 0, 0, 2),
        ],
    )


def test_each_join_adds_columns_but_no_rows(report):
    assert sorted(report(audits.matrix_stage_shapes)) == [
        (0, "application_train", 4, 4, 4, 4, 4),
        (1, "bureau", 3, 1, 8 + 2, 14, 4),
        (2, "previous_application", 2, 2, 7, 21, 4),
        (3, "credit_card_balance", 0, 0, 13, 34, 4),
        (4, "pos_cash_balance", 1, 0, 7, 41, 4),
        (5, "installments_payments", 2, 2, 6, 47, 4),
        (6, "bureau_balance", 2, 1, 1 + 2, 50, 4),
    ]


def test_column_catalog_reports_name_collisions_and_roles(report):
    columns = report(audits.matrix_column_catalog)
    assert len(columns) == 50 and {row[2] for row in columns if row[3]} == {
        "Active",
        "active",
    }
    assert set(columns) >= {
        ("application_train", "target", "target", False, "label"),
        ("application_train", "home", "home", False, "categorical"),
        ("application_train", "amt_credit", "amt_credit_x", False, "continuous"),
        ("previous_application", "amt_credit", "amt_credit_y", False, "continuous"),
        ("bureau_balance.status", "X", "X", False, "continuous"),
    }


def test_counts_missing_and_infinite_values_per_feature(report):
    assert set(report(audits.matrix_gap_report)) >= {
        ("amt_credit_x", 2, 1, 0.75),
        ("home", 1, 0, 0.25),
        ("amt_credit_y", 3, 0, 0.75),
        ("amt_credit_sum", 3, 0, 0.75),
        ("payment_ratio", 2, 1, 0.75),
        ("cc_count", 4, 0, 1.0),
    }


def test_latest_valid_score_is_compared_with_best_f1_threshold(report):
    # A threshold of 0.35 gives two true positives and one false positive (F1 = 0.8); no other threshold beats 0.67.
    assert_rows_equal(
        report(flag_new_applicants),
        [("m", 5, 0.2, 0.35, False), ("m", 6, 0.35, 0.35, True)],
    )


def test_calibration_uses_ten_equal_width_score_bins(report):
    assert_rows_equal(
        report(score_calibration),
        [
            ("m", 3, 2, 1, 0.325, (0.65**2 + 0.3**2) / 2, 0.5),
            ("m", 9, 2, 1, 0.95, 0.9**2 / 2, 0.5),
        ],
    )


def test_class_balance_imputes_null_category_with_mode(report):
    expected = [("home", "flat", 2, 1, 2 / 3, 0.5), ("home", "boat", 0, 1, 0.0, None)]
    assert_rows_equal(report(class_balance_by_category), expected)
