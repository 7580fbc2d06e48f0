from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from loanloom.functions.frames import create_local_df
from loanloom.operators.classes import ClassCounts, validate_labelled_rows
from loanloom.operators.splitting import (
    SplitMismatchError,
    get_or_create_split,
    compute_split_sizes,
    filter_by_split,
)
from loanloom.plans.sampling import (
    held_out_applications,
    stratified_split,
    write_splits,
)
from loanloom.sources.store import StoredTable
from tests.support import assert_rows_equal, collect_rows


def create_applicants_df(spark, row_count=1_000, partitions=3):
    df = spark.range(0, row_count, 1, partitions)
    return df.selectExpr("id AS sk_id_curr", "bigint(id % 25 < 2) AS target")


def get_applicant_split(df, location, seed=42):
    return get_or_create_split(df, "sk_id_curr", "target", location, seed)


@given(st.integers(0, 10**12), st.integers(0, 10**12))
def test_split_sizes_follow_largest_remainder_method(negatives, positives):
    remaining = [negatives, positives]
    sizes = compute_split_sizes(ClassCounts(negatives, positives))
    for split_name, denominator in (("test", 20), ("val", 17)):
        total = sum(remaining)
        quota = -(-3 * total // denominator)
        shares, remainders = zip(
            *(divmod(quota * count, total or 1) for count in remaining)
        )
        shares = list(shares)
        shares[remainders[1] > remainders[0]] += quota - sum(shares)
        assert sizes[split_name] == ClassCounts(*shares)
        remaining = [count - share for count, share in zip(remaining, shares)]
    assert sizes["train"] == ClassCounts(*remaining) and min(remaining) >= 0


def test_split_is_exactly_stratified_random_and_independent_of_row_order(spark, folder):
    split = get_applicant_split(create_applicants_df(spark), folder / "a")
    split_by_id = dict(collect_rows(split.assignments))
    assert Counter(split_by_id.values()) == {"train": 700, "val": 150, "test": 150}
    assert Counter(split_by_id[key] for key in split_by_id if key % 25 < 2) == {
        "train": 56,
        "val": 12,
        "test": 12,
    }
    assert (
        abs(
            np.corrcoef(
                list(split_by_id), [name == "test" for name in split_by_id.values()]
            )[0, 1]
        )
        < 0.1
    )
    assert (
        filter_by_split(
            create_applicants_df(spark), split.assignments, "sk_id_curr", "val"
        ).count()
        == 150
    )

    reordered_df = create_applicants_df(spark, partitions=7).orderBy(
        "sk_id_curr", ascending=False
    )
    assert (
        get_applicant_split(reordered_df, folder / "b").fingerprint == split.fingerprint
    )
    assert (
        get_applicant_split(reordered_df, folder / "c", seed=7).fingerprint
        != split.fingerprint
    )


def test_stored_split_is_reused_only_if_fingerprint_matches_and_all_rows_are_covered(
    spark, folder
):
    first_split = get_applicant_split(create_applicants_df(spark), folder)
    second_split = get_applicant_split(create_applicants_df(spark), folder, seed=7)
    assert (first_split.reused, second_split.reused, second_split.fingerprint) == (
        False,
        True,
        first_split.fingerprint,
    )
    assert_rows_equal(second_split.assignments, collect_rows(first_split.assignments))

    with pytest.raises(SplitMismatchError, match="does not cover 5 rows"):
        get_applicant_split(create_applicants_df(spark, 1_005), folder)

    corrupted_df = first_split.assignments.replace("val", "train")
    StoredTable(folder).replace(corrupted_df, {"fingerprint": first_split.fingerprint})
    with pytest.raises(SplitMismatchError, match="fails its fingerprint"):
        get_applicant_split(create_applicants_df(spark), folder)


@pytest.mark.parametrize(
    ("row", "complaint"),
    [
        ((None, 0), "null"),
        ((1, 0), "repeated"),
        ((2, 2), "neither"),
        ((2, None), "neither"),
    ],
)
def test_rejects_invalid_ids_and_labels(spark, row, complaint):
    with pytest.raises(ValueError, match=complaint):
        validate_labelled_rows(
            create_local_df(spark, [(1, 1), row], "id bigint, label bigint"),
            "id",
            "label",
        )


def test_split_partition_can_be_read_independently(spark, folder):
    write_splits(create_applicants_df(spark), folder)
    (data_dir,) = StoredTable(folder / "sets").folders()
    assert spark.read.parquet(str(Path(data_dir.uri) / "split=val")).count() == 150


def test_split_jobs_use_same_stored_split(spark, rough_dir):
    rows = collect_rows(stratified_split(spark, rough_dir))
    assert len({row[0] for row in rows}) == 200
    assert Counter(row[2:] for row in rows) == {
        ("train", True): 140,
        ("val", True): 30,
        ("test", True): 30,
    }
    held_out_df = held_out_applications(spark, rough_dir).select("sk_id_curr", "target")
    assert_rows_equal(held_out_df, [row[:2] for row in rows if row[2] == "test"])
