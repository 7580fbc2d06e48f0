"""Deterministic, stratified 70/15/15 train/val/test split with exact sizes and a stored fingerprint."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame

from loanloom.functions.expressions import exprs, literal, partition_by_clause, quote
from loanloom.functions.hashing import content_digest
from loanloom.operators.classes import ClassCounts, validate_labelled_rows
from loanloom.operators.ordering import add_random_rank
from loanloom.runtime import checkpoint
from loanloom.sources.files import Location
from loanloom.sources.store import StoredTable

TRAIN, VAL, TEST = SPLITS = ("train", "val", "test")

TEST_FRACTION = Fraction(15, 100)
# Applied to the rows remaining after the test split, so validation also gets 15% of the total.
VAL_FRACTION = Fraction(15, 85)


class SplitMismatchError(ValueError):
    """Raised when a stored split was modified or was created for a different dataset."""


@dataclass(frozen=True)
class Split:
    """A dataset split. ``assignments`` contains the key column and a ``split`` column."""

    assignments: DataFrame
    fingerprint: str
    reused: bool


def compute_split_sizes(counts: ClassCounts) -> dict[str, ClassCounts]:
    """Return the per-class row counts for each split."""
    test = _allocate_class_counts(counts, TEST_FRACTION)
    val = _allocate_class_counts(counts - test, VAL_FRACTION)
    return {TRAIN: counts - test - val, VAL: val, TEST: test}


def _allocate_class_counts(counts: ClassCounts, fraction: Fraction) -> ClassCounts:
    """Allocate a fraction of the rows, rounded up, across classes by largest remainder.

    Ties go to label 0.
    """
    if not counts.total:
        return counts
    size = math.ceil(counts.total * fraction)
    positives, remainder = divmod(size * counts.positives, counts.total)
    positives += 2 * remainder > counts.total
    return ClassCounts(size - positives, positives)


def stratified_split(
    df: DataFrame, key: str, label: str, counts: ClassCounts, seed: int
) -> DataFrame:
    """Randomly assign each key to a split, stratified by label. ``counts`` must match ``df``."""
    sizes = compute_split_sizes(counts)

    def size_expr(split_name: str) -> str:
        return f"IF({quote(label)} = 1, {sizes[split_name].positives}L, {sizes[split_name].negatives}L)"

    return add_random_rank(
        df.select(quote(key), quote(label)), key, label, seed, "split"
    ).selectExpr(
        quote(key),
        f"""CASE WHEN rank <= {size_expr(TEST)} THEN '{TEST}'
                 WHEN rank <= {size_expr(TEST)} + {size_expr(VAL)} THEN '{VAL}'
                 ELSE '{TRAIN}' END AS split""",
    )


def get_or_create_split(
    df: DataFrame, key: str, label: str, location: Location, seed: int
) -> Split:
    """Load the split at ``location`` and verify it against ``df``, or create and store a new one."""
    counts = validate_labelled_rows(df, key, label)
    stored_table = StoredTable(location)
    if stored_table.exists():
        return _verify_stored_split(stored_table, df, key)
    assignments_df = checkpoint(stratified_split(df, key, label, counts, seed))
    (fingerprint,) = assignments_df.selectExpr(_fingerprint_expr(key, "split")).first()
    return Split(
        stored_table.replace(assignments_df, {"fingerprint": fingerprint}),
        fingerprint,
        reused=False,
    )


def _verify_stored_split(stored_table: StoredTable, df: DataFrame, key: str) -> Split:
    assignments_df = stored_table.read()
    expected_fingerprint = stored_table.properties().get("fingerprint")
    fingerprint, unassigned_count = (
        assignments_df.join(df.select(quote(key)), key, "full")
        .selectExpr(_fingerprint_expr(key, "split"), "count_if(split IS NULL)")
        .first()
    )
    if fingerprint != expected_fingerprint:
        raise SplitMismatchError(
            f"The split at {stored_table.location} fails its fingerprint."
        )
    if unassigned_count:
        raise SplitMismatchError(
            f"The split at {stored_table.location} does not cover {unassigned_count} rows."
        )
    return Split(assignments_df, fingerprint, reused=True)


def filter_by_split(
    df: DataFrame, assignments_df: DataFrame, key: str, split_name: str
) -> DataFrame:
    """Return the rows whose key is assigned to ``split_name``."""
    return df.join(
        assignments_df.filter(f"split = {literal(split_name)}"), key, "left_semi"
    )


def compute_split_fingerprints(
    assignments_df: DataFrame, key: str, split_col: str, by: Sequence[str]
) -> DataFrame:
    """Per group, count distinct (key, split) pairs and keys in multiple splits, and compute the fingerprint."""
    group_cols = [quote(name) for name in by]
    row_number_expr = f"row_number() OVER ({partition_by_clause([*by, key])} ORDER BY {quote(split_col)})"
    return (
        assignments_df.select(*group_cols, quote(key), quote(split_col))
        .distinct()
        .selectExpr("*", f"{row_number_expr} AS nth")
        .groupBy(*group_cols)
        .agg(
            *exprs(
                "count(*) AS pair_count",
                "count_if(nth = 2) AS overlap_count",
                f"{_fingerprint_expr(key, split_col)} AS fingerprint",
            )
        )
    )


def _fingerprint_expr(key: str, split_col: str) -> str:
    return content_digest(f"concat({quote(key)}, ':', {quote(split_col)})")
