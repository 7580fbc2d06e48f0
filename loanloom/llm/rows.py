"""Helpers for selecting, deduplicating and sampling an operator's input or training rows."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, crc32, max_by, struct

from loanloom.functions.expressions import quote


def column(name: str) -> Column:
    """Return the column with exactly this name, even if the name contains dots."""
    return col(quote(name))


def select_id_and_text(
    documents: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    """Select only ``id`` and ``text``, so other input columns cannot collide with intermediate columns."""
    return documents.select(
        column(id_column).cast("long").alias("id"),
        column(text_column).cast("string").alias("text"),
    )


def deduplicate_by_id(df: DataFrame, id_column: str, *order_columns: str) -> DataFrame:
    """Drop rows with a null id and, for each id, keep the row with the greatest ``order_columns`` values.

    The ids are checked for duplicates first, to avoid shuffling full rows when they are already unique.
    """
    key = column(id_column)
    non_null_df = df.filter(key.isNotNull())
    if non_null_df.groupBy(key.alias("id")).count().filter("count > 1").isEmpty():
        return non_null_df
    max_row = max_by(struct("*"), struct(*map(column, order_columns)))
    return (
        non_null_df.groupBy(key.alias("id")).agg(max_row.alias("row")).select("row.*")
    )


def bounded_sample(
    df: DataFrame, row_hash: Column, sample_size: int, total_rows: int
) -> DataFrame:
    """Return the ``sample_size`` rows with the smallest 64-bit ``row_hash``, out of about ``total_rows``.

    Rows that are very unlikely to be selected are filtered out first, so that each task does not
    return ``sample_size`` candidates of its own.
    """
    fraction = min(
        (sample_size + 10 * math.sqrt(sample_size) + 10) / max(total_rows, 1), 1
    )
    return (
        df.filter(row_hash / 2.0**64 + 0.5 <= fraction)
        .orderBy(row_hash)
        .limit(sample_size)
    )


def in_fold(id_column: str, num_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of the id as a string, modulo ``num_folds``, equals ``fold``. False for null."""
    return (crc32(column(id_column).cast("string")) % num_folds).eqNullSafe(fold)
