"""Running totals and ranks over groups that are too large for one task.

A plain window sends a whole group to one task. These functions split each group into ordered slices,
apply the window within each slice, and add offsets from a small table of per-slice totals.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast

from loanloom.functions.expressions import exprs, quote
from loanloom.functions.hashing import seeded_hash
from loanloom.runtime import checkpoint

# Maximum number of rows per window partition when computing running totals.
SLICE_ROWS = 2**15

# Each class is ranked in 2**14 slices, which keeps slices under a million rows for up to 16 billion rows.
_SLICE_BITS = 14


def add_running_totals(
    df: DataFrame, by: Sequence[str], order: Column, value_columns: Sequence[str]
) -> DataFrame:
    """Add running totals for each ``by`` group, sorted by ``order``, which must be unique within a group.

    For each value column this adds ``running_<column>`` (up to and including the current row),
    ``total_<column>`` (the group total) and ``next_<column>`` (null in the group's last row).
    Null keys form their own group.
    """
    group_columns = [quote(name) for name in by]
    # Range boundaries are sampled, so checkpoint to give both downstream branches the same partitioning.
    sliced_df = checkpoint(
        df.repartitionByRange(*group_columns, order)
        .sortWithinPartitions(*group_columns, order)
        .selectExpr("*", "monotonically_increasing_id() AS _place")
    ).selectExpr(
        "*",
        f"_place div {SLICE_ROWS} AS _slice",
        f"struct({', '.join(group_columns)}) AS _group",
    )

    group_window = "PARTITION BY _group"
    cross_slice_window = f"{group_window} ORDER BY _slice"
    slice_window = "PARTITION BY _slice, _group ORDER BY _place"
    cumulative_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
    slice_aggs = []
    cross_slice_exprs = []
    output_exprs = []
    for name in value_columns:
        slice_aggs += [
            f"sum({name}) AS _sum_{name}",
            f"min_by({name}, _place) AS _first_{name}",
        ]
        cross_slice_exprs += [
            f"sum(_sum_{name}) OVER ({cross_slice_window} {cumulative_frame}) - _sum_{name} AS _before_{name}",
            f"lead(_first_{name}) OVER ({cross_slice_window}) AS _after_{name}",
            f"sum(_sum_{name}) OVER ({group_window}) AS total_{name}",
        ]
        output_exprs += [
            f"_before_{name} + sum({name}) OVER ({slice_window} {cumulative_frame}) AS running_{name}",
            f"coalesce(lead({name}) OVER ({slice_window}), _after_{name}) AS next_{name}",
            f"total_{name}",
        ]
    join_keys = ["_slice", "_group"]
    slice_totals_df = (
        sliced_df.groupBy(join_keys)
        .agg(*exprs(*slice_aggs))
        .selectExpr(*join_keys, *cross_slice_exprs)
    )
    return sliced_df.join(slice_totals_df, join_keys).selectExpr(
        *map(quote, df.columns), *output_exprs
    )


def add_random_rank(
    df: DataFrame, key: str, label: str, seed: int, purpose: str
) -> DataFrame:
    """Add a 1-based ``rank`` within each class, in a random order determined by ``seed`` and ``key``.

    ``key`` must be unique. Label 1 forms one class and all other values form the other.
    """
    sliced_df = df.selectExpr(
        "*", f"{seeded_hash(seed, purpose, quote(key))} AS _hash"
    ).selectExpr(
        "*",
        f"{quote(label)} <=> 1 AS _class",
        f"shiftright(_hash, {64 - _SLICE_BITS}) AS _slice",
    )
    # Safe to broadcast: at most two rows per slice, regardless of input size.
    offsets_df = (
        sliced_df.groupBy("_class", "_slice")
        .count()
        .selectExpr(
            "_class",
            "_slice",
            "sum(count) OVER (PARTITION BY _class ORDER BY _slice) - count AS _before",
        )
    )
    rank_in_slice = (
        f"row_number() OVER (PARTITION BY _slice, _class ORDER BY _hash, {quote(key)})"
    )
    return sliced_df.join(broadcast(offsets_df), ["_class", "_slice"]).selectExpr(
        *map(quote, df.columns), f"_before + {rank_in_slice} AS rank"
    )
