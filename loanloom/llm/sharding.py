"""Deterministic shuffling into equal-sized shards, using a Feistel permutation of the row numbers.

Row number ``i`` maps to position ``p = permute(i)``, which is slot ``p div num_shards`` of shard
``p mod num_shards``. The mapping and its inverse can be computed for each row independently.
Everything here is a Spark SQL expression.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    col,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)

from loanloom.llm.rows import column
from loanloom.llm.staging import stage

_FEISTEL_ROUNDS = 8

# monotonically_increasing_id stores the row offset within the partition in its low 33 bits.
_ROW_OFFSET_BITS = 33


@dataclass(frozen=True)
class FeistelPermutation:
    """A seeded bijection on the integers 0 to ``size`` - 1.

    Each value is split into two digits in base ceil(sqrt(size)) and passed through a Feistel network.
    Out-of-range results are permuted again until they are in range (cycle walking; Black and Rogaway, 2002).
    """

    size: int
    seed: int = 42

    def forward(self, index: Column) -> Column:
        def apply_round(value: Column, key: Column) -> Column:
            high, low = self._digits(value)
            return low * self._base + (high + self._mask(low, key)) % self._base

        return self._walk(index, apply_round, sequence(lit(1), lit(_FEISTEL_ROUNDS)))

    def backward(self, position: Column) -> Column:
        def invert_round(value: Column, key: Column) -> Column:
            high, low = self._digits(value)
            return (
                pmod(low - self._mask(high, key), lit(self._base)) * self._base + high
            )

        return self._walk(
            position, invert_round, sequence(lit(_FEISTEL_ROUNDS), lit(1))
        )

    @property
    def _base(self) -> int:
        return math.isqrt(max(self.size, 1) - 1) + 1

    def _digits(self, value: Column) -> tuple[Column, Column]:
        return _integer_divide(value, self._base), value % self._base

    def _mask(self, digit: Column, key: Column) -> Column:
        return pmod(xxhash64(lit(self.seed), key, digit), lit(self._base))

    def _walk(
        self,
        start: Column,
        round_fn: Callable[[Column, Column], Column],
        round_keys: Column,
    ) -> Column:
        """Apply the Feistel network, cycle walking until the result is in range.

        A walk visits each out-of-range value at most once, so the number of such values bounds both
        the iterations per row and the number of rows that need a walk.
        """

        def apply_network(value: Column) -> Column:
            return aggregate(round_keys, value, round_fn)

        def permute_if_out_of_range(value: Column, _: Column) -> Column:
            return when(value < self.size, value).otherwise(apply_network(value))

        def cycle_walk(value: Column) -> Column:
            iterations = sequence(lit(0), lit(self._base**2 - self.size) + 0 * value)
            return when(value < self.size, value).otherwise(
                aggregate(iterations, value, permute_if_out_of_range)
            )

        return aggregate(round_keys, start.cast("long"), round_fn, cycle_walk)


def shard_rows(
    df: DataFrame, num_shards: int, order_by: Sequence[str], seed: int = 42
) -> DataFrame:
    """Add ``row_number``, ``shard`` and ``slot`` columns, replacing any existing columns with those names.

    Rows are numbered from 0 in ``order_by`` order, nulls first, with ties broken by a hash of the
    whole row. No rows are dropped: duplicates each get their own number, and empty input gives empty
    output. Shard sizes differ by at most one, and each shard's slots are contiguous from 0.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    numbered_df, row_count = _add_row_numbers(df, order_by)
    permuted_df = numbered_df.withColumn(
        "place", FeistelPermutation(row_count, seed).forward(col("row_number"))
    )
    passthrough_columns = [
        name
        for name in df.columns
        if name.lower() not in ("row_number", "shard", "slot")
    ]
    return permuted_df.select(
        *(col("row")[name].alias(name) for name in passthrough_columns),
        "row_number",
        (col("place") % num_shards).cast("int").alias("shard"),
        _integer_divide(col("place"), num_shards).alias("slot"),
    )


def row_number_at(
    shard: Column, slot: Column, num_shards: int, row_count: int, seed: int = 42
) -> Column:
    """Return the row number that ``shard_rows`` assigns to this shard and slot, so a reader can resume."""
    return FeistelPermutation(row_count, seed).backward(
        slot.cast("long") * num_shards + shard
    )


def write_shards(sharded_df: DataFrame, path: str, file_rows: int = 100_000) -> None:
    """Write the output of ``shard_rows`` to a new directory at ``path``, as Parquet files sorted by slot.

    Each range of ``file_rows`` slots becomes one file under ``shard=<shard>/first_slot=<slot>``, so the
    write stays parallel even with few shards. An input column named ``first_slot`` is rejected. Empty
    input produces no data files.
    """
    if file_rows < 1 or "first_slot" in map(str.lower, sharded_df.columns):
        raise ValueError(
            "A file must hold at least one row, and no column may be named first_slot."
        )
    partition_cols = ["shard", "first_slot"]
    df = sharded_df.withColumn("first_slot", col("slot") - col("slot") % file_rows)
    df.repartition(*partition_cols).sortWithinPartitions(
        *partition_cols, "slot"
    ).write.partitionBy(*partition_cols).parquet(path)


def read_shard(
    spark: SparkSession, path: str, shard: int, from_slot: int = 0
) -> DataFrame:
    """Read one shard in slot order, starting at ``from_slot``. Partition pruning skips the other shards."""
    shard_df = spark.read.parquet(path).filter(
        (col("shard") == shard) & (col("slot") >= from_slot)
    )
    return shard_df.drop("first_slot").orderBy("slot")


def _add_row_numbers(df: DataFrame, order_by: Sequence[str]) -> tuple[DataFrame, int]:
    """Range-partition and sort, then number each row as its local offset plus the preceding partitions' sizes."""
    sort_key = struct(*map(column, order_by), xxhash64(to_json(struct("*"))))
    keyed_df = df.select(struct("*").alias("row"), sort_key.alias("order"))
    sorted_df = keyed_df.repartitionByRange("order").sortWithinPartitions("order")
    # Range boundaries are sampled, so materialize the result before two branches of the plan depend on it.
    staged_df = stage(
        sorted_df.select("row", monotonically_increasing_id().alias("id")),
        "row-numbers",
    ).selectExpr(
        "row",
        f"shiftright(id, {_ROW_OFFSET_BITS}) AS part",
        f"id % {2**_ROW_OFFSET_BITS} AS place",
    )
    # One row per shuffle partition, regardless of input size.
    offsets_df = (
        staged_df.groupBy("part")
        .count()
        .selectExpr("part", "sum(count) OVER (ORDER BY part) - count AS start")
    )
    numbered_df = staged_df.join(broadcast(offsets_df), "part").selectExpr(
        "row", "start + place AS row_number"
    )
    return numbered_df, staged_df.count()


def _integer_divide(value: Column, divisor: int) -> Column:
    return call_function("div", value, lit(divisor))
