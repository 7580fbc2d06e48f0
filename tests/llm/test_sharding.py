import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from loanloom.llm.sharding import (
    FeistelPermutation,
    read_shard,
    row_number_at,
    shard_rows,
    write_shards,
)
from tests.llm.support import EDGE_CASE_TEXTS, documents
from tests.support import assert_rows_equal, get_executed_plan, collect_rows


@pytest.mark.parametrize("size", [1, 2, 5, 16, 17, 1_025])
def test_permutation_is_bijective_and_invertible(spark, size):
    permutation = FeistelPermutation(size)
    permuted_df = spark.range(size).withColumn("place", permutation.forward(col("id")))
    original, permuted, restored = zip(
        *collect_rows(
            permuted_df.withColumn("back", permutation.backward(col("place")))
        )
    )
    assert sorted(permuted) == list(range(size)) and restored == original


def test_permutation_is_pseudorandom_and_seed_dependent(spark):
    permuted_cols = (
        FeistelPermutation(20_000, seed).forward(col("id")).alias(f"by_{seed}")
        for seed in (1, 2)
    )
    original, permuted_1, permuted_2 = np.array(
        collect_rows(spark.range(20_000).select("id", *permuted_cols))
    ).T
    correlations = np.corrcoef(
        [original, permuted_1, permuted_2, np.roll(permuted_1, 1)]
    )
    assert np.abs(correlations - np.eye(4)).max() < 0.03
    assert np.mean(permuted_1[1:] % 16 == permuted_1[:-1] % 16) == pytest.approx(
        1 / 16, abs=0.01
    )


def test_sharding_is_balanced_contiguous_invertible_and_order_independent(
    spark, as_on_a_cluster
):
    rows = [(i * 7 % 500, f"text {i}") for i in range(500)] + [
        (None, text) for text in EDGE_CASE_TEXTS
    ]
    rows += [(3, "repeated")] * 200 + [(4, "long " * 100_000)]
    sharded_df = shard_rows(
        documents(spark, rows).withColumn("shard", lit("old")), 16, ["doc_id"]
    )
    assert not re.search("Python|Pandas|Arrow", get_executed_plan(sharded_df))

    sharded_rows = sharded_df.withColumn(
        "computed", row_number_at(col("shard"), col("slot"), 16, len(rows))
    ).collect()
    assert Counter(row[:2] for row in sharded_rows) == Counter(rows) and {
        row.place for row in sharded_rows
    } == {"extra"}
    assert sorted((row.slot, row.shard) for row in sharded_rows) == [
        divmod(position, 16) for position in range(len(rows))
    ]
    assert all(row.computed == row.row_number for row in sharded_rows)
    doc_ids = [
        -1 if row.doc_id is None else row.doc_id
        for row in sorted(sharded_rows, key=lambda row: row.row_number)
    ]
    assert doc_ids == sorted(doc_ids)

    reordered_df = (
        documents(spark, rows[::-1]).repartition(5).withColumn("shard", lit("old"))
    )
    assert_rows_equal(
        shard_rows(reordered_df, 16, ["doc_id"]), [row[:-1] for row in sharded_rows]
    )


def test_shard_files_contain_consecutive_slots_and_support_resumed_reads(
    spark, tmp_path
):
    rows = [(doc_id, f"text {doc_id}") for doc_id in range(91)] + [
        (None, text) for text in EDGE_CASE_TEXTS
    ]
    sharded_df = shard_rows(documents(spark, rows), 3, ["doc_id"])
    output_dir = tmp_path / "shards"
    write_shards(sharded_df, str(output_dir), file_rows=10)

    slots_per_file = [
        pq.ParquetFile(path).read()["slot"].to_pylist()
        for path in output_dir.glob("shard=0/*/*.parquet")
    ]
    assert sorted(slots_per_file) == [
        list(range(34))[start : start + 10] for start in range(0, 34, 10)
    ]
    remaining_rows = sorted(
        (row for row in sharded_df.collect() if row.shard == 1 and row.slot >= 17),
        key=lambda row: row.slot,
    )
    assert [
        row.asDict() for row in read_shard(spark, str(output_dir), 1, 17).collect()
    ] == [row.asDict() for row in remaining_rows]
    with pytest.raises(ValueError, match="first_slot"):
        write_shards(
            sharded_df.withColumn("First_Slot", lit(0)), str(tmp_path / "refused")
        )


def test_empty_input_yields_no_rows_or_shard_files(spark, tmp_path):
    sharded_df = shard_rows(documents(spark, []), 4, ["doc_id"])
    assert_rows_equal(sharded_df, [])
    write_shards(sharded_df, str(tmp_path / "shards"))
    assert not list(tmp_path.rglob("*.parquet"))
