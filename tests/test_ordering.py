import random
from itertools import accumulate

import pytest
from pyspark.sql.functions import desc

from loanloom.functions.frames import create_local_df
from loanloom.operators.ordering import add_running_totals, add_random_rank
from tests.support import assert_rows_equal, collect_rows


@pytest.mark.parametrize("by", [["name"], []])
def test_running_totals_carry_across_partitions(spark, as_on_a_cluster, by):
    rng = random.Random(5)
    rows = [
        (rng.choice(["big"] * 8 + [None, ""]), position, rng.randint(0, 9))
        for position in range(600)
    ]
    expected = []
    for name in {row[0] for row in rows} if by else [None]:
        group = [row for row in reversed(rows) if not by or row[0] == name]
        amounts = [row[2] for row in group]
        for row, running_total, next_amount in zip(
            group, accumulate(amounts), [*amounts[1:], None]
        ):
            expected.append((*row, running_total, next_amount, sum(amounts)))

    df = create_local_df(spark, rows, "name string, place bigint, n bigint")
    result_df = add_running_totals(df, by, desc("place"), ["n"])
    assert result_df.columns == [*df.columns, "running_n", "next_n", "total_n"]
    assert_rows_equal(result_df, expected)
    rows_with_partition = collect_rows(
        result_df.selectExpr("name", "running_n", "spark_partition_id()")
    )
    assert (
        len(
            {
                partition_id
                for name, _, partition_id in rows_with_partition
                if name == "big"
            }
        )
        > 1
    )


def test_random_ranks_are_dense_and_depend_only_on_seed(spark, as_on_a_cluster):
    def collect_ranks(num_partitions: int, seed: int) -> list[tuple]:
        df = spark.range(0, 3_000, 1, num_partitions).selectExpr(
            "id", "int(id % 10 = 0) AS label"
        )
        return sorted(collect_rows(add_random_rank(df, "id", "label", seed, "test")))

    baseline = collect_ranks(1, seed=1)
    assert sorted(rank for _, label, rank in baseline if label) == list(range(1, 301))
    assert sorted(rank for _, label, rank in baseline if not label) == list(
        range(1, 2_701)
    )
    assert collect_ranks(7, seed=1) == baseline != collect_ranks(1, seed=2)
