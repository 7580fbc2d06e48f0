from functools import partial

import pytest

from loanloom.functions.frames import create_local_df
from loanloom.operators.joins import (
    bridge_join,
    fits_broadcast,
    lookup_join,
    semi_join_keys,
    star_join,
)
from loanloom.plans.evaluation import load_validation_scores
from tests.support import assert_rows_equal, get_executed_plan, collect_rows, settings


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salting_spreads_hot_keys_across_partitions_without_changing_result(
    spark, as_on_a_cluster, how
):
    key_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN NULL ELSE id END AS key"
    facts_df = spark.range(0, 6_000, 1, 8).selectExpr(key_expr, "id")
    lookup_df = spark.range(5_000).selectExpr("id AS key", "-id AS value")
    joined_df = lookup_join(facts_df, lookup_df, "key", how, hot_rows=500)

    assert_rows_equal(joined_df, collect_rows(facts_df.join(lookup_df, "key", how)))
    partition_ids = {
        pid
        for key, pid in collect_rows(
            joined_df.selectExpr("key", "spark_partition_id()")
        )
        if key == 7
    }
    assert len(partition_ids) > 2


def test_hot_binary_key_is_salted(spark, as_on_a_cluster):
    facts_df = spark.range(0, 900, 1, 8).selectExpr(
        "unhex(md5(string(IF(id % 3 = 0, 0, id)))) AS key", "id"
    )
    lookup_df = facts_df.groupBy("key").count()
    joined_df = lookup_join(facts_df, lookup_df, "key", hot_rows=100)
    assert "_salt" in get_executed_plan(joined_df)
    assert_rows_equal(joined_df, collect_rows(facts_df.join(lookup_df, "key")))


def test_validation_filter_is_pushed_down_through_salted_join(
    spark, rough_dir, as_on_a_cluster, monkeypatch
):
    monkeypatch.setattr(
        "loanloom.plans.evaluation.lookup_join", partial(lookup_join, hot_rows=10)
    )
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_executed_plan(load_validation_scores(spark, rough_dir))
    assert "_salt" in plan and "EqualTo(dataset,val)" in plan


@pytest.mark.parametrize(("max_broadcast", "is_broadcast"), [(3, True), (2, False)])
def test_semi_join_broadcasts_keys_only_within_threshold(
    spark, as_on_a_cluster, max_broadcast, is_broadcast
):
    df = create_local_df(
        spark, [(1, "a"), (1, "b"), (2, "c"), (None, "d")], "key bigint, value string"
    )
    matched_df = semi_join_keys(
        df, create_local_df(spark, [(1,), (3,), (None,)], "key bigint"), max_broadcast
    )
    assert ("BroadcastExchange" in get_executed_plan(matched_df)) == is_broadcast
    assert_rows_equal(matched_df, [(1, "a"), (1, "b")])


def test_fits_broadcast_requires_known_small_size(spark):
    assert fits_broadcast(spark.range(10))
    assert not fits_broadcast(spark.range(10**9))
    unknown_size_df = spark.createDataFrame([(1,)], "id long")
    assert not fits_broadcast(unknown_size_df.join(unknown_size_df, "id"))


def test_bridge_join_does_not_flag_orphan_when_parent_has_null_owner(spark):
    child_df = create_local_df(spark, [(1,), (1,), (2,), (3,), (None,)], "link bigint")
    parent_df = create_local_df(
        spark, [(1, 10), (2, None), (4, 40)], "link bigint, owner bigint"
    )
    assert_rows_equal(
        bridge_join(child_df, parent_df, "link", "owner"),
        [
            (1, 10, False),
            (1, 10, False),
            (2, None, False),
            (3, None, True),
            (None, None, True),
        ],
    )


def test_star_join_preserves_base_rows_and_suffixes_duplicate_columns(spark):
    base_df = create_local_df(spark, [(1, "s"), (2, "t")], "id bigint, name string")
    right_dfs = [
        create_local_df(spark, [(text, 1), (text, 9)], "name string, id bigint")
        for text in "ab"
    ]
    joined_df = star_join(base_df, right_dfs, "id")
    assert joined_df.columns == ["id", "name_x", "name_y", "name"]
    assert_rows_equal(joined_df, [(1, "s", "a", "b"), (2, "t", None, None)])

    with pytest.raises(ValueError, match="name_x"):
        star_join(base_df, [*right_dfs, right_dfs[0]], "id")
