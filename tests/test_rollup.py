import pytest

from loanloom.functions.frames import create_local_df
from loanloom.operators.rollup import (
    CategoryCounts,
    Count,
    Max,
    Mean,
    Rollup,
    Sum,
    aggregate_by_spec,
)
from loanloom.plans.history import ROLLUPS, History
from tests.support import (
    INF,
    NAN,
    assert_rows_equal,
    get_executed_plan,
    collect_rows,
    settings,
)

ROWS = [
    (1, 2.0, "b"),
    (1, 2.0, "b"),
    (1, NAN, "B"),
    (2, None, None),
    (3, INF, "a"),
    (3, 1.0, "a"),
    (4, INF, ""),
    (4, -INF, ""),
    (None, 9.0, "z"),
]
SCHEMA = "id bigint, x double, kind string"


def test_aggregates_skip_nulls_and_nans_and_keep_infinities(spark):
    spec = {"x": ["count", "sum", "mean", "max"], "kind": "max"}
    result_df = aggregate_by_spec(create_local_df(spark, ROWS, SCHEMA), "id", spec)
    assert result_df.columns == ["id", "x_count", "x_sum", "x_mean", "x_max", "kind"]
    assert_rows_equal(
        result_df,
        [
            (1, 2, 4.0, 2.0, 2.0, "b"),
            (2, 0, 0.0, None, None, None),
            (3, 2, INF, INF, INF, "a"),
            (4, 2, None, None, INF, ""),
        ],
    )


def test_rejects_unknown_aggregate():
    with pytest.raises(ValueError, match="count, sum, mean, max"):
        Rollup.from_spec("id", {"x": "median"})


def test_merged_partial_aggregates_match_single_pass_when_categories_are_added(spark):
    measures = (
        Count("n", "x"),
        Sum("total", "x"),
        Mean("x"),
        Max("top", "x"),
        CategoryCounts("kind"),
    )
    old_rollup = Rollup("id", measures).counting({"kind": ["b", "B", "a", ""]})
    new_rollup = old_rollup.counting({"kind": ["b", "B", "a", "", "A"]})
    old_df = create_local_df(spark, ROWS, SCHEMA)
    new_df = create_local_df(spark, [(1, 8.0, "A"), (4, 1.0, "A")], SCHEMA)

    partials_df = old_rollup.partial(old_df).unionByName(
        new_rollup.partial(new_df), allowMissingColumns=True
    )
    merged_df = new_rollup.finish(new_rollup.merge(partials_df))
    assert_rows_equal(
        merged_df, collect_rows(new_rollup.apply(old_df.unionByName(new_df)))
    )
    assert_rows_equal(
        merged_df.filter("id = 1"), [(1, 3, 12.0, 4.0, 8.0, [0, 1, 1, 0, 2])]
    )


def test_pivoted_counts_have_unique_names_and_each_count_appears_once_in_plan(spark):
    categories = ["b", "B", "", *(f"other {i}" for i in range(300))]
    rollup = Rollup("id", (CategoryCounts("kind_counts", "kind"),)).counting(
        {"kind_counts": categories}
    )
    array_df, pivoted_df = (
        variant.apply(create_local_df(spark, ROWS, SCHEMA))
        for variant in (rollup, rollup.spread())
    )

    assert pivoted_df.columns[:5] == [
        "id",
        "kind_0",
        "kind_1_b",
        "kind_2_b",
        "kind_3_other_0",
    ]
    assert_rows_equal(
        pivoted_df, [(key, *counts) for key, counts in collect_rows(array_df)]
    )
    with settings(spark, {"spark.sql.debug.maxToStringFields": "1000"}):
        assert array_df._jdf.queryExecution().optimizedPlan().toString().count(
            "count("
        ) == len(categories)


def test_payment_on_zero_instalment_makes_mean_ratio_infinite(spark):
    payments_df = create_local_df(
        spark,
        [
            (1, 20, -60.0, -65.0, 100.0, 100.0),
            (1, 20, -30.0, -21.0, 100.0, 50.0),
            (2, 23, -30.0, -30.0, 0.0, 10.0),
            (2, 23, -10.0, -12.0, 100.0, 100.0),
            (3, 24, -30.0, None, 100.0, None),
            (4, 25, -30.0, -30.0, 0.0, 0.0),
            (4, 25, -10.0, -9.0, 100.0, 80.0),
        ],
        """sk_id_curr bigint, sk_id_prev bigint, days_instalment double, days_entry_payment double,
           amt_instalment double, amt_payment double""",
    )
    assert_rows_equal(
        History({"installments_payments": payments_df}).features(
            "installments_payments"
        ),
        [
            (1, 2, 2.0, 9.0, 0.75, 100.0, 75.0),
            (2, 2, -1.0, 0.0, INF, 50.0, 55.0),
            (3, 1, None, None, None, 100.0, None),
            (4, 2, 0.5, 1.0, 0.8, 50.0, 40.0),
        ],
    )


def test_unmatched_balance_row_is_dropped_but_its_status_remains_a_category(spark):
    balance_rows = [
        (10, 0, "0"),
        (10, -1, "C"),
        (11, None, "C"),
        (99, 0, "5"),
        (12, 0, "0"),
    ]
    tables = {
        "bureau": create_local_df(
            spark, [(10, 1), (11, 1), (12, None)], "sk_id_bureau long, sk_id_curr long"
        ),
        "bureau_balance": create_local_df(
            spark, balance_rows, "sk_id_bureau long, months_balance long, status string"
        ),
    }
    assert_rows_equal(History(tables).features("bureau_balance"), [(1, 2, [1, 0, 2])])


@pytest.mark.parametrize("name", [name for name in ROLLUPS if name != "bureau_balance"])
def test_feature_table_plan_has_one_pruned_scan_and_one_shuffle(spark, rough_dir, name):
    plan = get_executed_plan(History.load(spark, rough_dir, name).features(name))
    assert plan.count("FileScan") == plan.count("Exchange") == 1
    assert "partial_" in plan and "officer_note" not in plan and "Python" not in plan
