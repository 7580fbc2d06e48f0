import pyarrow.parquet as pq
import pytest

from loanloom.functions.frames import create_local_df
from loanloom.operators.categories import (
    fit_modes,
    collect_distinct_values,
    unpivot_columns,
    one_hot,
)
from loanloom.operators.scaling import Scaler
from loanloom.operators.vectors import FeatureRoles
from loanloom.operators.vectors import FeatureRoles, pack_by_type
from loanloom.operators.vocabulary import Vocabulary
from loanloom.plans.encoding import standardize_features
from tests.support import INF, assert_rows_equal

SCHEMA = "id bigint, kind string, unused string"
TRAINING_ROWS = [
    (n, kind, None)
    for n, kind in enumerate(["b", "a", "b", "a", "10", "2", "B", *[None] * 3])
]


def test_mode_ignores_nulls_and_breaks_ties_by_smallest_value(spark):
    df = create_local_df(spark, TRAINING_ROWS, SCHEMA)
    assert fit_modes(df, ["kind", "unused"]) == {"kind": "a", "unused": None}


@pytest.mark.parametrize("max_inline", [256, 2], ids=["inline", "joined"])
def test_saved_vocabulary_encodes_nulls_and_unseen_values(
    spark, as_on_a_cluster, folder, max_inline
):
    Vocabulary.fit(
        create_local_df(spark, TRAINING_ROWS, SCHEMA), ["kind", "unused"], max_inline
    ).save(folder)
    vocabulary = Vocabulary.load(folder)
    assert vocabulary.cardinalities == [6, 1]
    assert_rows_equal(
        vocabulary.entries.select("category_value", "code", "row_count"),
        [("10", 0, 1), ("2", 1, 1), ("B", 2, 1), ("a", 3, 2), ("b", 4, 2)],
    )

    new_df = create_local_df(
        spark, [(1, "10", None), (2, None, None), (3, "a ", "x"), (4, "b", "")], SCHEMA
    )
    assert_rows_equal(
        vocabulary.encode(new_df, count_unseen_as="unseen"),
        [(1, 0, 0, 0), (2, 3, 0, 0), (3, 5, 0, 2), (4, 4, 0, 1)],
    )


def test_one_hot_stores_values_in_metadata_and_ignores_nulls(spark):
    df = create_local_df(
        spark, [(1, "b", None), (2, "", None), (3, None, None)], SCHEMA
    )
    columns = ["kind", "unused"]
    encoded_df = one_hot(
        df, collect_distinct_values(unpivot_columns(df, columns), columns)
    ).drop(*columns)
    assert encoded_df.schema["kind_flags"].metadata == {"values": ["", "b"]}
    assert_rows_equal(
        encoded_df,
        [(1, [False, True], []), (2, [True, False], []), (3, [False, False], [])],
    )


def test_too_many_distinct_values_raises_instead_of_truncating(spark):
    long_df = unpivot_columns(
        spark.range(5).selectExpr("id AS kind", "id % 4 AS a", "id % 4 AS b"),
        ["kind", "a", "b"],
    )
    assert (
        len(
            collect_distinct_values(
                long_df.filter("column_name != 'kind'"), ["a", "b"], max_values=4
            )["b"]
        )
        == 4
    )
    with pytest.raises(ValueError, match="kind: over 4 distinct values"):
        collect_distinct_values(long_df, ["kind", "a", "b"], max_values=4)


def test_accepts_boolean_and_decimal_features_and_rejects_unsupported_types(spark):
    df = spark.sql(
        "SELECT 1L AS id, true AS flag, 2.50 AS price, 'a' AS kind, boolean(NULL) AS gap"
    )
    assert_rows_equal(
        FeatureRoles.by_type(df, ["id"]).assemble(df, ["id"]),
        [(1, [1.0, 2.5, 0.0], ["a"])],
    )
    assert_rows_equal(pack_by_type(df, ["id"]), [(1, [1, None], [2.5], ["a"])])
    with pytest.raises(ValueError, match=r"unlike day \(date\)"):
        FeatureRoles.by_type(df.selectExpr("*", "current_date() AS day"), ["id"])


def test_scaler_uses_population_stddev_and_only_centres_constant_features(spark):
    train_df = create_local_df(
        spark, [([x, 0.1],) for x in (1.0, 2.0, 3.0)], "continuous array<double>"
    )
    scaler = Scaler.fit(train_df)
    assert (scaler.means, scaler.deviations[1]) == ([2.0, 0.1], 0.0)
    new_df = create_local_df(
        spark, [([3.0, 0.1],), ([2.0, 2.1],)], "continuous array<double>"
    )
    assert_rows_equal(scaler.apply(new_df), [([1.5**0.5, 0.0],), ([0.0, 2.0],)])


def test_infers_roles_from_types_and_restores_column_order(spark):
    schema = "id bigint, flag int, kind string, amount double, day date"
    roles = FeatureRoles.by_type(
        create_local_df(spark, [], schema), exclude=["id", "day"]
    )
    assert (roles.continuous, roles.categorical) == (["flag", "amount"], ["kind"])

    encoded_df = create_local_df(
        spark, [(1, None, "7", 2.5, None), (2, 1, "8", -INF, None)], schema
    )
    assembled_df = roles.assemble(encoded_df, ["id"], category_type="bigint")
    assert_rows_equal(
        assembled_df.selectExpr("*", roles.in_table_order()),
        [(1, [0.0, 2.5], [7], [0.0, 7.0, 2.5]), (2, [1.0, 0.0], [8], [1.0, 8.0, 0.0])],
    )


def test_standardize_features_stores_means_and_stddevs_in_metadata(spark, data_root):
    metadata = (
        standardize_features(spark, str(data_root / "sf0.001"))
        .schema["scaled_values"]
        .metadata
    )
    ages = pq.read_table(data_root / "sf0.001" / "application_train.parquet")[
        "days_birth"
    ].to_numpy()
    index = metadata["features"].index("days_birth")
    assert (metadata["means"][index], metadata["deviations"][index]) == pytest.approx(
        (ages.mean(), ages.std())
    )
