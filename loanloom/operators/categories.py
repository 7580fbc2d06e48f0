"""Value counts, modes, ordinal encoding and one-hot encoding for categorical columns.

Strings are compared exactly, and "sorted" always means by Unicode code point, which is how both
Spark and Python order them.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, expr

from loanloom.functions.expressions import (
    array_of,
    exprs,
    literal,
    literal_array,
    quote,
)
from loanloom.functions.frames import cells, create_names_df
from loanloom.operators.ordering import add_running_totals

# Default cardinality limit when each distinct value becomes a column; exceeding it is treated as an error.
MAX_LISTED_VALUES = 20_000


def unpivot_columns(
    df: DataFrame, columns: Sequence[str] | Mapping[str, str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to one row per cell, with the ``keep`` columns, ``column_name`` and ``category_value``.

    ``columns`` is a sequence of column names, or a mapping from output names to SQL expressions.
    """
    if not isinstance(columns, Mapping):
        columns = {name: quote(name) for name in columns}
    name_expr = f"{literal_array(columns, 'string')}[place] AS column_name"
    cells_df = cells(df, array_of(columns.values(), "string"), "category_value", keep)
    return cells_df.selectExpr(*map(quote, keep), name_expr, "category_value")


def value_counts(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``row_count`` per ``by`` group, column and value, including nulls, in a single pass."""
    return (
        unpivot_columns(df, columns, by)
        .groupBy(*map(quote, by), "column_name", "category_value")
        .agg(*exprs("count(*) AS row_count"))
    )


def describe_categories(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's mode (the smallest value on ties) and its mode, null and distinct counts."""
    column_names_df = create_names_df(df.sparkSession, "column_name", columns)
    mode_sort_key = (
        "IF(category_value IS NULL, NULL, struct(-row_count AS rarity, category_value))"
    )
    return (
        value_counts(df, columns)
        .unionByName(column_names_df, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            *exprs(
                f"min({mode_sort_key}).category_value AS mode_value",
                f"coalesce(-min({mode_sort_key}).rarity, 0) AS mode_count",
                "coalesce(sum(IF(category_value IS NULL, row_count, 0)), 0) AS null_count",
                "count(category_value) AS distinct_count",
            )
        )
    )


def fit_modes(df: DataFrame, columns: Sequence[str]) -> dict[str, str | None]:
    """Return each column's mode for imputing nulls, or None if the column has no non-null values."""
    modes = dict(
        describe_categories(df, columns).select("column_name", "mode_value").collect()
    )
    return {name: modes[name] for name in columns}


def assign_codes(
    counts_df: DataFrame, by: Sequence[str] = ("column_name",)
) -> DataFrame:
    """Assign each non-null value a ``code``, its 0-based rank in sorted order, with no cardinality limit."""
    non_null_df = counts_df.filter("category_value IS NOT NULL").selectExpr(
        "*", "1L AS entries"
    )
    return add_running_totals(
        non_null_df, by, asc("category_value"), ["entries"]
    ).selectExpr(*by, "category_value", "running_entries - 1 AS code", "row_count")


def collect_distinct_values(
    unpivoted_df: DataFrame, columns: Sequence[str], max_values: int = MAX_LISTED_VALUES
) -> dict[str, list[str]]:
    """Collect the sorted distinct non-null values of each column from the output of ``unpivot_columns``.

    Intended for values that will each become a column. Raises ``ValueError`` instead of truncating
    if a column has more than ``max_values`` distinct values.
    """
    rows = (
        unpivoted_df.filter("category_value IS NOT NULL")
        .select("column_name", "category_value")
        .distinct()
        .take(len(columns) * max_values + 1)
    )
    values_by_column = {
        name: sorted(value for column, value in rows if column == name)
        for name in columns
    }
    if high_cardinality_columns := [
        name for name, values in values_by_column.items() if len(values) > max_values
    ]:
        raise ValueError(
            f"{', '.join(high_cardinality_columns)}: over {max_values} distinct values are too many to give each a column. "
            "Raise the limit, or count them in long form with value_counts."
        )
    return values_by_column


def one_hot(df: DataFrame, values_by_column: Mapping[str, Sequence[str]]) -> DataFrame:
    """Add a ``<column>_flags`` array with one boolean per listed value; null and unlisted values are all false.

    The new column's ``values`` metadata lists the category that each flag represents.
    """
    flag_columns = [
        expr(
            array_of(
                (f"{quote(name)} <=> {literal(value)}" for value in values), "boolean"
            )
        ).alias(f"{name}_flags", metadata={"values": list(values)})
        for name, values in values_by_column.items()
    ]
    return df.select("*", *flag_columns)
