"""Small DataFrame helpers used throughout the library."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loanloom.functions.expressions import literal_array, quote


def replace_columns(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Replace the named columns with SQL expressions in one projection, preserving column order."""
    if not expressions:
        return df
    return df.selectExpr(
        *(
            (
                f"{expressions[name]} AS {quote(name)}"
                if name in expressions
                else quote(name)
            )
            for name in df.columns
        )
    )


def cells(
    df: DataFrame, array_expr: str, value_column: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Explode ``array_expr`` into rows of the ``keep`` columns, the zero-based index ``place``, and the value.

    The array is projected first so that it gets code-generated. ``posexplode_outer`` stops Spark from
    evaluating it a second time just to filter out empty arrays.
    """
    passthrough_columns = [quote(name) for name in keep]
    return (
        df.selectExpr(*passthrough_columns, f"{array_expr} AS _cells")
        .selectExpr(
            *passthrough_columns,
            f"posexplode_outer(_cells) AS (place, {quote(value_column)})",
        )
        .where("place IS NOT NULL")
    )


def union_all(dfs: Iterable[DataFrame], allow_missing: bool = False) -> DataFrame:
    return reduce(lambda left, right: left.unionByName(right, allow_missing), dfs)


def create_names_df(
    spark: SparkSession, column_name: str, values: Iterable[str]
) -> DataFrame:
    """Create a single-column DataFrame of names, so that reports can include names with no matching rows."""
    return spark.sql(
        f"SELECT explode({literal_array(values, 'string')}) AS {quote(column_name)}"
    )


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from driver-side rows. Using Arrow avoids running a job of Python tasks."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
