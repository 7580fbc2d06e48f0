"""Assemble wide tables into the ``continuous`` and ``categories`` array columns used as model input."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from loanloom.functions.columns import (
    cast_to_feature_types,
    float_columns,
    integer_columns,
    string_columns,
)
from loanloom.functions.expressions import array_of, quote
from loanloom.functions.numeric import finite_or


@dataclass(frozen=True)
class FeatureRoles:
    """The feature columns in schema order, and the subset that is categorical."""

    features: list[str]
    categorical: list[str]

    @classmethod
    def by_type(cls, df: DataFrame, exclude: Collection[str]) -> "FeatureRoles":
        """Infer feature roles from the schema.

        Strings are categorical, numbers and booleans are continuous, and other types are rejected.
        """
        features = [name for name in df.columns if name not in exclude]
        return cls(
            features, string_columns(cast_to_feature_types(df, exclude), exclude)
        )

    @property
    def continuous(self) -> list[str]:
        categorical = set(self.categorical)
        return [name for name in self.features if name not in categorical]

    def assemble(
        self,
        df: DataFrame,
        passthrough_cols: Sequence[str],
        category_type: str = "string",
    ) -> DataFrame:
        """Select ``passthrough_cols`` plus the ``continuous`` and ``categories`` arrays.

        Missing and infinite continuous values are replaced with 0.
        """
        float_cols = set(float_columns(df))
        continuous_exprs = (
            (
                finite_or(quote(name), "0D")
                if name in float_cols
                else f"coalesce(double({quote(name)}), 0D)"
            )
            for name in self.continuous
        )
        return df.selectExpr(
            *map(quote, passthrough_cols),
            f"{array_of(continuous_exprs, 'double')} AS continuous",
            f"{array_of(map(quote, self.categorical), category_type)} AS categories",
        )

    def in_table_order(self) -> str:
        """Return SQL that merges ``continuous`` and encoded ``categories`` into one array in schema order."""
        element_exprs = {
            name: f"continuous[{index}]" for index, name in enumerate(self.continuous)
        }
        element_exprs |= {
            name: f"categories[{index}]" for index, name in enumerate(self.categorical)
        }
        return array_of((element_exprs[name] for name in self.features), "double")


def array_exprs_by_type(df: DataFrame, exclude: Collection[str]) -> list[str]:
    """Return SQL for three arrays holding the integer, double and string columns in schema order.

    Booleans are treated as integers and decimals as doubles; other types are rejected.
    """
    features_df = cast_to_feature_types(df, exclude)

    def array_expr(columns: list[str], sql_type: str) -> str:
        return array_of((f"{sql_type}({quote(name)})" for name in columns), sql_type)

    return [
        f"{array_expr(integer_columns(features_df, exclude), 'bigint')} AS integer_values",
        f"{array_expr(float_columns(features_df, exclude), 'double')} AS double_values",
        f"{array_expr(string_columns(features_df, exclude), 'string')} AS string_values",
    ]


def pack_by_type(df: DataFrame, passthrough_cols: Sequence[str]) -> DataFrame:
    """Select ``passthrough_cols`` plus ``array_exprs_by_type``, giving any wide table a fixed schema."""
    return df.selectExpr(
        *map(quote, passthrough_cols), *array_exprs_by_type(df, passthrough_cols)
    )


def to_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow array of equal-length numeric lists to a 2D NumPy array."""
    values = pc.list_flatten(list_array).to_numpy()
    return values.reshape(len(list_array), len(values) // max(len(list_array), 1))
