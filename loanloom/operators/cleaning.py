"""Impute missing values by column type. Each step is one projection that preserves names, order and types."""

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame

from loanloom.functions.columns import float_columns, numeric_columns
from loanloom.functions.expressions import literal, quote
from loanloom.functions.frames import replace_columns
from loanloom.functions.numeric import finite_or, nan_as_null


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null, so that aggregates skip all missing values."""
    return replace_columns(
        df, {name: nan_as_null(quote(name)) for name in float_columns(df)}
    )


def inf_to_null(df: DataFrame) -> DataFrame:
    """Replace infinities and NaN with null."""
    return replace_columns(
        df, {name: finite_or(quote(name), "NULL") for name in float_columns(df)}
    )


def fill_zero(df: DataFrame, exclude: Collection[str] = ()) -> DataFrame:
    """Replace null and NaN with 0 in numeric columns. Infinities are left unchanged."""
    float_names = set(float_columns(df))
    dtypes = dict(df.dtypes)

    def build_fill_expr(name: str) -> str:
        value = nan_as_null(quote(name)) if name in float_names else quote(name)
        return f"coalesce({value}, CAST(0 AS {dtypes[name]}))"

    return replace_columns(
        df, {name: build_fill_expr(name) for name in numeric_columns(df, exclude)}
    )


def fill_mode(df: DataFrame, modes: Mapping[str, str | None]) -> DataFrame:
    """Replace null strings with the column's fitted mode. Columns without a mode are left unchanged."""
    return replace_columns(
        df,
        {
            name: f"coalesce({quote(name)}, {literal(mode)})"
            for name, mode in modes.items()
            if mode is not None
        },
    )


def impute(df: DataFrame, modes: Mapping[str, str | None]) -> DataFrame:
    """Replace missing and infinite numbers with 0, and missing strings with the column's mode."""
    return fill_mode(fill_zero(inf_to_null(df)), modes)
