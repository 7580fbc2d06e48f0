"""Helpers for selecting columns by type and resolving column name collisions after joins."""

import string
from collections import Counter
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
    NumericType,
    StringType,
)

from loanloom.functions.expressions import quote
from loanloom.functions.frames import replace_columns

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def _columns_of_type(
    df: DataFrame, types: type | tuple[type, ...], exclude: Collection[str]
) -> list[str]:
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, types) and field.name not in exclude
    ]


def numeric_columns(df: DataFrame, exclude: Collection[str] = ()) -> list[str]:
    return _columns_of_type(df, NumericType, exclude)


def integer_columns(df: DataFrame, exclude: Collection[str] = ()) -> list[str]:
    return _columns_of_type(df, IntegralType, exclude)


def float_columns(df: DataFrame, exclude: Collection[str] = ()) -> list[str]:
    """Return the float and double columns, which can hold NaN and infinity."""
    return _columns_of_type(df, (FloatType, DoubleType), exclude)


def string_columns(df: DataFrame, exclude: Collection[str] = ()) -> list[str]:
    return _columns_of_type(df, StringType, exclude)


def cast_to_feature_types(df: DataFrame, exclude: Collection[str] = ()) -> DataFrame:
    """Cast columns to integer, floating-point or string types, so that none is silently skipped later.

    Booleans become 0 or 1 and decimals become doubles. Unsupported types raise ``ValueError``.
    """
    allowed_columns = {
        *exclude,
        *_columns_of_type(df, (NumericType, StringType, BooleanType), ()),
    }
    if unsupported := [
        f"{name} ({sql_type})"
        for name, sql_type in df.dtypes
        if name not in allowed_columns
    ]:
        raise ValueError(
            f"Features must be numbers, booleans or strings, unlike {', '.join(unsupported)}."
        )
    casts = {
        name: f"bigint({quote(name)})"
        for name in _columns_of_type(df, BooleanType, exclude)
    }
    casts |= {
        name: f"double({quote(name)})"
        for name in _columns_of_type(df, DecimalType, exclude)
    }
    return replace_columns(df, casts)


def suffix_duplicate_names(names: Sequence[str]) -> list[str]:
    """Suffix each pair of duplicate names with ``_x`` and ``_y``, in order. Unpaired names are unchanged."""
    result = list(names)
    unpaired: dict[str, int] = {}
    for position, name in enumerate(names):
        if name in unpaired:
            result[unpaired.pop(name)] = f"{name}_x"
            result[position] = f"{name}_y"
        else:
            unpaired[name] = position
    return result


def find_ambiguous_names(names: Sequence[str]) -> set[str]:
    """Return the names that collide when ASCII case is ignored, as Spark does by default."""
    name_counts = Counter(name.translate(_ASCII_LOWER) for name in names)
    return {name for name in names if name_counts[name.translate(_ASCII_LOWER)] > 1}
