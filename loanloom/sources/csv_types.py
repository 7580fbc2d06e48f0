"""Type inference and casting for the string columns of a CSV table."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from loanloom.functions.expressions import array_of, exprs, literal, quote
from loanloom.functions.frames import cells, replace_columns
from loanloom.sources import csv_fields

# Accept values like -3.0, written by tools that store nullable integer columns as floats.
_INTEGER_PATTERN = r"\A[+-]?[0-9]++(?:\.0*+)?\z"
_BOOLEAN_PATTERN = r"\A(?i:true|false)\z"


def cast_columns(
    raw_df: DataFrame, column_types: Mapping[str, str], infer_rest: bool = True
) -> DataFrame:
    """Cast the columns in ``column_types`` to their declared types. Unparseable values fail the job.

    Other columns are cast to the type inferred from all their values, or remain strings if
    ``infer_rest`` is false.
    """
    untyped_cols = [name for name in raw_df.columns if name not in column_types]
    column_types = {
        **column_types,
        **(
            infer_types(raw_df, untyped_cols)
            if infer_rest
            else dict.fromkeys(untyped_cols, "string")
        ),
    }
    return replace_columns(
        raw_df,
        {name: _cast_column(name, column_types[name]) for name in raw_df.columns},
    )


def infer_types(raw_df: DataFrame, columns: Sequence[str]) -> dict[str, str]:
    """Infer the narrowest type (bigint, double, boolean or string) that fits all values of each column.

    Booleans are true and false, matched case-insensitively. A column with no values defaults to double.
    """
    if not columns:
        return {}
    is_boolean = f"every(IF(width IS NULL, NULL, width = 2 AND field RLIKE r'{_BOOLEAN_PATTERN}'))"
    types_by_index = dict(
        cells(raw_df, array_of(map(quote, columns), "string"), "field")
        .selectExpr("*", f"{csv_fields.type_rank('field')} AS width")
        .groupBy("place")
        .agg(
            *exprs(f"IF({is_boolean}, 'boolean', {csv_fields.inferred_type('width')})")
        )
        .collect()
    )
    return {
        name: types_by_index.get(index, "double") for index, name in enumerate(columns)
    }


def _cast_column(name: str, sql_type: str) -> str:
    """Build a cast expression with a fast path for plain numbers and a SQL lambda for other number formats.

    The lambda keeps the projection out of whole-stage codegen. Without it, even a few columns make the
    generated scan method too large for the JVM to JIT-compile, and the whole stage is interpreted.
    """
    column = quote(name)
    if sql_type == "string":
        return csv_fields.parse_field(column, sql_type)
    if sql_type not in csv_fields.NUMBER_PATTERNS:
        return _parse_or_fail(column, name, sql_type)
    fallback_expr = f"transform(array({column}), field -> {_parse_or_fail('field', name, sql_type)})[0]"
    return f"IF({column} IS NULL, NULL, coalesce({csv_fields.parse_number_fast(column, sql_type)}, {fallback_expr}))"


def _parse_or_fail(field: str, name: str, sql_type: str) -> str:
    boolean_expr = f"IF({field} RLIKE r'{_BOOLEAN_PATTERN}', boolean({field}), NULL)"
    integer_expr = f"IF({field} RLIKE r'{_INTEGER_PATTERN}', try_cast(substring_index({field}, '.', 1) AS bigint), NULL)"
    parse_exprs = {
        "boolean": boolean_expr,
        "bigint": f"{integer_expr}, bigint({boolean_expr})",
    }.get(sql_type)
    error_prefix = literal(f"Column {name} needs a {sql_type} but holds: ")
    error_expr = f"IF({csv_fields.is_present(field)}, raise_error({error_prefix} || {field}), NULL)"
    return f"coalesce({parse_exprs or csv_fields.parse_field(field, sql_type)}, {error_expr})"
