"""Parse CSV files stored in a DataFrame column, each with its own header.

Spark's CSV reader applies one header to all files in a scan and cannot distinguish records with too
few fields from those with too many. This module splits each payload into records and fields with
built-in expressions, so column order can vary between files. The transformations also support streaming.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from loanloom.functions.expressions import exprs, literal, quote
from loanloom.sources import csv_fields

OUTCOME_COL = "outcome"

# Parsing a record costs far more than shuffling it, so records are first repartitioned in chunks of
# this size. This prevents one very large file from skewing the load.
RECORDS_PER_CHUNK = 1_000

# A field may start with a quoted section; a carriage return is data unless a line feed follows it.
# The quantifiers are possessive so that a field of any length matches without recursion.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+")?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD_PATTERN = rf"({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)(?:\r?\n|\z)"


def decode(payload: str, encoding: str) -> str:
    """Return an expression that decodes a payload. For UTF-8, the BOM is stripped and invalid bytes become U+FFFD."""
    if encoding != csv_fields.UTF_8:
        return f"decode({payload}, {literal(encoding)})"
    without_bom = (
        f"IF(startswith({payload}, X'EFBBBF'), substr({payload}, 4), {payload})"
    )
    return f"make_valid_utf8(CAST({without_bom} AS STRING))"


def _split_fields(record: str) -> str:
    unquoted = """IF(field LIKE '"%"',
                     replace(substr(field, 2, length(field) - 2), '""', '"'),
                     field)"""
    return f"""IF(contains({record}, '"'),
                  transform(regexp_extract_all({record} || ',', r'({_FIELD_PATTERN}),'), field -> {unquoted}),
                  split({record}, ','))"""


def _extract_header_and_records(
    files_df: DataFrame, text_expr: str, keep_cols: Sequence[str]
) -> DataFrame:
    """Split each file into a lowercased ``header`` array and a ``records`` array."""
    lines_expr = (
        f"array_remove(regexp_extract_all({text_expr}, r'{_RECORD_PATTERN}'), '')"
    )
    return files_df.selectExpr(*keep_cols, f"{lines_expr} AS lines").selectExpr(
        *keep_cols,
        f"transform({_split_fields('get(lines, 0)')}, name -> lower(name)) AS header",
        "slice(lines, 2, greatest(size(lines), 0)) AS records",
    )


def _explode_records(df: DataFrame) -> DataFrame:
    """Explode ``records`` into rows with ``position`` and ``fields``, both null for a file with no records."""
    return (
        df.selectExpr("*", "posexplode_outer(records) AS (position, record)")
        .drop("records")
        .repartition("file_id", expr(f"position div {RECORDS_PER_CHUNK}"))
        .selectExpr("*", f"{_split_fields('record')} AS fields")
    )


def _map_columns_to_fields(
    files_df: DataFrame, columns: Iterable[str], encoding: str
) -> DataFrame:
    """Return each record's ``fields``, header length (``width``) and header indices of ``columns`` (``places``)."""
    column_indices = ", ".join(
        f"int(array_position(header, {literal(name)})) - 1" for name in columns
    )
    indexed_df = _extract_header_and_records(
        files_df, decode("payload", encoding), ["file_id"]
    ).selectExpr(
        "file_id",
        "records",
        "size(header) AS width",
        f"array({column_indices}) AS places",
    )
    return _explode_records(indexed_df).filter("record IS NOT NULL")


def parse_payloads(
    files_df: DataFrame, column_types: Mapping[str, str], encoding: str
) -> DataFrame:
    """Parse ``files_df`` (``file_id``, ``payload``) into one row per record, matching ``column_types`` by name.

    ``outcome`` is 'accepted' or 'rejected'. A record is rejected if it has more fields than its header
    or a value that cannot be cast to its column type. Rejected rows include the raw ``record`` and a ``reason``.
    """
    field_exprs = {
        name: f"get(fields, places[{index}])" for index, name in enumerate(column_types)
    }
    cast_error_clauses = " ".join(
        f"WHEN {quote(name)} IS NULL AND {csv_fields.is_present(field_exprs[name])} "
        f"THEN {literal(f'{name} is not a {sql_type}')}"
        for name, sql_type in column_types.items()
    )
    return (
        _map_columns_to_fields(files_df, column_types, encoding)
        .selectExpr(
            "*",
            *(
                f"{csv_fields.parse_field(field_exprs[name], sql_type)} AS {quote(name)}"
                for name, sql_type in column_types.items()
            ),
        )
        .selectExpr(
            "*",
            f"CASE WHEN size(fields) > width THEN 'too many fields' {cast_error_clauses} END AS reason",
        )
        .selectExpr(
            "file_id",
            *map(quote, column_types),
            "position + 1 AS record_no",
            "reason",
            "IF(reason IS NULL, NULL, record) AS record",
            f"IF(reason IS NULL, 'accepted', 'rejected') AS {OUTCOME_COL}",
        )
    )


def read_payload_header(files_df: DataFrame, encoding: str) -> list[str]:
    """Return the lowercased column names of the first file with a non-empty header."""
    headers_df = _extract_header_and_records(
        files_df, decode("payload", encoding), ["file_id"]
    ).filter("size(header) > 0")
    return headers_df.selectExpr("min_by(header, file_id)").first()[0] or []


def parse_payloads_as_strings(
    files_df: DataFrame, columns: Sequence[str], encoding: str
) -> DataFrame:
    """The named fields of every record, as text. A record with too many fields fails the job."""
    error_message = (
        "concat('File ', file_id, ': the record ', record, ' has too many fields')"
    )
    return (
        _map_columns_to_fields(files_df, columns, encoding)
        .selectExpr(
            "places",
            f"IF(size(fields) > width, raise_error({error_message}), fields) AS fields",
        )
        .selectExpr(
            *(
                f"get(fields, places[{index}]) AS {quote(name)}"
                for index, name in enumerate(columns)
            )
        )
    )


def filter_accepted_records(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter(f"{OUTCOME_COL} = 'accepted'").drop(
        OUTCOME_COL, "record_no", "reason", "record"
    )


def filter_rejected_records(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter(f"{OUTCOME_COL} = 'rejected'").select(
        "file_id", "record_no", "reason", "record"
    )


def infer_payload_types(
    files_df: DataFrame, text_expr: str, group_cols: Sequence[str]
) -> DataFrame:
    """Infer the type of each column per group of files, and count its present and missing values.

    ``text_expr`` is the expression that decodes a file. Records with too many fields are skipped.
    """
    # A file with no valid records still reports its columns, through rows that are excluded from the counts.
    return (
        _explode_records(
            _extract_header_and_records(files_df, text_expr, ["file_id", *group_cols])
        )
        .selectExpr(
            "*", "fields IS NOT NULL AND size(fields) <= size(header) AS counts"
        )
        .selectExpr(
            *group_cols,
            "counts",
            "inline(arrays_zip(header, IF(counts, fields, array()))) AS (column_name, field)",
        )
        .selectExpr(
            *group_cols,
            "counts",
            "column_name",
            f"{csv_fields.type_rank('field')} AS width",
        )
        .groupBy(*group_cols, "column_name")
        .agg(
            *exprs(
                f"{csv_fields.inferred_type('width')} AS inferred_type",
                "count(width) AS value_count",
                "count_if(counts) - count(width) AS missing_count",
            )
        )
    )
