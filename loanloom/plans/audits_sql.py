"""DuckDB reference queries for the ``audits`` jobs."""

from loanloom.plans.history_sql import is_number, with_owner
from loanloom.plans.matrix_sql import (
    CATEGORY_COUNT_COLUMNS,
    HISTORY_TABLES,
    MATRIX_COLUMNS,
    MatrixColumn,
    joined,
)

# Adds ``_x`` and ``_y`` suffixes to each pair of duplicate ``base_name`` values, ordered by ``place``.
_SUFFIXED_NAME = """base_name || CASE
           WHEN row_number() OVER (PARTITION BY base_name ORDER BY place) % 2 = 0 THEN '_y'
           WHEN lead(place) OVER (PARTITION BY base_name ORDER BY place) IS NOT NULL THEN '_x'
           ELSE '' END"""

HISTORY_KEY_AUDIT = "UNION ALL".join(f"""
SELECT '{table}' AS table_name,
       count(*) AS row_count,
       count(*) - count(h.sk_id_curr) AS ownerless_rows,
       count(t.sk_id_curr) AS train_rows,
       count(n.sk_id_curr) FILTER (t.sk_id_curr IS NULL) AS new_rows,
       count(h.sk_id_curr) FILTER (t.sk_id_curr IS NULL AND n.sk_id_curr IS NULL) AS unknown_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS repeated_rows,
       (SELECT count(*) FROM application_train) - count(DISTINCT t.sk_id_curr) AS applicants_without
FROM {with_owner(table)} h
LEFT JOIN application_train t ON t.sk_id_curr = h.sk_id_curr
LEFT JOIN application_new n ON n.sk_id_curr = h.sk_id_curr
""" for table in HISTORY_TABLES)


def _added_column_count_sql(table: str) -> str:
    table_columns = [column for column in MATRIX_COLUMNS if column.table == table]
    scalar_count = sum(
        column not in CATEGORY_COUNT_COLUMNS for column in table_columns
    ) + 2 * (table == "application_train")
    category_terms = (
        f" + count(DISTINCT {CATEGORY_COUNT_COLUMNS[column]})"
        for column in table_columns
        if column in CATEGORY_COUNT_COLUMNS
    )
    return f"({scalar_count}{''.join(category_terms)})::BIGINT"


_STAGES_SQL = "UNION ALL".join(f"""
SELECT {stage}::BIGINT AS stage_no, '{table}' AS table_name,
       count(DISTINCT h.sk_id_curr) AS applicant_count,
       count(DISTINCT t.sk_id_curr) AS matched_count,
       {_added_column_count_sql(table)} AS added_columns
FROM {with_owner(table)} h LEFT JOIN application_train t ON t.sk_id_curr = h.sk_id_curr
""" for stage, table in enumerate(["application_train", *HISTORY_TABLES]))

MATRIX_STAGE_SHAPES = f"""
SELECT *, (sum(added_columns) OVER (ORDER BY stage_no))::BIGINT AS matrix_columns,
       (SELECT count(*) FROM application_train) AS matrix_rows
FROM ({_STAGES_SQL})
"""

_SCALAR_COLUMNS = ", ".join(
    f"({index}, '{table}', '{name}', '{'categorical' if sql_type == 'string' else 'continuous'}')"
    for index, (table, name, sql_type) in enumerate(MATRIX_COLUMNS)
    if sql_type != "list"
)
_COUNT_COLUMNS = " UNION ALL ".join(
    f"""SELECT DISTINCT {MATRIX_COLUMNS.index(column)}, '{column.table}.{category_col}', {category_col},
               'continuous'
        FROM {column.table} WHERE {category_col} IS NOT NULL"""
    for column, category_col in CATEGORY_COUNT_COLUMNS.items()
)

MATRIX_COLUMN_CATALOG = f"""
WITH flat(place, origin, base_name, column_role) AS (
    VALUES (-2, 'application_train', 'sk_id_curr', 'id'),
           (-1, 'application_train', 'target', 'label'), {_SCALAR_COLUMNS}
    UNION ALL {_COUNT_COLUMNS}
), renamed AS (
    SELECT *, {_SUFFIXED_NAME} AS column_name FROM flat
)
SELECT origin, base_name, column_name,
       count(*) OVER (PARTITION BY translate(
           column_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')) > 1 AS ambiguous,
       column_role
FROM renamed
"""


def _missing_stats_sql(index: int, column: MatrixColumn) -> str:
    numeric_expr = (
        f"length({column.value})" if column.sql_type == "string" else column.value
    )
    return f"""struct_pack(place := {index}, base_name := '{column.name}',
                           missing_count := count(*) FILTER (NOT {is_number(numeric_expr)}),
                           infinite_count := count(*) FILTER (isinf({numeric_expr}::DOUBLE)))"""


_MISSING_STATS = ", ".join(
    _missing_stats_sql(index, column)
    for index, column in enumerate(MATRIX_COLUMNS)
    if column.sql_type != "list"
)

MATRIX_GAP_REPORT = f"""
SELECT {_SUFFIXED_NAME} AS column_name, missing_count, infinite_count,
       (missing_count + infinite_count) / nullif(applicants, 0) AS replaced_share
FROM (SELECT unnest(gaps, recursive := true), applicants
      FROM (SELECT [{_MISSING_STATS}] AS gaps, count(*) AS applicants FROM {joined()}))
"""
