"""DuckDB reference queries for the ``encoding`` jobs."""

from collections.abc import Iterable

from loanloom.plans.history_sql import CATEGORY_COLUMNS


def _numbered_column_names(prefix: str, count: int) -> str:
    return " ".join(f"{prefix}_{number}" for number in range(1, count + 1))


# Application feature columns in schema order, grouped into consecutive columns of the same type.
_COLUMN_GROUPS_BY_TYPE = (
    ("string", "segment contract_type owns_car owns_realty"),
    ("bigint", "cnt_children cnt_family"),
    ("double", "amt_income amt_credit amt_annuity amt_goods debt_income_ratio"),
    ("string", "companion_type income_type education_type family_status housing_type"),
    ("string", "occupation_type weekday_applied employer_type region_name"),
    (
        "bigint",
        "days_birth days_employed days_registration days_id_issued days_phone_change",
    ),
    ("bigint", "car_age hour_applied region_rating city_rating"),
    ("double", f"region_density {_numbered_column_names('ext_score', 3)}"),
    (
        "bigint",
        f"{_numbered_column_names('flag_contact', 6)} {_numbered_column_names('flag_address', 6)}",
    ),
    *(
        ("double", f"building_{n}_avg building_{n}_mode building_{n}_median")
        for n in range(1, 15)
    ),
    ("string", "house_type wall_material sales_channel"),
    (
        "bigint",
        f"{_numbered_column_names('cnt_circle', 4)} {_numbered_column_names('flag_document', 20)}",
    ),
    ("bigint", _numbered_column_names("cnt_enquiry", 6)),
)
APPLICATION_TYPES = {
    name: sql_type
    for sql_type, names in _COLUMN_GROUPS_BY_TYPE
    for name in names.split()
}
INTEGERS, DOUBLES, STRINGS = (
    [name for name, sql_type in APPLICATION_TYPES.items() if sql_type == target_type]
    for target_type in ("bigint", "double", "string")
)
NUMERIC_COLUMNS = [name for name in APPLICATION_TYPES if name not in STRINGS]


def each(template: str, columns: Iterable[str], separator: str = ", ") -> str:
    """Format ``template`` with each column name as ``{0}`` and join the results with ``separator``."""
    return separator.join(template.format(column) for column in columns)


# Per-column SQL templates for ``each``.
FINITE_OR_ZERO = "CASE WHEN isfinite({0}::DOUBLE) THEN {0}::DOUBLE ELSE 0 END"
MODE = """(SELECT t.{0} FROM application_train t WHERE t.{0} IS NOT NULL
           GROUP BY t.{0} ORDER BY count(*) DESC, t.{0} LIMIT 1)"""
MODE_IMPUTED = f"coalesce({{0}}, {MODE})"
_VOCABULARY_SIZE = "(SELECT count(DISTINCT t.{0}) FROM application_train t)"
_VOCABULARY = "(SELECT list(DISTINCT t.{0} ORDER BY t.{0}) FROM application_train t WHERE t.{0} IS NOT NULL)"
CATEGORY_CODE = (
    f"coalesce(list_position({_VOCABULARY}, {MODE_IMPUTED}) - 1, {_VOCABULARY_SIZE})"
)
_IS_UNSEEN = (
    f"({{0}} IS NOT NULL AND list_position({_VOCABULARY}, {{0}}) IS NULL)::BIGINT"
)

COLUMN_MODES = each(
    f"""
SELECT '{{0}}' AS column_name, {MODE} AS mode_value,
       count(*) FILTER ({{0}} = {MODE}) AS mode_count, count(*) - count({{0}}) AS null_count
FROM application_train
""",
    STRINGS,
    "UNION ALL",
)

IMPUTED_APPLICATIONS = f"""
SELECT sk_id_curr, target,
       [{each("coalesce({0}, 0)", INTEGERS)}] AS integer_values,
       [{each(FINITE_OR_ZERO, DOUBLES)}] AS double_values,
       [{each(MODE_IMPUTED, STRINGS)}] AS string_values
FROM application_train
"""

CATEGORY_VOCABULARIES = "UNION ALL".join(
    f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, {column} AS category_value,
       row_number() OVER (ORDER BY {column}) - 1 AS code, count(*) AS row_count
FROM {table} WHERE {column} IS NOT NULL GROUP BY {column}
"""
    for table, column in (
        *(("application_train", name) for name in STRINGS),
        *CATEGORY_COLUMNS,
    )
)

ENCODED_APPLICATIONS = f"""
SELECT sk_id_curr, target, {each(CATEGORY_CODE + " AS {0}", STRINGS)} FROM application_train
"""

CATEGORY_CARDINALITIES = "UNION ALL".join(f"""
SELECT '{column}' AS column_name, count(DISTINCT {column}) AS distinct_count,
       count(DISTINCT {column}) + 1 AS cardinality, {index}::BIGINT AS input_index
FROM application_train
""" for index, column in enumerate(STRINGS, start=len(NUMERIC_COLUMNS)))

ENCODED_NEW_APPLICATIONS = f"""
SELECT sk_id_curr, {each(CATEGORY_CODE + " AS {0}", STRINGS)},
       {each(_IS_UNSEEN, STRINGS, " + ")} AS unseen_categories
FROM application_new
"""

STANDARDIZED_FEATURES = f"""
WITH both_tables AS (
    SELECT 'application_train' AS table_name, * EXCLUDE (target) FROM application_train
    UNION ALL BY NAME
    SELECT 'application_new' AS table_name, * FROM application_new
), cells AS (
    SELECT table_name, sk_id_curr, unnest(range({len(NUMERIC_COLUMNS)})) AS place,
           unnest([{each(FINITE_OR_ZERO, NUMERIC_COLUMNS)}]) AS x
    FROM both_tables
), moments AS (
    SELECT place, avg(x) AS mean, CASE WHEN min(x) = max(x) THEN 1 ELSE stddev_pop(x) END AS spread
    FROM cells WHERE table_name = 'application_train' GROUP BY place
)
SELECT table_name, sk_id_curr, list((x - mean) / spread ORDER BY place) AS scaled_values
FROM cells JOIN moments USING (place) GROUP BY table_name, sk_id_curr
"""
