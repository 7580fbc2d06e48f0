"""DuckDB SQL reference queries for ``matrix``."""

from typing import NamedTuple

from loanloom.plans import history_sql
from loanloom.plans.encoding_sql import APPLICATION_TYPES, MODE_IMPUTED, STRINGS, each
from loanloom.plans.history_sql import (
    CATEGORY_COLUMNS,
    nan_to_null,
    distinct_values_sql,
)


class MatrixColumn(NamedTuple):
    table: str
    name: str
    sql_type: str

    @property
    def value(self) -> str:
        """The qualified column reference in ``joined``, before missing values are imputed."""
        return f"of_{self.table}.{self.name}"


_DAYS_PAST_DUE = "sk_dpd_max:bigint sk_dpd_mean sk_dpd_def_max:bigint sk_dpd_def_mean"

# Each history table's feature query and columns, in matrix order. Column types default to double.
_FEATURE_TABLES = {
    "bureau": (
        history_sql.BUREAU_FEATURES,
        """bureau_count:bigint credit_type_counts:list credit_active_counts:list amt_credit_sum
           amt_credit_sum_debt amt_credit_sum_overdue amt_credit_max_overdue
           credit_day_overdue:bigint cnt_credit_prolong:bigint days_credit:bigint""",
    ),
    "previous_application": (
        history_sql.PREVIOUS_FEATURES,
        """prev_app_count:bigint prev_status_counts:list amt_application amt_credit amt_annuity
           amt_down_payment cnt_payment days_decision:bigint""",
    ),
    "credit_card_balance": (
        history_sql.CREDIT_CARD_FEATURES,
        f"""cc_count:bigint {_DAYS_PAST_DUE} amt_balance amt_credit_limit_actual
            amt_drawings_atm_current amt_drawings_current amt_payment_current
            amt_payment_total_current amt_receivable_principal credit_utilization
            cc_status_counts:list""",
    ),
    "pos_cash_balance": (
        history_sql.POS_CASH_FEATURES,
        f"""pos_count:bigint {_DAYS_PAST_DUE} cnt_instalment cnt_instalment_future
            pos_status_counts:list""",
    ),
    "installments_payments": (
        history_sql.INSTALLMENT_FEATURES,
        "inst_count:bigint days_late_mean days_late_max payment_ratio amt_instalment amt_payment",
    ),
    "bureau_balance": (
        history_sql.BUREAU_BALANCE_FEATURES,
        "bb_months_count:bigint bb_status_counts:list",
    ),
}
HISTORY_TABLES = list(_FEATURE_TABLES)

MATRIX_COLUMNS = [
    MatrixColumn("application_train", *column) for column in APPLICATION_TYPES.items()
]
MATRIX_COLUMNS += [
    MatrixColumn(table, *f"{column}:double".split(":")[:2])
    for table, (_, columns) in _FEATURE_TABLES.items()
    for column in columns.split()
]

# Maps each category count column to the source column whose values it counts.
CATEGORY_COUNT_COLUMNS = {
    column: source_column
    for column, (_, source_column) in zip(
        (column for column in MATRIX_COLUMNS if column.sql_type == "list"),
        CATEGORY_COLUMNS,
    )
}


def joined(applications_table: str = "application_train") -> str:
    """Build a FROM clause that left-joins the applications to every history feature table."""
    return f"{applications_table} of_application_train" + "".join(
        f" LEFT JOIN ({features_sql}) of_{table} USING (sk_id_curr)"
        for table, (features_sql, _) in _FEATURE_TABLES.items()
    )


def coalesce_count_list(column: MatrixColumn) -> str:
    zeros = f"list_transform({distinct_values_sql(column.table, CATEGORY_COUNT_COLUMNS[column])}, lambda v: 0)"
    return f"coalesce({column.value}, {zeros})"


def _column_refs_by_type(sql_type: str) -> list[str]:
    return [column.value for column in MATRIX_COLUMNS if column.sql_type == sql_type]


_PACKED_COLUMNS = f"""
       [{each("coalesce({0}, 0)", _column_refs_by_type("bigint"))}] AS integer_values,
       [{each(f"coalesce({nan_to_null('{0}')}, 0)", _column_refs_by_type("double"))}] AS double_values,
       [{each(MODE_IMPUTED, STRINGS)}] AS string_values,
       {", ".join(f"{coalesce_count_list(column)} AS {column.name}" for column in CATEGORY_COUNT_COLUMNS)}
"""

FEATURE_MATRIX = f"SELECT sk_id_curr, target, {_PACKED_COLUMNS} FROM {joined()}"

NEW_APPLICANT_MATRIX = (
    f"SELECT sk_id_curr, {_PACKED_COLUMNS} FROM {joined('application_new')}"
)
