"""DuckDB SQL reference queries for ``history``."""


def is_number(expr: str) -> str:
    """Build a predicate that is true when ``expr`` is neither null nor NaN.

    Avoids ``isnan``, which DuckDB evaluates from Parquet statistics that exclude NaN.
    """
    return f"coalesce(({expr})::VARCHAR NOT LIKE '%nan', false)"


def nan_to_null(expr: str) -> str:
    """Build an expression that replaces NaN with null."""
    return f"if({is_number(expr)}, {expr}, NULL)"


def _mean(expr: str) -> str:
    return nan_to_null(f"sum({nan_to_null(expr)}) / count({nan_to_null(expr)})")


def _sum(expr: str) -> str:
    return nan_to_null(f"coalesce(sum({nan_to_null(expr)}), 0)")


def _ratio(numerator: str, denominator: str) -> str:
    return f"""CASE WHEN NOT ({is_number(numerator)} AND {is_number(denominator)}) THEN NULL
                    WHEN {denominator} <> 0 THEN {nan_to_null(f"{numerator} / {denominator}")}
                    WHEN {denominator} = 0 AND {numerator} > 0 THEN 'inf'::DOUBLE
                    WHEN {denominator} = 0 AND {numerator} < 0 THEN '-inf'::DOUBLE END"""


def distinct_values_sql(table: str, column: str) -> str:
    return f"""(SELECT coalesce(list(DISTINCT {column} ORDER BY {column}), [])
                FROM {table} WHERE {column} IS NOT NULL)"""


def _category_counts(table: str, column: str) -> str:
    return f"""list_transform(
        {distinct_values_sql(table, column)},
        lambda wanted: len(list_filter(list({column}), lambda seen: seen = wanted)))"""


_DAYS_LATE = nan_to_null("days_entry_payment - days_instalment")
_PAYMENT_RATIO = _ratio("amt_payment", "amt_instalment")
_UTILIZATION = _ratio("amt_balance", "amt_credit_limit_actual")
_DAYS_PAST_DUE = """max(sk_dpd) AS sk_dpd_max, avg(sk_dpd) AS sk_dpd_mean,
       max(sk_dpd_def) AS sk_dpd_def_max, avg(sk_dpd_def) AS sk_dpd_def_mean"""

# Categorical columns of the history tables whose values are counted per applicant.
CATEGORY_COLUMNS = (
    ("bureau", "credit_type"),
    ("bureau", "credit_active"),
    ("previous_application", "name_contract_status"),
    ("credit_card_balance", "name_contract_status"),
    ("pos_cash_balance", "name_contract_status"),
    ("bureau_balance", "status"),
)

BUREAU_FEATURES = f"""
SELECT sk_id_curr,
       count(sk_id_bureau) AS bureau_count,
       {_category_counts("bureau", "credit_type")} AS credit_type_counts,
       {_category_counts("bureau", "credit_active")} AS credit_active_counts,
       {_sum("amt_credit_sum")} AS amt_credit_sum,
       {_sum("amt_credit_sum_debt")} AS amt_credit_sum_debt,
       {_sum("amt_credit_sum_overdue")} AS amt_credit_sum_overdue,
       max({nan_to_null("amt_credit_max_overdue")}) AS amt_credit_max_overdue,
       coalesce(sum(credit_day_overdue), 0)::BIGINT AS credit_day_overdue,
       coalesce(sum(cnt_credit_prolong), 0)::BIGINT AS cnt_credit_prolong,
       max(days_credit) AS days_credit
FROM bureau WHERE sk_id_curr IS NOT NULL GROUP BY sk_id_curr
"""

PREVIOUS_FEATURES = f"""
SELECT sk_id_curr,
       count(sk_id_prev) AS prev_app_count,
       {_category_counts("previous_application", "name_contract_status")} AS prev_status_counts,
       {_mean("amt_application")} AS amt_application,
       {_mean("amt_credit")} AS amt_credit,
       {_mean("amt_annuity")} AS amt_annuity,
       {_mean("amt_down_payment")} AS amt_down_payment,
       {_mean("cnt_payment")} AS cnt_payment,
       max(days_decision) AS days_decision
FROM previous_application WHERE sk_id_curr IS NOT NULL GROUP BY sk_id_curr
"""

CREDIT_CARD_FEATURES = f"""
SELECT sk_id_curr,
       count(sk_id_prev) AS cc_count,
       {_DAYS_PAST_DUE},
       {_mean("amt_balance")} AS amt_balance,
       {_mean("amt_credit_limit_actual")} AS amt_credit_limit_actual,
       {_mean("amt_drawings_atm_current")} AS amt_drawings_atm_current,
       {_mean("amt_drawings_current")} AS amt_drawings_current,
       {_mean("amt_payment_current")} AS amt_payment_current,
       {_mean("amt_payment_total_current")} AS amt_payment_total_current,
       {_mean("amt_receivable_principal")} AS amt_receivable_principal,
       {_mean(_UTILIZATION)} AS credit_utilization,
       {_category_counts("credit_card_balance", "name_contract_status")} AS cc_status_counts
FROM credit_card_balance WHERE sk_id_curr IS NOT NULL GROUP BY sk_id_curr
"""

POS_CASH_FEATURES = f"""
SELECT sk_id_curr,
       count(sk_id_prev) AS pos_count,
       {_DAYS_PAST_DUE},
       {_mean("cnt_instalment")} AS cnt_instalment,
       {_mean("cnt_instalment_future")} AS cnt_instalment_future,
       {_category_counts("pos_cash_balance", "name_contract_status")} AS pos_status_counts
FROM pos_cash_balance WHERE sk_id_curr IS NOT NULL GROUP BY sk_id_curr
"""

INSTALLMENT_FEATURES = f"""
SELECT sk_id_curr,
       count(sk_id_prev) AS inst_count,
       {_mean(_DAYS_LATE)} AS days_late_mean,
       max({_DAYS_LATE}) AS days_late_max,
       {_mean(_PAYMENT_RATIO)} AS payment_ratio,
       {_mean("amt_instalment")} AS amt_instalment,
       {_mean("amt_payment")} AS amt_payment
FROM installments_payments WHERE sk_id_curr IS NOT NULL GROUP BY sk_id_curr
"""

BUREAU_BALANCE_FEATURES = f"""
SELECT sk_id_curr,
       count(months_balance) AS bb_months_count,
       {_category_counts("bureau_balance", "status")} AS bb_status_counts
FROM bureau_balance JOIN bureau USING (sk_id_bureau)
WHERE sk_id_curr IS NOT NULL GROUP BY sk_id_curr
"""

INSTALLMENT_MEASURES = f"""
SELECT sk_id_curr, sk_id_prev, num_instalment_number,
       {_DAYS_LATE} AS days_late, {_PAYMENT_RATIO} AS payment_ratio
FROM installments_payments
"""

CARD_UTILIZATION = f"""
SELECT sk_id_curr, sk_id_prev, months_balance, {_UTILIZATION} AS credit_utilization
FROM credit_card_balance
"""

BUREAU_BALANCE_OWNERS = """
SELECT m.sk_id_bureau, months_balance, status, sk_id_curr, b.sk_id_bureau IS NULL AS is_orphan
FROM bureau_balance m LEFT JOIN bureau b ON m.sk_id_bureau = b.sk_id_bureau
"""


def with_owner(table: str) -> str:
    """Return a table expression for a history table that includes the applicant key ``sk_id_curr``."""
    return f"({BUREAU_BALANCE_OWNERS})" if table == "bureau_balance" else table


HISTORY_CATEGORY_COUNTS = "UNION ALL".join(f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, sk_id_curr,
       {column} AS category_value, count(*) AS row_count
FROM {with_owner(table)}
WHERE sk_id_curr IS NOT NULL AND {column} IS NOT NULL GROUP BY sk_id_curr, {column}
""" for table, column in CATEGORY_COLUMNS)

PAYMENTS_BY_CONTRACT = f"""
SELECT sk_id_prev,
       count({nan_to_null("amt_payment")}) AS amt_payment_count,
       {_sum("amt_payment")} AS amt_payment_sum,
       {_mean("amt_payment")} AS amt_payment_mean,
       max({nan_to_null("amt_payment")}) AS amt_payment_max,
       {_mean("amt_instalment")} AS amt_instalment,
       max({nan_to_null("days_entry_payment")}) AS days_entry_payment
FROM installments_payments WHERE sk_id_prev IS NOT NULL GROUP BY sk_id_prev
"""

BUREAU_INDICATORS = f"""
SELECT sk_id_bureau, sk_id_curr,
       list_transform({distinct_values_sql("bureau", "credit_type")},
                      lambda v: v IS NOT DISTINCT FROM credit_type) AS credit_type_flags,
       list_transform({distinct_values_sql("bureau", "credit_active")},
                      lambda v: v IS NOT DISTINCT FROM credit_active) AS credit_active_flags
FROM bureau
"""
