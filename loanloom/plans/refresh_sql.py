"""DuckDB SQL reference queries for ``refresh``, written as a full recomputation."""

from loanloom.plans.history_sql import POS_CASH_FEATURES, is_number
from loanloom.plans.matrix_sql import FEATURE_MATRIX

REFRESHED_POS_CASH_FEATURES = f"""
WITH changes AS (
    SELECT sk_id_curr,
           CASE count(*) FILTER (months_balance >= -1)
               WHEN 0 THEN 'kept' WHEN count(*) THEN 'inserted' ELSE 'updated' END AS row_change
    FROM pos_cash_balance GROUP BY sk_id_curr
)
SELECT * FROM ({POS_CASH_FEATURES}) JOIN changes USING (sk_id_curr)
"""

REFRESHED_FEATURE_MATRIX = f"""
SELECT *, EXISTS (
           SELECT 1 FROM installments_payments p
           WHERE p.sk_id_curr = m.sk_id_curr
             AND days_entry_payment >= -30 AND {is_number("days_entry_payment")}
       ) AS refreshed
FROM ({FEATURE_MATRIX}) m
"""
