"""DuckDB SQL reference query for the applications after a CSV round trip."""

from loanloom.plans.encoding_sql import DOUBLES, INTEGERS, STRINGS, each
from loanloom.plans.history_sql import nan_to_null

_NULL_IF_MISSING = "if({0} IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'NULL', 'null', 'None'), NULL, {0})"

APPLICATIONS_AFTER_CSV = f"""
SELECT sk_id_curr, target,
       [{each("{0}", INTEGERS)}] AS integer_values,
       [{each(nan_to_null("{0}"), DOUBLES)}] AS double_values,
       [{each(_NULL_IF_MISSING, STRINGS)}] AS string_values
FROM application_train
"""
