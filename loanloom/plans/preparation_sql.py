"""DuckDB SQL reference query for the model input built by ``preparation``."""

from loanloom.plans.encoding_sql import CATEGORY_CODE, FINITE_OR_ZERO, STRINGS, each
from loanloom.plans.matrix_sql import MATRIX_COLUMNS, coalesce_count_list, joined

_CONTINUOUS_FEATURES = ", ".join(
    (
        f"{coalesce_count_list(column)}::DOUBLE[]"
        if column.sql_type == "list"
        else f"[{FINITE_OR_ZERO.format(column.value)}]"
    )
    for column in MATRIX_COLUMNS
    if column.sql_type != "string"
)

MODEL_INPUT = f"""
WITH parts AS (
    SELECT sk_id_curr, target, flatten([{_CONTINUOUS_FEATURES}]) AS continuous,
           [{each(CATEGORY_CODE, STRINGS)}]::DOUBLE[] AS codes
    FROM {joined()}
)
SELECT sk_id_curr, target, (continuous || codes)::FLOAT[] AS features,
       len(continuous) AS first_category_index
FROM parts
"""
