"""DuckDB SQL reference queries for the ``sampling`` results that do not depend on random sampling."""

from loanloom.plans.encoding_sql import (
    MODE_IMPUTED,
    FINITE_OR_ZERO,
    NUMERIC_COLUMNS,
    STRINGS,
    each,
)

SPLIT_FINGERPRINTS = """
WITH pairs AS (
    SELECT *, count(*) OVER (PARTITION BY run_name, sk_id_curr) AS datasets,
           ('0x' || substr(sha256(sk_id_curr || ':' || dataset), 1, 15))::BIGINT AS term
    FROM (SELECT DISTINCT run_name, sk_id_curr, dataset FROM checkpoint_scores)
)
SELECT run_name, count(*) AS pair_count,
       count(DISTINCT sk_id_curr) FILTER (datasets > 1) AS overlap_count,
       sha256(count(*) || ':' || sum(term)) AS fingerprint
FROM pairs GROUP BY run_name
"""

# With two classes, the largest remainder method rounds the positive quota to the nearest integer (ties round down).
SPLIT_CLASS_BALANCE = """
WITH sizes AS (
    SELECT count(*) AS n, count(*) FILTER (target = 1) AS p,
           (3 * n + 19) // 20 AS test_n,
           coalesce((2 * test_n * p + n - 1) // nullif(2 * n, 0), 0) AS test_p,
           n - test_n AS m,
           (3 * m + 16) // 17 AS val_n,
           coalesce((2 * val_n * (p - test_p) + m - 1) // nullif(2 * m, 0), 0) AS val_p
    FROM application_train
), per_set AS (
    SELECT unnest(['train', 'val', 'test']) AS split,
           unnest([m - val_n, val_n, test_n]) AS row_count,
           unnest([p - test_p - val_p, val_p, test_p]) AS positives
    FROM sizes
)
SELECT *, row_count - positives AS negatives, negatives / nullif(positives, 0) AS positive_weight
FROM per_set
"""

# Brute-force search, only suitable for validating results on small tables.
MINORITY_NEIGHBOURS = f"""
WITH minority AS (
    SELECT sk_id_curr, [{each(FINITE_OR_ZERO, NUMERIC_COLUMNS)}] AS numbers, {each(MODE_IMPUTED + " AS {0}", STRINGS)}
    FROM application_train
    WHERE target = (SELECT (2 * sum(target) <= count(*))::BIGINT FROM application_train)
), deviations AS (
    SELECT stddev_pop(x) AS deviation
    FROM (SELECT unnest(range({len(NUMERIC_COLUMNS)})) AS place, unnest(numbers) AS x FROM minority)
    GROUP BY place
), distances AS (
    SELECT a.sk_id_curr, b.sk_id_curr AS neighbour_id,
           sqrt(list_distance(a.numbers, b.numbers) ** 2
                + (SELECT median(deviation) ** 2 FROM deviations)
                * ({each("(a.{0} IS DISTINCT FROM b.{0})::INT", STRINGS, " + ")})) AS distance
    FROM minority a JOIN minority b ON a.sk_id_curr <> b.sk_id_curr
)
SELECT sk_id_curr,
       row_number() OVER (PARTITION BY sk_id_curr ORDER BY distance, neighbour_id) AS neighbour_rank,
       neighbour_id, distance
FROM distances QUALIFY neighbour_rank <= 5
"""
