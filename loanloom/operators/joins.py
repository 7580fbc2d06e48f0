"""Skew-tolerant many-to-one lookup joins, and one-to-one joins of feature tables."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    lit,
    map_from_arrays,
    sequence,
    spark_partition_id,
    try_element_at,
    when,
)

from loanloom.functions.columns import find_ambiguous_names, suffix_duplicate_names
from loanloom.functions.expressions import quote
from loanloom.runtime import estimate_size_bytes

# Keys with more rows than this are salted across multiple tasks.
HOT_KEY_ROWS = 100_000
# Only the most frequent keys are salted; any other key then holds under 0.1% of the rows.
MAX_HOT_KEYS = 1_000
# About 100 MB as a hash table of bigints.
MAX_BROADCAST_KEYS = 2_000_000
_HASHED_KEY_BYTES = 50

# Approximate ratio of hash table size to compressed file size for narrow rows.
_HASH_TABLE_GROWTH = 32

# Sampled rows and salt buckets for a key at the hot-key threshold; both scale with key frequency.
_SIGHTINGS_OF_A_HOT_KEY = 100
_SALTS_OF_A_HOT_KEY = 4
_SALT_COLUMN = "_salt"


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "left",
    hot_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Left- or inner-join ``facts`` to a ``lookup`` that has one row per key.

    Uses a plain join if either side is under Spark's broadcast threshold. Otherwise hot keys, including
    null, are salted: their rows are spread across tasks and the lookup row is replicated for each salt.
    Streams cannot be sampled in advance, so join each micro-batch separately to get salting.
    """
    skip_salting = facts.isStreaming or fits_broadcast(lookup) or fits_broadcast(facts)
    hot_key_salts = (
        {} if skip_salting else _estimate_hot_key_salts(facts, key, hot_rows)
    )
    if not hot_key_salts:
        return facts.join(lookup, key, how)

    key_column = col(quote(key))
    salt_count = when(key_column.isNull(), hot_key_salts.pop(None, 1))
    if hot_key_salts:
        salts_by_key = map_from_arrays(
            lit(list(hot_key_salts)), lit(list(hot_key_salts.values()))
        )
        salt_count = salt_count.when(
            key_column.isin(list(hot_key_salts)),
            try_element_at(salts_by_key, key_column),
        )
    salt_count = salt_count.otherwise(1)
    # Salt by input partition ID, which is stable across task retries, unlike row order in a partition.
    salted_facts = facts.withColumn(_SALT_COLUMN, spark_partition_id() % salt_count)
    replicated_lookup = lookup.withColumn(
        _SALT_COLUMN, explode(sequence(lit(0), salt_count - 1))
    )
    return salted_facts.join(replicated_lookup, [key, _SALT_COLUMN], how).drop(
        _SALT_COLUMN
    )


def semi_join_keys(
    df: DataFrame, keys: DataFrame, max_broadcast: int = MAX_BROADCAST_KEYS
) -> DataFrame:
    """Return the rows whose key is in ``keys``, a single-column DataFrame of distinct values.

    ``keys`` is counted first, so it should be cheap to read twice. A small key set is broadcast to
    avoid shuffling ``df``.
    """
    (key,) = keys.columns
    if can_broadcast_keys(keys, max_broadcast):
        return df.join(broadcast(keys), key, "left_semi")
    return lookup_join(df, keys, key, "inner")


def can_broadcast_keys(
    keys: DataFrame, max_broadcast: int = MAX_BROADCAST_KEYS
) -> bool:
    """Return whether a narrow table of keys has few enough rows to broadcast."""
    return keys.count() <= max_broadcast


def get_broadcast_key_limit(spark: SparkSession) -> int:
    """Return how many bigint keys fit in a hash table within the session's broadcast threshold."""
    return min(
        spark._jconf.autoBroadcastJoinThreshold() // _HASHED_KEY_BYTES,
        MAX_BROADCAST_KEYS,
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether Spark's size estimate of ``df`` is within the session's broadcast threshold."""
    return (
        estimate_size_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def hint_shuffle_unless_tiny(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join if ``df`` is under the broadcast threshold on disk but not in memory.

    Spark uses the compressed size, so millions of keys can fall under its threshold and then exhaust
    the heap while the broadcast is built. Tiny and clearly large tables get no hint.
    """
    if df.isStreaming:
        return df
    size = estimate_size_bytes(df)
    threshold = df.sparkSession._jconf.autoBroadcastJoinThreshold()
    return df.hint("merge") if size <= threshold < size * _HASH_TABLE_GROWTH else df


def _estimate_hot_key_salts(facts: DataFrame, key: str, hot_rows: int) -> dict:
    """Estimate each hot key's salt count from a sample. Missing a hot key only affects performance."""
    fraction = min(1.0, _SIGHTINGS_OF_A_HOT_KEY / hot_rows)
    hot_keys_df = (
        facts.selectExpr(f"{quote(key)} AS key")
        .sample(fraction, seed=0)
        .groupBy("key")
        .count()
        .filter(f"count > {hot_rows * fraction}")
        .orderBy(desc("count"))
        .limit(MAX_HOT_KEYS)
    )
    samples_per_salt = hot_rows * fraction / _SALTS_OF_A_HOT_KEY
    return {
        value: math.ceil(sample_count / samples_per_salt)
        for value, sample_count in hot_keys_df.collect()
    }


def bridge_join(
    children: DataFrame, parents: DataFrame, join_key: str, owner_key: str
) -> DataFrame:
    """Add the parent's ``owner_key`` to each child row. ``is_orphan`` flags rows without a parent."""
    owners_df = parents.selectExpr(
        quote(join_key), quote(owner_key), "false AS is_orphan"
    )
    return lookup_join(children, owners_df, join_key).selectExpr(
        *map(quote, children.columns),
        quote(owner_key),
        "coalesce(is_orphan, true) AS is_orphan",
    )


def star_join(spine: DataFrame, tables: Sequence[DataFrame], key: str) -> DataFrame:
    """Left-join tables with one row per key to ``spine``, in order. Duplicate names get _x and _y suffixes.

    Tables that come straight from an aggregation by ``key`` are already partitioned for the join,
    so only the spine is shuffled, and only once.
    """
    dfs = [spine, *tables]
    value_columns = [[name for name in df.columns if name != key] for df in dfs]
    output_names = suffix_duplicate_names(
        [name for columns in value_columns for name in columns]
    )
    if ambiguous := find_ambiguous_names([key, *output_names]):
        raise ValueError(
            f"Suffixes cannot tell these columns apart: {sorted(ambiguous)}."
        )

    # Pack columns into structs: a join copies a struct in one operation, but flat columns one by one.
    joined_df, *packed_dfs = (
        df.selectExpr(
            quote(key), f"struct({', '.join(map(quote, columns))}) AS _part_{i}"
        )
        for i, (df, columns) in enumerate(zip(dfs, value_columns))
    )
    for packed_df in packed_dfs:
        joined_df = joined_df.join(hint_shuffle_unless_tiny(packed_df), key, "left")

    field_paths = (
        f"_part_{i}.{quote(name)}"
        for i, columns in enumerate(value_columns)
        for name in columns
    )
    return joined_df.selectExpr(
        quote(key),
        *(f"{path} AS {quote(name)}" for path, name in zip(field_paths, output_names)),
    )
