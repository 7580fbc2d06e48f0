"""Near-duplicate embedding detection using p-stable LSH (Datar et al., 2004) and exact cosine verification.

For unit vectors, a minimum cosine similarity is equivalent to a maximum Euclidean distance. Each hash
table quantizes several Gaussian projections into equal-width bins, and vectors that match on all of them
share a bucket. Bucket keys are shuffled for every vector, but the vectors themselves are only sent to
buckets with at least two members. A pair is linked only in the first table where it collides, so it is
counted once without materializing the candidate pairs.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    sha2,
    struct,
    to_json,
    unhex,
    when,
    xxhash64,
)

from loanloom.llm.arrays import combine_hashes
from loanloom.llm.components import (
    TILE_LINKS_SCHEMA,
    DistinctNodes,
    assign_components,
    links_to_batch,
    collapse_exact_duplicates,
    summarize_tile_links,
)
from loanloom.llm.rows import column
from loanloom.llm.staging import Scratch, stage
from loanloom.llm.vectors import vectors_to_matrix, prepare_vectors, l2_normalize_rows
from loanloom.operators.joins import lookup_join

# Quantization width, as a multiple of the maximum distance between linked vectors.
_BUCKET_WIDTH_IN_RADII = 6.0


@dataclass(frozen=True)
class StableHashes:
    """``tables`` LSH functions, each with ``projections`` projections quantized into bins of size ``width``."""

    tables: int
    projections: int
    width: float
    seed: int

    @classmethod
    def for_search(
        cls, min_cosine: float, miss_rate: float, vectors: int, seed: int
    ) -> "StableHashes":
        """Choose enough projections that orthogonal vectors rarely collide at this dataset size, and
        enough tables that a pair at exactly ``min_cosine`` is missed with probability at most ``miss_rate``.
        """
        radius = math.sqrt(2 - 2 * min_cosine)
        width = _BUCKET_WIDTH_IN_RADII * radius
        projections = math.ceil(
            math.log(20 * max(vectors, 1))
            / -math.log(_collision_probability(math.sqrt(2), width))
        )
        table_collision_prob = _collision_probability(radius, width) ** projections
        return cls(
            math.ceil(math.log(miss_rate) / math.log1p(-table_collision_prob)),
            projections,
            width,
            seed,
        )

    def buckets(self, vectors: pa.Array) -> pa.Array:
        """Return each vector's bucket key per table. Vectors of different dimensions get different buckets."""
        dims = pc.list_value_length(vectors).to_numpy()
        keys = np.empty((len(vectors), self.tables), np.uint64)
        for dim in np.unique(dims).tolist():
            unit_vectors = l2_normalize_rows(
                vectors_to_matrix(vectors.filter(dims == dim))
            )
            rng = np.random.default_rng([self.seed, dim])
            for table in range(self.tables):
                projected = (
                    rng.standard_normal((self.projections, dim)) @ unit_vectors.T
                )
                bins = np.floor(
                    projected / self.width + rng.random((self.projections, 1))
                ).astype(np.int64)
                keys[dims == dim, table] = combine_hashes(
                    bins.view(np.uint64)
                ) + np.uint64(dim)
        return pa.FixedSizeListArray.from_arrays(
            keys.view(np.int64).ravel(), self.tables
        ).cast(pa.list_(pa.int64()))


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    within: str | None = None,
    min_cosine: float = 0.98,
    miss_rate: float = 1e-4,
    part_size: int = 256,
    seed: int = 42,
) -> DataFrame:
    """Link vectors whose double-precision cosine similarity is at least ``min_cosine``, with no false positives.

    Returns one row per id with ``n_links`` (number of directly linked vectors), ``component_id`` (smallest
    id in the connected component) and ``kept`` (whether the id equals ``component_id``). Every bucket is
    verified exhaustively regardless of size, in tiles that pair two parts of about ``part_size`` vectors.

    Vectors are compared only if they have the same dimension and, when ``within`` is set, the same
    non-null value in that column. Null vectors, zero vectors and vectors with non-finite values are never
    linked. Rows with a null id are dropped, and duplicate ids are resolved by keeping the greatest vector.
    """
    if not (0 < min_cosine < 1 and 0 < miss_rate < 1):
        raise ValueError("The least cosine and the miss rate must lie between 0 and 1.")
    scope = lit(0) if within is None else column(within)
    vectors_df = prepare_vectors(embeddings, id_column, vector_column, scope=scope)
    is_comparable = col("vector").isNotNull() & col("scope").isNotNull()
    content_hash = when(
        is_comparable, unhex(sha2(to_json(struct("scope", "vector")), 256))
    )

    with Scratch("vector-dedup-work") as scratch:
        vectors_df = scratch.stage(vectors_df.withColumn("digest", content_hash))
        members_df = collapse_exact_duplicates(
            vectors_df.select("id", "digest"), scratch
        )
        lsh = StableHashes.for_search(min_cosine, miss_rate, vectors_df.count(), seed)
        distinct_df = (
            vectors_df.filter(is_comparable)
            .drop("digest")
            .join(members_df.filter("id = node").drop("node"), "id")
        )
        nodes_df = scratch.stage(
            distinct_df.withColumn(
                "buckets", arrow_udf(lsh.buckets, "array<long>")("vector")
            )
        )
        tiles_df = _build_tiles(nodes_df, part_size, scratch)
        links_df = scratch.stage(
            tiles_df.mapInArrow(partial(_verify_tiles, min_cosine), TILE_LINKS_SCHEMA)
        )
        result_df = stage(
            assign_components(members_df, links_df, scratch), "vector-dedup"
        )
    return result_df.select(
        col("id").alias(id_column), "n_links", "component_id", "kept"
    )


def _collision_probability(distance: float, width: float) -> float:
    """Return the probability that two points ``distance`` apart fall into the same bin of one projection."""
    ratio = width / distance
    return (
        math.erf(ratio / math.sqrt(2))
        + math.sqrt(2 / math.pi) * math.expm1(-(ratio**2) / 2) / ratio
    )


def _build_tiles(nodes_df: DataFrame, part_size: int, scratch: Scratch) -> DataFrame:
    """Split buckets with multiple vectors into parts, and collect the ``members`` of each part and pair of parts."""
    entries_df = nodes_df.select(
        "id", "scope", posexplode("buckets").alias("table", "key")
    ).selectExpr("id", "table", "xxhash64(scope, table, key) AS bucket")
    bucket_sizes_df = entries_df.groupBy("bucket").count().filter("count > 1")
    part_counts_df = scratch.stage(
        bucket_sizes_df.select("bucket", ceil(col("count") / part_size).alias("parts"))
    )
    salted_df = lookup_join(entries_df, part_counts_df, "bucket", "inner").withColumn(
        "part", pmod(xxhash64("id"), "parts")
    )
    replicated_df = salted_df.join(nodes_df, "id").withColumn(
        "other", explode(sequence(lit(0), col("parts") - 1))
    )
    tile_keys = [
        "scope",
        "table",
        "bucket",
        least("part", "other"),
        greatest("part", "other"),
    ]
    members_agg = collect_list(
        struct("id", "copies", "part", "vector", "buckets")
    ).alias("members")
    return (
        replicated_df.groupBy(*tile_keys)
        .agg(members_agg, expr("any(part = other) AS is_one_part"))
        .select("table", "is_one_part", "members")
    )


def _verify_tiles(
    min_cosine: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tiles = zip(
            batch["table"].to_pylist(),
            batch["is_one_part"].to_pylist(),
            batch["members"],
        )
        yield links_to_batch(
            link for tile in tiles for link in _links(min_cosine, *tile)
        )


def _links(
    min_cosine: float, table: int, is_one_part: bool, tile: pa.ListScalar
) -> Iterator[tuple[int, int, int]]:
    *scalar_fields, vectors, buckets = tile.values.flatten()
    ids, copies, parts = (values.to_numpy() for values in scalar_fields)
    unit_vectors = l2_normalize_rows(vectors_to_matrix(vectors))
    earlier_buckets = buckets.flatten().to_numpy().reshape(len(ids), -1)[:, :table]

    left_mask = parts == parts.min()
    right_mask = left_mask if is_one_part else ~left_mask
    is_linked = unit_vectors[left_mask] @ unit_vectors[right_mask].T >= min_cosine
    if is_one_part:
        is_linked = np.triu(is_linked, 1)
    is_linked &= (
        earlier_buckets[left_mask][:, None] != earlier_buckets[right_mask]
    ).all(axis=2)
    return summarize_tile_links(
        DistinctNodes(ids[left_mask], copies[left_mask]),
        DistinctNodes(ids[right_mask], copies[right_mask]),
        is_linked,
    )
