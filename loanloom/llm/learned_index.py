"""Approximate nearest neighbour search using learned partitions.

A classifier fitted on a bounded sample assigns each vector to one partition. Each query probes the
partitions that the classifier rates most probable, and their vectors are ranked by exact Euclidean
distance. The number of probes needed for a target recall is calibrated against a brute-force search
over all rows.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    desc,
    explode,
    lit,
    row_number,
    size,
    xxhash64,
)

from loanloom.functions.frames import create_local_df
from loanloom.llm.arrays import lengths_to_offsets, slice_by_size
from loanloom.llm.routing import Router
from loanloom.llm.rows import bounded_sample
from loanloom.llm.staging import stage
from loanloom.llm.vectors import vectors_to_matrix, prepare_vectors

_SEARCH_RESULT_SCHEMA = "query_id long, id long, distance double"
_GRAPH_NEIGHBOURS = 10
_SAMPLE_ROWS_PER_PARTITION = 32
_MAX_PRODUCTS_PER_CHUNK = 2**20


@dataclass(frozen=True)
class LearnedIndex:
    """An index with one row of ``id``, ``vector`` and ``partition`` per valid vector. Created by ``build_index``."""

    rows: DataFrame
    router: Router | None
    sizes: np.ndarray
    seed: int

    def search(
        self,
        queries: DataFrame,
        k: int,
        probes: int,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
        tile_rows: int = 4_096,
    ) -> DataFrame:
        """Find each query's ``k`` nearest neighbours in its top ``probes`` partitions, or more if needed to reach ``k``.

        Returns ``query_id``, a 1-based ``rank``, ``neighbour_id`` and the exact ``distance``; ties go to the
        smaller id. A query never matches its own id, and invalid queries return no rows. To handle skew,
        each partition and its queries are compared in tiles of about ``tile_rows`` by ``tile_rows``.
        """
        spark = self.rows.sparkSession
        if self.router is None:
            return _select_top_k(create_local_df(spark, [], _SEARCH_RESULT_SCHEMA), k)
        valid_queries_df = prepare_vectors(queries, id_column, vector_column).filter(
            size("vector") == len(self.router.centre)
        )
        router, partition_sizes = self.router, self.sizes
        route_udf = arrow_udf(
            lambda vectors: _route_queries(router, partition_sizes, k, probes, vectors),
            "array<int>",
        )
        routed_df = stage(
            valid_queries_df.withColumn("partitions", route_udf("vector")),
            "routed-queries",
        )
        probes_df = routed_df.select(
            "id", "vector", explode("partitions").alias("partition")
        )

        tile_grid = [
            (
                partition,
                math.ceil(query_count / tile_rows),
                math.ceil(partition_sizes[partition] / tile_rows),
            )
            for partition, query_count in probes_df.groupBy("partition")
            .count()
            .collect()
        ]
        tile_grid = broadcast(
            create_local_df(
                spark, tile_grid, "partition int, across long, down long"
            ).filter("down > 0")
        )
        tile_keys = ["partition", "x", "y"]
        query_tiles_df = probes_df.join(tile_grid, "partition").selectExpr(
            "id",
            "vector",
            "partition",
            "pmod(xxhash64(id), across) AS x",
            "explode(sequence(0, down - 1)) AS y",
        )
        candidate_tiles_df = self.rows.join(tile_grid, "partition").selectExpr(
            "id",
            "vector",
            "partition",
            "explode(sequence(0, across - 1)) AS x",
            "pmod(xxhash64(id), down) AS y",
        )

        def rank_tile(tile_queries: pa.Table, candidates: pa.Table) -> pa.Table:
            return _find_nearest_candidates(tile_queries, candidates, k)

        return _select_top_k(
            query_tiles_df.groupBy(tile_keys)
            .cogroup(candidate_tiles_df.groupBy(tile_keys))
            .applyInArrow(rank_tile, _SEARCH_RESULT_SCHEMA),
            k,
        )

    def recall_by_probes(self, k: int, num_queries: int = 256) -> np.ndarray:
        """Return an array whose element p is the recall at ``k`` with p + 1 probes.

        Recall is measured on up to ``num_queries`` distinct indexed vectors, against a brute-force search of all rows.
        """
        if self.sizes.sum() < 2:
            return np.ones(max(len(self.sizes), 1))
        sample_queries = _sample_vectors(self.rows, num_queries, self.seed + 1)
        ground_truth_df = find_exact_neighbours(sample_queries, self.rows, k).select(
            "query_id", col("neighbour_id").alias("id")
        )
        neighbour_partitions = (
            self.rows.join(broadcast(ground_truth_df), "id")
            .select("query_id", "partition")
            .toArrow()
        )
        partition_ranks = np.argsort(
            self.router.rank(vectors_to_matrix(sample_queries["vector"])), axis=1
        )
        hit_ranks = partition_ranks[
            np.searchsorted(sample_queries["id"], neighbour_partitions["query_id"]),
            neighbour_partitions["partition"].to_numpy(),
        ]
        return np.bincount(hit_ranks, minlength=len(self.sizes)).cumsum() / len(
            hit_ranks
        )

    def probes_for(self, recall: float, k: int) -> int:
        """Return the minimum number of probes whose measured recall is at least ``recall``."""
        return int(np.searchsorted(self.recall_by_probes(k), recall)) + 1


def build_index(
    embeddings: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    partitions: int | None = None,
    sample_rows: int = 8_192,
    seed: int = 42,
) -> LearnedIndex:
    """Fit partitions on at most ``sample_rows`` distinct vectors and assign every valid vector to one.

    The partition count defaults to sqrt(n) / 4, capped at one partition per 32 sampled vectors. Vectors are
    excluded if they are null, zero, contain non-finite values or differ from the most common dimension. Rows
    with a null id are dropped, and duplicate ids are resolved by keeping the greatest vector. Searching an
    empty index returns no rows.
    """
    vectors_df = prepare_vectors(embeddings, id_column, vector_column).filter(
        "vector IS NOT NULL"
    )
    most_common_dim = (
        vectors_df.groupBy(size("vector").alias("length"))
        .count()
        .orderBy(desc("count"), "length")
        .first()
    )
    if most_common_dim is None:
        return LearnedIndex(
            vectors_df.withColumn("partition", lit(0)),
            None,
            np.zeros(0, np.int64),
            seed,
        )
    vectors_df = vectors_df.filter(size("vector") == most_common_dim["length"])

    sample = _sample_vectors(vectors_df, sample_rows, seed)
    target_partitions = partitions or min(
        math.isqrt(most_common_dim["count"]) // 4,
        len(sample) // _SAMPLE_ROWS_PER_PARTITION,
    )
    knn_graph = _build_neighbour_graph(
        sample, vectors_df.sparkSession.createDataFrame(sample)
    )
    router = Router.fit(
        vectors_to_matrix(sample["vector"]),
        knn_graph,
        min(max(target_partitions, 1), len(sample)),
        seed,
    )

    def assign_partition(vectors: pa.Array) -> pa.Array:
        return pa.array(router.rank(vectors_to_matrix(vectors))[:, 0], pa.int32())

    indexed_df = stage(
        vectors_df.withColumn(
            "partition", arrow_udf(assign_partition, "int")("vector")
        ),
        "learned-index",
    )
    partition_sizes = dict(indexed_df.groupBy("partition").count().collect())
    return LearnedIndex(
        indexed_df,
        router,
        np.array(
            [
                partition_sizes.get(partition, 0)
                for partition in range(router.partitions)
            ]
        ),
        seed,
    )


def find_exact_neighbours(
    queries: pa.Table, vectors_df: DataFrame, k: int
) -> DataFrame:
    """Run a brute-force ``search`` for a bounded table of queries with ``id`` and ``vector`` columns."""

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _find_nearest_candidates(
                queries, pa.table(batch), k
            ).to_batches()

    return _select_top_k(
        vectors_df.select("id", "vector").mapInArrow(
            search_batches, _SEARCH_RESULT_SCHEMA
        ),
        k,
    )


def _sample_vectors(vectors_df: DataFrame, sample_size: int, seed: int) -> pa.Table:
    """Sample at most ``sample_size`` distinct vectors by hash and return them sorted by id."""
    hashes_df = vectors_df.groupBy(xxhash64(lit(seed), "vector").alias("draw")).agg(
        F.min("id").alias("id")
    )
    sampled_ids_df = bounded_sample(
        hashes_df, col("draw"), sample_size, hashes_df.count()
    ).select("id")
    return (
        vectors_df.join(broadcast(sampled_ids_df), "id")
        .select("id", "vector")
        .toArrow()
        .sort_by("id")
    )


def _build_neighbour_graph(sample: pa.Table, sample_df: DataFrame) -> np.ndarray:
    edges = find_exact_neighbours(sample, sample_df, _GRAPH_NEIGHBOURS).toArrow()
    edges = edges.sort_by([("query_id", "ascending"), ("rank", "ascending")])
    return np.searchsorted(sample["id"], edges["neighbour_id"]).reshape(len(sample), -1)


def _route_queries(
    router: Router, partition_sizes: np.ndarray, k: int, probes: int, vectors: pa.Array
) -> pa.Array:
    ranked_partitions = router.rank(vectors_to_matrix(vectors))
    preceding_rows = (
        np.cumsum(partition_sizes[ranked_partitions], axis=1)
        - partition_sizes[ranked_partitions]
    )
    is_probed = (np.arange(router.partitions) < probes) | (preceding_rows <= k)
    return pa.ListArray.from_arrays(
        lengths_to_offsets(is_probed.sum(axis=1)),
        ranked_partitions[is_probed].astype(np.int32),
    )


def _find_nearest_candidates(
    queries: pa.Table, candidates: pa.Table, k: int
) -> pa.Table:
    """Return each query's ``k`` nearest candidates, shortlisted by matrix products with a tolerance for rounding error."""
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if len(queries) and len(candidates):
        query_ids = queries["id"].to_numpy()
        candidate_ids = candidates["id"].to_numpy()
        query_matrix = vectors_to_matrix(queries["vector"])
        candidate_matrix = vectors_to_matrix(candidates["vector"])
        query_sq_norms = np.square(query_matrix).sum(axis=1)
        candidate_sq_norms = np.square(candidate_matrix).sum(axis=1)
        tolerance = 4 * (query_matrix.shape[1] + 2) * np.finfo(float).eps
        for chunk in slice_by_size(
            np.full(len(query_matrix), len(candidate_matrix)), _MAX_PRODUCTS_PER_CHUNK
        ):
            partial_sq_distances = (
                candidate_sq_norms - 2 * query_matrix[chunk] @ candidate_matrix.T
            )
            is_not_self = query_ids[chunk, None] != candidate_ids
            upper_bounds = np.where(
                is_not_self,
                partial_sq_distances + tolerance * candidate_sq_norms,
                np.inf,
            )
            upper_bounds.partition(kth := min(k, len(candidate_ids)) - 1, axis=1)
            cutoff = upper_bounds[:, kth] + 2 * tolerance * query_sq_norms[chunk]
            rows, cols = np.nonzero(
                is_not_self
                & (
                    partial_sq_distances - tolerance * candidate_sq_norms
                    <= cutoff[:, None]
                )
            )
            distances = _compute_pair_distances(
                query_matrix[chunk], candidate_matrix, rows, cols
            )
            order = np.lexsort((candidate_ids[cols], distances, rows))
            top_k = order[np.arange(len(rows)) - np.searchsorted(rows, rows) < k]
            results.append(
                (
                    query_ids[chunk][rows[top_k]],
                    candidate_ids[cols[top_k]],
                    distances[top_k],
                )
            )
    return pa.table(
        [np.concatenate(arrays) for arrays in zip(*results)],
        names=["query_id", "id", "distance"],
    )


def _compute_pair_distances(
    left: np.ndarray,
    right: np.ndarray,
    left_indices: np.ndarray,
    right_indices: np.ndarray,
) -> np.ndarray:
    distances = np.empty(len(left_indices))
    for chunk in slice_by_size(
        np.full(len(left_indices), left.shape[1]), _MAX_PRODUCTS_PER_CHUNK
    ):
        distances[chunk] = np.sqrt(
            np.square(left[left_indices[chunk]] - right[right_indices[chunk]]).sum(
                axis=1
            )
        )
    return distances


def _select_top_k(candidates_df: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(Window.partitionBy("query_id").orderBy("distance", "id"))
    ranked_df = candidates_df.select(
        "query_id", rank.alias("rank"), col("id").alias("neighbour_id"), "distance"
    )
    return ranked_df.filter(col("rank") <= k)
