"""Connected components over links that are computed per tile, without materializing every linked pair."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit

from loanloom.llm.staging import Scratch
from loanloom.operators.joins import lookup_join

# Per-tile output for each linked node: the smallest node reachable within the tile, and its link count.
TILE_LINKS_SCHEMA = "node long, parent long, links long"


class DistinctNodes(NamedTuple):
    """Deduplicated nodes: the smallest id in each group of identical rows, and the group size ``copies``."""

    ids: np.ndarray
    copies: np.ndarray


def collapse_exact_duplicates(df: DataFrame, scratch: Scratch) -> DataFrame:
    """Replace ``digest`` with its group's smallest id, ``node``, and size, ``copies``. Null digests never match."""
    non_null_df = df.filter("digest IS NOT NULL")
    groups_df = non_null_df.groupBy("digest").agg(
        F.min("id").alias("node"), count("*").alias("copies")
    )
    joined_df = lookup_join(
        non_null_df, scratch.stage(groups_df.filter("copies > 1")), "digest"
    )
    combined_df = joined_df.unionByName(
        df.filter("digest IS NULL"), allowMissingColumns=True
    ).drop("digest")
    return scratch.stage(
        combined_df.withColumn("node", coalesce("node", "id")).fillna(1, ["copies"])
    )


def summarize_tile_links(
    left: DistinctNodes, right: DistinctNodes, adjacency: np.ndarray
) -> Iterator[tuple[int, int, int]]:
    """Reduce a ``left`` by ``right`` adjacency matrix, with each link marked once, to TILE_LINKS_SCHEMA rows."""
    row_mask = adjacency.any(axis=1)
    column_mask = adjacency.any(axis=0)
    if not row_mask.any():
        return
    adjacency = adjacency[row_mask][:, column_mask]
    left, right = DistinctNodes(*(field[row_mask] for field in left)), DistinctNodes(
        *(field[column_mask] for field in right)
    )

    left_parents = left.ids
    right_parents = right.ids
    previous_parents = None
    while not np.array_equal(left_parents, previous_parents):
        previous_parents = left_parents
        right_parents = np.where(
            adjacency, np.minimum.outer(left_parents, right_parents), right_parents
        ).min(axis=0)
        left_parents = np.where(adjacency, right_parents, left_parents[:, None]).min(
            axis=1
        )
    yield from zip(
        left.ids.tolist(), left_parents.tolist(), (adjacency @ right.copies).tolist()
    )
    yield from zip(
        right.ids.tolist(), right_parents.tolist(), (left.copies @ adjacency).tolist()
    )


def links_to_batch(links: Iterable[tuple[int, int, int]]) -> pa.RecordBatch:
    columns = np.array(list(links), np.int64).reshape(-1, 3).T
    return pa.record_batch(list(columns), names=["node", "parent", "links"])


def assign_components(
    members_df: DataFrame, links_df: DataFrame, scratch: Scratch
) -> DataFrame:
    """Replace each row's ``node`` and ``copies`` with ``n_links``, ``component_id`` and ``kept``.

    ``links_df`` is a materialized TILE_LINKS_SCHEMA table. Exact duplicates count as linked to each other.
    """
    link_counts_df = links_df.groupBy("node").agg(F.sum("links").alias("links"))
    nodes_df = scratch.stage(
        link_counts_df.join(
            find_connected_components(links_df, scratch), "node", "left"
        )
    )
    component_id = coalesce("parent", "node")
    output_columns = {
        "n_links": coalesce("links", lit(0)) + col("copies") - 1,
        "component_id": component_id,
        "kept": col("id") == component_id,
    }
    return (
        lookup_join(members_df, nodes_df, "node")
        .withColumns(output_columns)
        .drop("node", "copies", "links", "parent")
    )


def find_connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Map each non-root ``node`` to its ``parent``, the smallest node in its connected component.

    Alternates the large-star and small-star steps of Kiveris et al. (2014), which shorten paths
    geometrically. Neighbours are only aggregated to their minimum, never collected into lists.
    """
    edges = scratch.stage(_orient_edges(edges))
    while not _is_star_forest(edges):
        grandparents = _min_parent_per_node(edges).withColumnRenamed("node", "parent")
        large_star = lookup_join(edges, grandparents, "parent").selectExpr(
            "node", "coalesce(lowest, parent) AS parent"
        )
        large_star = scratch.stage(large_star.distinct())
        small_star = lookup_join(
            large_star, _min_parent_per_node(large_star), "node"
        ).selectExpr("if(parent = lowest, node, parent) AS node", "lowest AS parent")
        previous_edges = edges
        edges = scratch.stage(small_star.distinct())
        scratch.discard(previous_edges, large_star)
    return edges


def _orient_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.filter("node != parent")
    return non_loop_edges.selectExpr(
        "greatest(node, parent) AS node", "least(node, parent) AS parent"
    ).distinct()


def _min_parent_per_node(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("lowest"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a parent appears in exactly one edge."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, parent, false) AS (node, has_parent)"
    )
    degrees = endpoints.groupBy("node").agg(
        expr("any(has_parent) AND count(*) > 1 AS is_inner")
    )
    return degrees.filter("is_inner").isEmpty()
