"""A k-nearest-neighbour self-join using the mixed distance of SMOTE-NC (Chawla et al., 2002).

1. Points are partitioned into cells of nearby points, all of about the same size.
2. Each point is searched against its own cell. The k-th distance there is a search radius that no
   true neighbour can exceed.
3. It is then searched against only the other cells that intersect that radius. Approximate search
   probes at most a fixed number of the nearest cells, so work per point does not grow with the data.
4. The few candidates per point are ranked.

Each task processes one cell and a bounded number of query points at a time, and each cell returns
at most k candidates per point. Large groups of duplicate points are filtered out first, as their
neighbours are known without a search.
"""

import math
import statistics
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import arrow_udf, broadcast, ceil, count, expr

from loanloom.functions.expressions import literal, quote
from loanloom.functions.frames import create_local_df
from loanloom.functions.hashing import seeded_uniform
from loanloom.operators.cells import CellTree
from loanloom.operators.distances import Points
from loanloom.operators.joins import MAX_BROADCAST_KEYS, lookup_join
from loanloom.operators.scaling import Scaler
from loanloom.operators.vectors import to_matrix
from loanloom.runtime import checkpoint


class SearchScope(NamedTuple):
    """Per-point search limits: ``share`` scales the search radius and ``cells`` caps the cells probed."""

    share: float
    cells: int | None


EXACT = SearchScope(1.0, None)
APPROXIMATE = SearchScope(0.5, 48)

CELL_ROWS = 1_024
SAMPLE_ROWS_PER_CELL = 16
# Tree levels fitted per pass, which limits each fit to about 2**10 * 16 rows.
LEVELS_AT_ONCE = 10
# The tree is sent to every task and takes 150 MB at this depth.
MAX_TREE_DEPTH = 24
# Hot cells are replicated, so that each replica handles at most about this many query points.
MAX_VISITORS = 2**17

_CANDIDATE_SCHEMA = "id bigint, neighbour_id bigint, distance double"
_LOCAL_RESULT_SCHEMA = (
    "radius double, visits array<bigint>, ids array<bigint>, distances array<double>"
)


def find_nearest_neighbours(
    df: DataFrame,
    key: str,
    k: int = 5,
    reach: SearchScope = EXACT,
    cell_rows: int = CELL_ROWS,
) -> DataFrame:
    """Return each row's ``k`` nearest other rows as ``neighbour_rank``, ``neighbour_id`` and ``distance``.

    ``df`` must have a unique bigint ``key`` and the array columns ``continuous`` and ``categories``.
    It is read several times, so checkpoint it if it is expensive to compute.

    Each category mismatch counts as a difference equal to the median standard deviation of the
    continuous features. Ties are broken by the smaller key. With a limited ``reach`` some neighbours
    may be missed, but all returned distances are exact.
    """
    spark = df.sparkSession
    points_df = df.selectExpr(f"bigint({quote(key)}) AS id", "continuous", "categories")
    scaler = Scaler.fit(points_df)
    if not scaler.deviations and not points_df.isEmpty():
        raise ValueError("Distances need at least one continuous feature.")

    if scaler.row_count < 2:
        ranked_df = _select_top_k(create_local_df(spark, [], _CANDIDATE_SCHEMA), k)
    else:
        penalty = statistics.median(scaler.deviations) ** 2
        ranked_df = _NeighbourSearch(k, reach, penalty, cell_rows).around_copies(
            points_df, scaler.row_count
        )
    return ranked_df.withColumnRenamed("id", key)


def fit_cell_tree(points_df: DataFrame, row_count: int, cell_rows: int) -> CellTree:
    """Fit a tree that partitions ``row_count`` points into cells of about ``cell_rows`` rows.

    ``points_df`` must have ``id``, ``continuous`` and the jitter column ``nudge``. The top levels are
    fitted on one bounded sample, then each cell is split further using its own sample.
    """
    depth = max(math.ceil(math.log2(row_count / cell_rows)), 0)
    if depth > MAX_TREE_DEPTH:
        raise ValueError(
            f"{row_count} points make too many cells of {cell_rows}; choose larger ones."
        )
    sampling_df = points_df.selectExpr(
        "continuous", "nudge", f"{seeded_uniform(0, 'cells', 'id')} AS lot"
    )

    def sample_points(levels: int, multiplier: int = 1) -> DataFrame:
        return sampling_df.filter(
            f"lot < {literal(multiplier * SAMPLE_ROWS_PER_CELL * 2**levels / row_count)}"
        )

    fitted_depth = min(depth, LEVELS_AT_ONCE)
    root_sample = (
        sample_points(fitted_depth, multiplier=2)
        .orderBy("lot")
        .limit(SAMPLE_ROWS_PER_CELL * 2**fitted_depth)
        .toArrow()
    )
    tree = CellTree.fit(
        to_matrix(root_sample["continuous"]),
        root_sample["nudge"].to_numpy(),
        fitted_depth,
    )
    while levels := min(depth - fitted_depth, LEVELS_AT_ONCE):
        fitted_depth += levels
        tree = _deepen_tree(tree, sample_points(fitted_depth), levels)
    return tree


def _deepen_tree(tree: CellTree, sample_df: DataFrame, levels: int) -> CellTree:
    basis = tree.basis

    def fit_subtree(cell: pa.Table) -> pa.Table:
        subtree = CellTree.along(
            basis, to_matrix(cell["continuous"]), cell["nudge"].to_numpy(), levels
        )
        return pa.table(
            {
                "cell": cell["cell"][:1],
                "axes": [subtree.axes.tobytes()],
                "cuts": [subtree.cuts.tobytes()],
            }
        )

    shape = (tree.cell_count, 2**levels - 1)
    axes = np.zeros(shape, np.uint8)
    cuts = np.zeros(shape)
    subtrees_df = _repartition_and_group(
        _assign_cells(sample_df, tree), "cell"
    ).applyInArrow(fit_subtree, "cell bigint, axes binary, cuts binary")
    for row in subtrees_df.collect():
        axes[row.cell], cuts[row.cell] = np.frombuffer(
            row.axes, np.uint8
        ), np.frombuffer(row.cuts)
    return tree.grafted(axes, cuts)


def _assign_cells(points_df: DataFrame, tree: CellTree) -> DataFrame:
    @arrow_udf("bigint")
    def cell_of(continuous: pa.Array, jitter: pa.Array) -> pa.Array:
        return pa.array(tree.cell_of(to_matrix(continuous), jitter.to_numpy()))

    return points_df.withColumn("cell", cell_of("continuous", "nudge"))


def _select_top_k(candidates_df: DataFrame, k: int) -> DataFrame:
    rank_expr = "row_number() OVER (PARTITION BY id ORDER BY distance, neighbour_id)"
    return (
        candidates_df.selectExpr("*", f"{rank_expr} AS rank")
        .filter(f"rank <= {k}")
        .selectExpr("id", "bigint(rank) AS neighbour_rank", "neighbour_id", "distance")
    )


@dataclass(frozen=True)
class _NeighbourSearch:
    k: int
    reach: SearchScope
    penalty: float
    cell_rows: int

    def around_copies(self, points_df: DataFrame, row_count: int) -> DataFrame:
        """Run the search, keeping only the first k + 1 of each group of duplicates if any group is large.

        Later duplicates are never selected as neighbours, and share the neighbours of the last one kept.
        """
        dedup_columns = "continuous, categories" if self.penalty else "continuous"
        duplicate_counts_df = points_df.groupBy(
            expr(f"xxhash64({dedup_columns})")
        ).count()
        if duplicate_counts_df.filter(f"count > {self.cell_rows / 2}").isEmpty():
            return self._run(points_df, row_count)

        digest_expr = f"sha2(to_json(struct({dedup_columns})), 256)"
        digests_df = checkpoint(points_df.selectExpr("id", f"{digest_expr} AS digest"))
        row_number_expr = "row_number() OVER (PARTITION BY digest ORDER BY id)"
        retained_df = checkpoint(
            digests_df.selectExpr("*", f"{row_number_expr} AS nth").filter(
                f"nth <= {self.k + 1}"
            )
        )
        neighbours_df = checkpoint(
            self._run(
                checkpoint(points_df.join(retained_df, "id", "left_semi")),
                retained_df.count(),
            )
        )
        neighbours_by_digest_df = (
            neighbours_df.join(retained_df.filter(f"nth = {self.k + 1}"), "id")
            .groupBy("digest")
            .agg(
                expr(
                    "collect_list(struct(neighbour_rank, neighbour_id, distance)) AS answer"
                )
            )
        )
        duplicates_df = lookup_join(
            digests_df.join(retained_df, "id", "left_anti"),
            neighbours_by_digest_df,
            "digest",
        )
        return neighbours_df.unionByName(
            duplicates_df.selectExpr("id", "inline(answer)")
        )

    def _run(self, points_df: DataFrame, row_count: int) -> DataFrame:
        jittered_df = points_df.selectExpr(
            "*", f"{seeded_uniform(0, 'nudge', 'id')} AS nudge"
        )
        tree = fit_cell_tree(jittered_df, row_count, self.cell_rows)
        assigned_df = _assign_cells(jittered_df, tree).drop("nudge")
        local_results_df = checkpoint(
            _repartition_and_group(assigned_df, "cell").applyInArrow(
                lambda cell: self._search_home(cell, tree),
                f"{assigned_df.schema.toDDL()}, {_LOCAL_RESULT_SCHEMA}",
            )
        )

        point_columns = ["id", "continuous", "categories"]
        probes_df = local_results_df.selectExpr(
            *point_columns, "radius", "explode(visits) AS cell"
        )
        replica_counts_df = checkpoint(
            probes_df.groupBy("cell").agg(
                ceil(count("*") / MAX_VISITORS).alias("copies")
            )
        )
        if tree.cell_count <= MAX_BROADCAST_KEYS:
            replica_counts_df = broadcast(replica_counts_df)
        queries_df = probes_df.join(replica_counts_df, "cell").selectExpr(
            *probes_df.columns, "pmod(xxhash64(id), copies) AS copy"
        )
        replicas_df = local_results_df.join(replica_counts_df, "cell").selectExpr(
            *point_columns, "cell", "explode(sequence(0, copies - 1)) AS copy"
        )
        search_input_df = queries_df.unionByName(replicas_df, allowMissingColumns=True)
        cross_cell_matches_df = _repartition_and_group(
            search_input_df, "cell", "copy"
        ).applyInArrow(lambda group: self._search_abroad(group), _CANDIDATE_SCHEMA)
        local_matches_df = local_results_df.selectExpr(
            "id", "inline(arrays_zip(ids, distances)) AS (neighbour_id, distance)"
        )
        return _select_top_k(
            local_matches_df.unionByName(cross_cell_matches_df), self.k
        )

    def _search_home(self, cell: pa.Table, tree: CellTree) -> pa.Table:
        """Add each point's neighbours within its own cell, its search radius, and the other cells to probe."""
        points = Points.from_arrow(cell, self.penalty)
        rows = np.arange(len(cell))
        radii = np.full(len(cell), np.inf)
        query_rows, neighbour_rows, distances = points.closest(
            rows, rows, radii, self.k
        )
        match_counts = np.bincount(query_rows, minlength=len(cell))
        radii[match_counts == self.k] = distances[
            np.cumsum(match_counts)[match_counts == self.k] - 1
        ]

        probe_rows, probe_cells = tree.cells_within(
            points.numbers, radii * self.reach.share, self.reach.cells
        )
        is_other_cell = probe_cells != cell["cell"][0].as_py()
        return (
            cell.append_column("radius", pa.array(radii))
            .append_column(
                "visits",
                _group_into_lists(
                    probe_rows[is_other_cell], probe_cells[is_other_cell], len(cell)
                ),
            )
            .append_column(
                "ids",
                _group_into_lists(query_rows, points.ids[neighbour_rows], len(cell)),
            )
            .append_column(
                "distances", _group_into_lists(query_rows, distances, len(cell))
            )
        )

    def _search_abroad(self, group: pa.Table) -> pa.Table:
        """Match query points from other cells (the rows with a radius) against the probed cell's points."""
        points = Points.from_arrow(group, self.penalty)
        radii = group["radius"].to_numpy()
        queries = np.flatnonzero(~np.isnan(radii))
        candidates = np.flatnonzero(np.isnan(radii))
        query_rows, neighbour_rows, distances = points.closest(
            queries, candidates, radii[queries], self.k
        )
        return pa.table(
            {
                "id": points.ids[query_rows],
                "neighbour_id": points.ids[neighbour_rows],
                "distance": distances,
            }
        )


def _repartition_and_group(df: DataFrame, *keys: str) -> GroupedData:
    """Group with a fixed partition count, as the work per byte is too high to coalesce small partitions."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(num_partitions, *keys).groupBy(*keys)


def _group_into_lists(
    row_indices: np.ndarray, values: np.ndarray, row_count: int
) -> pa.ListArray:
    """Group ``values`` by row index, returning one list per row."""
    end_offsets = np.cumsum(np.bincount(row_indices, minlength=row_count))
    offsets = pa.array(np.concatenate([[0], end_offsets]), pa.int32())
    return pa.ListArray.from_arrays(
        offsets, values[np.argsort(row_indices, kind="stable")]
    )
