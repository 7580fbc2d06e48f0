import numpy as np
import pytest

from loanloom.functions.frames import create_local_df
from loanloom.operators.cells import CellTree
from loanloom.operators.neighbours import (
    APPROXIMATE,
    EXACT,
    fit_cell_tree,
    find_nearest_neighbours,
)
from loanloom.plans.sampling import minority_neighbours, minority_neighbours_approx
from tests.support import assert_rows_equal, get_executed_plan, collect_rows


def create_points_df(spark, continuous, categories):
    rows = zip(range(len(continuous)), continuous.tolist(), categories.tolist())
    return create_local_df(
        spark, rows, "key bigint, continuous array<double>, categories array<string>"
    )


def brute_force_neighbours(continuous, categories, k=5) -> list[tuple]:
    penalty = np.median(continuous.std(axis=0)) ** 2
    expected = []
    for key in range(len(continuous)):
        mismatch_counts = (categories != categories[key]).sum(axis=1)
        distances = np.sqrt(
            sum(np.square(continuous - continuous[key]).T) + penalty * mismatch_counts
        )
        neighbours = [
            neighbour
            for neighbour in np.argsort(distances, kind="stable").tolist()
            if neighbour != key
        ]
        expected += [
            (key, rank, neighbour, distances[neighbour])
            for rank, neighbour in enumerate(neighbours[:k], 1)
        ]
    return expected


def scattered(random):
    continuous = random.lognormal(size=(900, 7)) * [1e5, 3e4, 1e3, 10, 1, 1, 1]
    continuous[:3, 0] = [1e12, 1e12 + 1, -1e9]
    return continuous, random.choice(["a", "b", ""], (900, 3))


def tied_grid(random):
    return random.integers(0, 6, (600, 3)).astype(float), random.choice(
        ["a", None], (600, 2)
    )


def a_third_are_copies(random):
    continuous = random.normal(size=(600, 20))
    categories = random.choice(["a", "b"], (600, 2))
    continuous[1::3], categories[1::3] = continuous[1], categories[1]
    return continuous, categories


def a_third_differ_only_in_categories(random):
    continuous = random.normal(size=(600, 4))
    continuous[::3] = 0
    return continuous, random.choice(["a", "b", "c"], (600, 6))


def mostly_constant(random):
    continuous = np.hstack([random.integers(0, 2, (300, 1)), np.ones((300, 2))])
    return continuous, np.arange(300).astype(str)[:, None]


@pytest.mark.parametrize(
    "make",
    [
        scattered,
        tied_grid,
        a_third_are_copies,
        a_third_differ_only_in_categories,
        mostly_constant,
    ],
)
def test_exact_search_across_cells_matches_brute_force(spark, make):
    continuous, categories = make(np.random.default_rng(6))
    result_df = find_nearest_neighbours(
        create_points_df(spark, continuous, categories), "key", cell_rows=12
    )
    assert "Cartesian" not in get_executed_plan(
        result_df
    ) and "NestedLoop" not in get_executed_plan(result_df)
    assert_rows_equal(result_df, brute_force_neighbours(continuous, categories))


@pytest.mark.parametrize("count", [0, 1, 3])
def test_returns_all_other_rows_when_fewer_than_k(spark, count):
    continuous = np.arange(count, dtype=float)[:, None] ** 2
    categories = np.empty((count, 0), str)
    result_df = find_nearest_neighbours(
        create_points_df(spark, continuous, categories), "key"
    )
    assert_rows_equal(
        result_df, brute_force_neighbours(continuous, categories) if count else []
    )


def fraction_within_true_radius(
    approx_rows: list[tuple], exact_rows: list[tuple]
) -> float:
    radius_by_key = {
        key: distance for key, rank, _, distance in exact_rows if rank == 5
    }
    return np.mean(
        [
            distance <= radius_by_key[key] * (1 + 1e-9)
            for key, _, _, distance in approx_rows
        ]
    )


@pytest.mark.parametrize("dimensions", [3, 8, 30])
def test_approximate_search_recall_is_at_least_90_percent(spark, dimensions):
    continuous = np.random.default_rng(7).normal(size=(2_000, dimensions))
    categories = np.empty((2_000, 0), str)
    df = create_points_df(spark, continuous, categories)
    approx_rows = collect_rows(
        find_nearest_neighbours(df, "key", reach=APPROXIMATE, cell_rows=32)
    )

    assert (
        len(approx_rows)
        == len(
            {
                (key, neighbour)
                for key, _, neighbour, _ in approx_rows
                if key != neighbour
            }
        )
        == 10_000
    )
    for key, _, neighbour, distance in approx_rows:
        assert distance == pytest.approx(
            np.linalg.norm(continuous[key] - continuous[neighbour])
        )
    assert (
        fraction_within_true_radius(
            approx_rows, brute_force_neighbours(continuous, categories)
        )
        >= 0.9
    )


def test_approximate_job_recall_is_at_least_90_percent(spark, data_root):
    exact_rows = collect_rows(minority_neighbours(spark, str(data_root / "sf0.1")))
    approx_rows = collect_rows(
        minority_neighbours_approx(spark, str(data_root / "sf0.1"))
    )
    assert len(approx_rows) == len(exact_rows)
    assert fraction_within_true_radius(approx_rows, exact_rows) >= 0.9


def candidates_per_point(num_points: int, search_limits) -> float:
    """Return the mean candidate count for 104 equally scaled features, 32-point cells and a typical in-cell radius."""
    rng = np.random.default_rng(9)
    points = rng.normal(size=(num_points, 104))
    tree = CellTree.fit(
        points, rng.random(num_points), depth=(num_points // 32).bit_length() - 1
    )
    radii = np.sort(np.linalg.norm(points[:200, None] - points[-32:], axis=2), axis=1)[
        :, 4
    ]
    _, cells = tree.cells_within(
        points[:200], radii * search_limits.share, search_limits.cells
    )
    return np.bincount(tree.cell_of(points, np.zeros(num_points)))[cells].sum() / 200


def test_approximate_search_candidates_per_point_stay_constant_as_data_grows():
    small, large = (
        candidates_per_point(count, APPROXIMATE) for count in (4_096, 8 * 4_096)
    )
    assert (
        large == pytest.approx(small, rel=0.05)
        and large <= 32 * APPROXIMATE.cells < 4_096 / 2
    )
    assert candidates_per_point(8 * 4_096, EXACT) == 8 * 4_096


def test_distributed_cell_splitting_keeps_cells_balanced_and_search_exact(
    spark, monkeypatch
):
    monkeypatch.setattr("loanloom.operators.neighbours.LEVELS_AT_ONCE", 2)
    monkeypatch.setattr("loanloom.operators.neighbours.MAX_VISITORS", 20)
    monkeypatch.setattr("loanloom.operators.cells._NODES_AT_ONCE", 10)
    rng = np.random.default_rng(10)
    continuous, categories = scattered(rng)
    df = create_points_df(spark, continuous, categories)
    assert_rows_equal(
        find_nearest_neighbours(df, "key", cell_rows=30),
        brute_force_neighbours(continuous, categories),
    )

    tree = fit_cell_tree(
        df.selectExpr("key AS id", "continuous", "0.5D AS nudge"),
        len(continuous),
        cell_rows=30,
    )
    cell_sizes = np.bincount(tree.cell_of(continuous, rng.random(len(continuous))))
    assert len(cell_sizes) == 32 and 5 < cell_sizes.min() <= cell_sizes.max() < 75


def test_cell_tree_balances_duplicate_points_and_prunes_most_cells():
    rng = np.random.default_rng(8)
    points = rng.normal(size=(20_000, 3))
    tiebreakers = rng.random(20_000)
    points[::3] = 0.5
    tree = CellTree.fit(points[:2_000], tiebreakers[:2_000], depth=6)
    assert np.bincount(tree.cell_of(points, tiebreakers)).max() < 2 * 20_000 / 64
    query_indices, _ = tree.cells_within(points[1::3], np.full(len(points[1::3]), 0.1))
    assert len(query_indices) < 4 * len(points[1::3])
