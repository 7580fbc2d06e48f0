"""Tests for near-duplicate detection and nearest-neighbour search on synthetic vectors."""

import numpy as np
import pyarrow as pa
import pytest

from loanloom.llm.embedding_dedup import StableHashes, find_near_duplicate_vectors
from loanloom.llm.learned_index import build_index
from loanloom.llm.routing import partition_graph
from loanloom.llm.vectors import l2_normalize_rows
from tests.llm.support import brute_force_components, documents
from tests.support import INF, NAN, assert_rows_equal, collect_rows

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<double>, label int"
INVALID_EMBEDDINGS = [
    None,
    [],
    [0.0] * 12,
    *([invalid] + [1.0] * 11 for invalid in (None, NAN, INF, -INF)),
]


def test_degrees_and_components_match_brute_force(spark):
    rng = np.random.default_rng(5)
    angles = np.arange(25) * 0.15
    vectors = [
        *rng.normal(size=(120, 12)),
        *(1 + rng.normal(0, 0.14, (90, 12))) * rng.choice([1e-200, 1, 1e200], (90, 1)),
        *np.ones((60, 12)),
        *np.column_stack([np.cos(angles), np.sin(angles)]),
    ]
    labels = [*rng.choice([0, 1, None], 270), *[0] * 25]
    items = dict(zip(rng.permutation(len(vectors)).tolist(), zip(vectors, labels)))
    rows = [(key, vector.tolist(), label) for key, (vector, label) in items.items()]
    invalid_rows = [
        (1_000 + i, vector, 0) for i, vector in enumerate(INVALID_EMBEDDINGS * 2)
    ]

    def are_near_duplicates(left: tuple, right: tuple) -> bool:
        is_comparable = (
            left[1] is not None
            and left[1] == right[1]
            and len(left[0]) == len(right[0])
        )
        return (
            is_comparable
            and np.prod(l2_normalize_rows(np.array([left[0], right[0]])), axis=0).sum()
            >= 0.98
        )

    expected = brute_force_components(items, are_near_duplicates) | {
        key: (key, 0) for key, *_ in invalid_rows
    }
    df = documents(
        spark,
        [*rows, *invalid_rows, *rows[:130:9], (None, [1.0] * 12, 0)],
        EMBEDDINGS_SCHEMA,
    )
    actual = find_near_duplicate_vectors(
        df, within="label", miss_rate=1e-6, part_size=8
    )
    assert_rows_equal(
        actual,
        [
            (key, degree, component, key == component)
            for key, (component, degree) in expected.items()
        ],
    )


def test_lsh_meets_target_recall_at_threshold_and_unrelated_pairs_rarely_collide():
    rng = np.random.default_rng(6)
    anchors = l2_normalize_rows(rng.normal(size=(4_000, 64)))
    orthogonal = rng.normal(size=anchors.shape)
    orthogonal = l2_normalize_rows(
        orthogonal - anchors * (orthogonal * anchors).sum(axis=1, keepdims=True)
    )
    hashes = StableHashes.for_search(0.98, miss_rate=0.02, vectors=4_000, seed=0)

    def collision_rate(others: np.ndarray) -> float:
        anchor_buckets, other_buckets = (
            np.array(hashes.buckets(pa.array(list(matrix))).to_pylist())
            for matrix in (anchors, others)
        )
        return (anchor_buckets == other_buckets).any(axis=1).mean()

    assert (
        0.97
        < collision_rate(0.98 * anchors + np.sqrt(1 - 0.98**2) * orthogonal)
        < 0.995
    )
    assert collision_rate(orthogonal) < 0.002


def test_graph_partitions_are_balanced_and_align_with_clusters():
    rng = np.random.default_rng(7)
    clusters = np.arange(1_203) % 6
    neighbours = np.array(
        [rng.choice(np.flatnonzero(clusters == cluster), 10) for cluster in clusters]
    )
    partition_ids = partition_graph(neighbours, 6, rng)
    assert np.ptp(np.bincount(partition_ids)) <= 1
    assert (partition_ids[neighbours] != partition_ids[:, None]).mean() < 0.05


def brute_force_neighbours(
    vectors: np.ndarray, query_ids: range, k: int = 10
) -> list[tuple]:
    expected = []
    for query_id in query_ids:
        distances = np.sqrt(np.square(vectors - vectors[query_id]).sum(axis=1))
        neighbours = [
            neighbour
            for neighbour in np.argsort(distances, kind="stable").tolist()
            if neighbour != query_id
        ]
        expected += [
            (query_id, rank, neighbour, distances[neighbour])
            for rank, neighbour in enumerate(neighbours[:k], 1)
        ]
    return expected


@pytest.fixture(scope="module")
def clustered(spark):
    """Return clustered vectors far from the origin (a third of them identical), their DataFrame and its index."""
    rng = np.random.default_rng(8)
    vectors = (
        1e6
        + rng.normal(size=(30, 12))[rng.integers(0, 30, 2_400)]
        + rng.normal(0, 0.4, (2_400, 12))
    )
    vectors[::3] = vectors[0]
    invalid_rows = [
        (5_000 + 20 * i, vector, 0)
        for i, vector in enumerate([*INVALID_EMBEDDINGS, [1e6, 1e6]])
    ]
    rows = [(key, vector, None) for key, vector in enumerate(vectors.tolist())]
    df = documents(spark, [*rows, *invalid_rows, *rows[:50]], EMBEDDINGS_SCHEMA)
    return vectors, df, build_index(df, partitions=16, sample_rows=900)


def test_probing_all_partitions_is_exact_and_breaks_ties_by_smallest_id(clustered):
    vectors, df, index = clustered
    assert index.sizes.sum() == len(vectors)
    actual = index.search(df.filter("vec_id % 20 = 0"), k=10, probes=16, tile_rows=100)
    assert_rows_equal(
        actual, brute_force_neighbours(vectors, range(0, 2_400, 20)), rel=1e-14
    )


def test_few_probes_reach_calibrated_recall(clustered):
    vectors, df, index = clustered
    probes = index.probes_for(0.97, k=10)
    actual = collect_rows(
        index.search(df.filter("vec_id % 21 = 1"), k=10, probes=probes)
    )
    expected = {
        (query_id, neighbour)
        for query_id, _, neighbour, _ in brute_force_neighbours(
            vectors, range(1, 2_400, 21)
        )
    }
    assert probes <= 4 and len(actual) == len(expected)
    assert (
        np.mean(
            [(query_id, neighbour) in expected for query_id, _, neighbour, _ in actual]
        )
        >= 0.94
    )


@pytest.mark.parametrize("count", [0, 1, 4])
def test_small_index_returns_all_neighbours_regardless_of_probes(spark, count):
    vectors = np.arange(1.0, count + 1)[:, None] ** [1, 2]
    df = documents(
        spark,
        [(key, vector, 0) for key, vector in enumerate(vectors.tolist())],
        EMBEDDINGS_SCHEMA,
    )
    index = build_index(df, partitions=3)
    assert index.probes_for(0.9, k=10) >= 1
    assert_rows_equal(
        index.search(df, k=10, probes=1), brute_force_neighbours(vectors, range(count))
    )


def test_empty_input_has_no_duplicates(spark):
    assert_rows_equal(
        find_near_duplicate_vectors(documents(spark, [], EMBEDDINGS_SCHEMA)), []
    )
