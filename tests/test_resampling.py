import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from loanloom.functions.frames import create_local_df
from loanloom.operators.classes import ClassCounts
from loanloom.operators.resampling import draw_balanced_sample, oversample
from loanloom.plans.sampling import (
    balanced_sample,
    minority_neighbours,
    oversample_minority,
)
from tests.support import assert_rows_equal, collect_rows

SCHEMA = "id bigint, label bigint, continuous array<double>, categories array<string>"


def generate_labelled_points(
    minority_count: int, majority_count: int, rare_label: int = 1
) -> list[tuple]:
    rng = np.random.default_rng(9)
    labels = [rare_label] * minority_count + [1 - rare_label] * majority_count
    return [
        (
            key,
            label,
            [*rng.normal(size=2), 0.0, 0.0, 0.0],
            [rng.choice(["a", "b", "c"]), None],
        )
        for key, label in enumerate(labels)
    ]


def test_synthetic_rows_interpolate_between_seed_and_one_of_five_nearest_neighbours(
    spark,
):
    rows = generate_labelled_points(20, 500, rare_label=0)
    result = oversample(create_local_df(spark, rows, SCHEMA), "id", "label", seed=42)
    synthetic_rows = collect_rows(result.synthetic)
    features = np.array([row[2] for row in rows[:20]])

    assert (result.before, result.after) == (
        ClassCounts(20, 500),
        ClassCounts(500, 500),
    )
    assert sorted(row[0] for row in synthetic_rows) == list(range(1, 481))
    rank_counts = Counter()
    for _, label, seed_id, neighbour_id, gap, continuous, categories in synthetic_rows:
        nearest_ids = np.argsort(np.linalg.norm(features - features[seed_id], axis=1))[
            1:6
        ].tolist()
        votes = Counter(rows[row_id][3][0] for row_id in nearest_ids)
        rank_counts[nearest_ids.index(neighbour_id)] += 1
        assert label == 0 and 0 <= gap < 1
        assert continuous == pytest.approx(
            features[seed_id] + gap * (features[neighbour_id] - features[seed_id])
        )
        assert votes[categories[0]] == max(votes.values()) and categories[1] is None
    assert (
        len({row[2] for row in synthetic_rows}) == 20
        and len(rank_counts) == 5
        and min(rank_counts.values()) > 60
    )

    counts_df = result.balanced.groupBy("label", "is_synthetic").count()
    assert_rows_equal(counts_df, [(0, False, 20), (0, True, 480), (1, False, 500)])
    reordered_result = oversample(
        create_local_df(spark, rows[::-1], SCHEMA).repartition(3), "id", "label", 42
    )
    assert_rows_equal(reordered_result.synthetic, synthetic_rows)


def test_oversample_requires_at_least_six_minority_rows(spark):
    with pytest.raises(ValueError, match="at least 6 minority rows"):
        oversample(
            create_local_df(spark, generate_labelled_points(5, 50), SCHEMA),
            "id",
            "label",
            seed=42,
        )


def test_balanced_classes_produce_no_synthetic_rows(spark):
    df = create_local_df(spark, generate_labelled_points(6, 6), SCHEMA)
    assert oversample(df, "id", "label", seed=42).synthetic.isEmpty()


def test_oversampling_job_uses_exact_nearest_neighbours(spark, rough_dir):
    neighbours_by_id = defaultdict(set)
    for key, _, neighbour_id, _ in collect_rows(minority_neighbours(spark, rough_dir)):
        neighbours_by_id[key].add(neighbour_id)
    synthetic_rows = oversample_minority(spark, rough_dir).collect()
    assert len(synthetic_rows) == 200 - 2 * len(neighbours_by_id)
    for row in synthetic_rows:
        assert row.neighbour_id in neighbours_by_id[row.seed_id]
        assert (len(row.continuous), len(row.categories)) == (104, 16)
        assert np.isfinite(row.continuous).all()


def test_balanced_sample_is_uniform_across_and_within_classes(spark, data_root):
    draws = collect_rows(balanced_sample(spark, str(data_root / "sf0.1")))
    applications_df = spark.read.parquet(
        str(data_root / "sf0.1" / "application_train.parquet")
    )
    labels = dict(collect_rows(applications_df.select("sk_id_curr", "target")))

    assert sorted(row[0] for row in draws) == list(range(1, len(labels) + 1))
    assert all(labels[key] == label for _, key, label in draws)
    for label, class_size in Counter(labels.values()).items():
        sampled_ids = [key for _, key, sampled_label in draws if sampled_label == label]
        assert abs(len(sampled_ids) - len(labels) / 2) <= 2.5 * math.sqrt(len(labels))
        expected_distinct = class_size * (1 - (1 - 1 / class_size) ** len(sampled_ids))
        assert abs(len(set(sampled_ids)) - expected_distinct) <= 2.5 * math.sqrt(
            class_size
        )


@pytest.mark.parametrize("label", [0, 1])
def test_balanced_sample_handles_single_class_regardless_of_row_order(spark, label):
    df = spark.range(50).selectExpr("id", f"{label} AS label")
    draws = collect_rows(draw_balanced_sample(df, "id", "label", seed=42))
    assert [row[2] for row in draws] == [label] * 50
    assert_rows_equal(
        draw_balanced_sample(df.repartition(3), "id", "label", seed=42), draws
    )
