"""Class rebalancing through synthetic minority oversampling and class-balanced sampling."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from loanloom.functions.expressions import exprs, quote
from loanloom.functions.hashing import seeded_randint, seeded_uniform
from loanloom.operators.classes import ClassCounts, count_classes, filter_by_class
from loanloom.operators.joins import lookup_join
from loanloom.operators.neighbours import EXACT, SearchScope, find_nearest_neighbours
from loanloom.operators.ordering import add_random_rank
from loanloom.runtime import checkpoint

NEIGHBOURS = 5

log = logging.getLogger(__name__)

# The mode of each categorical feature among the neighbours in ``near``; ties go to the smallest value.
_CATEGORY_MODES_SQL = """
    transform(
        transform(near[0].categories, (_, place) -> transform(near, n -> n.categories[place])),
        votes -> array_min(transform(
            votes, vote -> struct(-size(filter(votes, other -> other <=> vote)) AS rarity, vote)
        )).vote
    )"""


@dataclass(frozen=True)
class Oversampled:
    """The result of ``oversample``: original and synthetic rows, with class counts before and after."""

    original: DataFrame
    synthetic: DataFrame
    before: ClassCounts
    after: ClassCounts

    @property
    def balanced(self) -> DataFrame:
        """The union of original and synthetic rows, flagged by ``is_synthetic``. Synthetic rows have a null key."""
        synthetic_df = self.synthetic.drop("seed_id", "neighbour_id", "gap")
        return self.original.selectExpr("*", "false AS is_synthetic").unionByName(
            synthetic_df.selectExpr("*", "true AS is_synthetic"),
            allowMissingColumns=True,
        )


def oversample(
    df: DataFrame,
    key: str,
    label: str,
    seed: int,
    k: int = NEIGHBOURS,
    reach: SearchScope = EXACT,
    counts: ClassCounts | None = None,
) -> Oversampled:
    """Generate synthetic minority rows until the classes are balanced (SMOTE-NC; Chawla et al., 2002).

    ``df`` must have the array columns ``continuous`` and ``categories``. Each synthetic row is
    interpolated by the fraction ``gap`` from a random minority row (``seed_id``) towards one of its
    ``k`` nearest neighbours (``neighbour_id``), and takes the most frequent categories among those
    ``k``. Pass precomputed ``counts`` to avoid reading the majority class.
    """
    before = counts or count_classes(df, label)
    minority_count = before.of(before.minority_label)
    if minority_count <= k:
        raise ValueError(
            f"Oversampling needs at least {k + 1} minority rows, but found {minority_count}."
        )
    after = ClassCounts(before.total - minority_count, before.total - minority_count)

    minority_df = checkpoint(
        filter_by_class(df, label, before.minority_label).selectExpr(
            f"{quote(key)} AS seed_id", quote(label), "continuous", "categories"
        )
    )
    seeds_df = add_random_rank(minority_df, "seed_id", label, seed, "seed order").join(
        _build_neighbourhoods(minority_df, k, reach), "seed_id"
    )
    draws_df = df.sparkSession.range(1, after.total - before.total + 1).selectExpr(
        "id AS synthetic_no",
        f"{seeded_randint(seed, 'seed', 'id', minority_count)} AS rank",
        f"int({seeded_randint(seed, 'neighbour', 'id', k)}) - 1 AS choice",
        f"{seeded_uniform(seed, 'gap', 'id')} AS gap",
    )
    synthetic_df = lookup_join(draws_df, seeds_df, "rank", "inner").selectExpr(
        "synthetic_no",
        quote(label),
        "seed_id",
        "near[choice].neighbour_id AS neighbour_id",
        "gap",
        "zip_with(continuous, near[choice].continuous, (a, b) -> a + gap * (b - a)) AS continuous",
        "commonest AS categories",
    )
    log.info("Oversampled from %d to %d rows: %s", before.total, after.total, after)
    return Oversampled(df, synthetic_df, before, after)


def _build_neighbourhoods(
    minority_df: DataFrame, k: int, reach: SearchScope
) -> DataFrame:
    """Return each seed row's ``k`` neighbours with their features (``near``) and their category modes."""
    pairs_df = checkpoint(find_nearest_neighbours(minority_df, "seed_id", k, reach))
    features_df = minority_df.selectExpr(
        "seed_id AS neighbour_id", "continuous", "categories"
    )
    neighbour_struct = "struct(neighbour_rank, neighbour_id, continuous, categories)"
    return (
        lookup_join(pairs_df, features_df, "neighbour_id", "inner")
        .groupBy("seed_id")
        .agg(*exprs(f"sort_array(collect_list({neighbour_struct})) AS near"))
        .selectExpr("*", f"{_CATEGORY_MODES_SQL} AS commonest")
    )


def draw_balanced_sample(df: DataFrame, key: str, label: str, seed: int) -> DataFrame:
    """Sample as many rows as ``df`` has, with replacement and with equal probability for each class.

    Each draw picks a class and then a rank within it. The result has a 1-based ``draw_no`` and the
    columns of the sampled row.
    """
    counts = count_classes(df, label)
    if counts.negatives and counts.positives:
        is_positive = f"{seeded_randint(seed, 'class', 'id', 2)} = 1"
    else:
        is_positive = str(counts.positives > 0)
    rank_expr = seeded_randint(
        seed, "row", "id", f"IF({is_positive}, {counts.positives}, {counts.negatives})"
    )

    # The join key ``ticket`` is a signed rank: 1, 2, ... for positives and -1, -2, ... for negatives.
    draws_df = df.sparkSession.range(1, counts.total + 1).selectExpr(
        "id AS draw_no", f"IF({is_positive}, 1, -1) * {rank_expr} AS ticket"
    )
    ranked_df = add_random_rank(df, key, label, seed, "row order").selectExpr(
        "*", f"IF({quote(label)} = 1, rank, -rank) AS ticket"
    )
    sampled_df = lookup_join(draws_df, ranked_df, "ticket", "inner")
    return sampled_df.selectExpr("draw_no", *map(quote, df.columns))
