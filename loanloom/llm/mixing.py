"""Resample a corpus to target weights by allocating a token budget down a tree, such as domain, language, source.

Each node splits its budget among its children by weight, capped at what each child can supply within
the allowed epochs. A child's shortfall is redistributed to its siblings first, and reaches the parent's
siblings only if they cannot cover it. Each leaf reshuffles its documents every epoch and takes tokens
from the start of the resulting stream until its budget is met exactly.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    count,
    create_map,
    from_json,
    lit,
    to_json,
    try_element_at,
    when,
    xxhash64,
)

from loanloom.llm.rows import column
from loanloom.llm.staging import Scratch, stage
from loanloom.llm.words import count_words
from loanloom.operators.joins import lookup_join


@dataclass(frozen=True)
class MixtureLevel:
    """One level of the tree: the column that identifies its nodes, and their weights relative to their siblings.

    Values missing from ``weights``, including null, each form a node with the default weight ``otherwise``.
    """

    by: str | Column
    weights: Mapping[str, float] = field(default_factory=dict)
    otherwise: float = 1.0

    def __post_init__(self):
        if not all(
            0 <= weight < math.inf
            for weight in (*self.weights.values(), self.otherwise)
        ):
            raise ValueError("Weights must be finite and not negative.")

    def name(self) -> Column:
        return (column(self.by) if isinstance(self.by, str) else self.by).cast("string")

    def weight(self, name: Column) -> Column:
        weight_map = create_map(
            *(
                lit(item)
                for key, weight in self.weights.items()
                for item in (key, float(weight))
            )
        )
        return coalesce(
            *([try_element_at(weight_map, name)] if self.weights else []),
            lit(float(self.otherwise)),
        )


@dataclass(frozen=True)
class Mixture:
    """A sampled mixture. ``leaves`` holds each leaf's ``path``, ``documents``, ``tokens`` and ``budget``.

    ``documents`` has one row per sampled occurrence of a document: the input columns plus ``epoch``
    (0-based), ``token_offset`` (within the leaf's stream), ``n_tokens`` and ``taken_tokens``, which replace
    any input columns of the same name. Only a leaf's last document can have ``taken_tokens < n_tokens``.
    """

    leaves: DataFrame
    # The input ``columns`` are aliased by position here, to avoid name collisions and allow column pruning.
    uses: DataFrame
    columns: list[str]

    @property
    def documents(self) -> DataFrame:
        return self._select("epoch", "token_offset", "n_tokens", "taken_tokens")

    @property
    def rows(self) -> DataFrame:
        """The unmodified input rows, repeated once for each time they are sampled."""
        return self._select()

    def _select(self, *extra_columns: str) -> DataFrame:
        input_columns = (
            (index, name)
            for index, name in enumerate(self.columns)
            if name.lower() not in extra_columns
        )
        return self.uses.select(
            *(col(f"column_{index}").alias(name) for index, name in input_columns),
            *extra_columns,
        )


def build_mixture(
    documents: DataFrame,
    levels: Sequence[MixtureLevel],
    total_tokens: int | None = None,
    max_epochs: int = 2,
    id_column: str = "doc_id",
    text_column: str = "text",
    tokens: Column | None = None,
    seed: int = 42,
) -> Mixture:
    """Sample ``total_tokens`` tokens (by default the corpus size), capped at what ``max_epochs`` allows.

    ``tokens`` gives each document's token count and defaults to its word count. Documents with no tokens,
    such as null or empty texts, and documents under a zero-weight node are never sampled. Every row is
    treated as a separate document, including duplicates and rows with a null id. The shuffle order within
    an epoch depends only on the seed, the ids and the texts.
    """
    if not levels or max_epochs < 1 or (total_tokens or 0) < 0:
        raise ValueError(
            "A mixture needs a level, an epoch and a budget that is not negative."
        )
    text = column(text_column).cast("string")
    keyed_df = documents.select(
        *(
            column(name).alias(f"column_{index}")
            for index, name in enumerate(documents.columns)
        ),
        to_json(array(*(level.name() for level in levels))).alias("leaf"),
        xxhash64(column(id_column), text).alias("key"),
        coalesce(
            count_words(text) if tokens is None else tokens.cast("long"), lit(0)
        ).alias("n_tokens"),
    )
    with Scratch("mixture-work") as scratch:
        token_counts_df = scratch.stage(
            keyed_df.select("leaf", "key", "n_tokens")
        ).filter("n_tokens > 0")
        leaf_totals_df = token_counts_df.groupBy("leaf").agg(
            count("*").alias("documents"), F.sum("n_tokens").alias("tokens")
        )
        leaves_df = stage(
            _assign_budgets(
                scratch.stage(leaf_totals_df), levels, total_tokens, max_epochs
            ),
            "mixture-leaves",
        )
        slices_df = stage(
            _compute_slice_offsets(_expand_epochs(token_counts_df, leaves_df, seed)),
            "mixture-slices",
        )

    slice_window = (
        Window.partitionBy("slice")
        .orderBy("order", "key", "n_tokens")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    token_offset = col("slice_offset") + coalesce(
        F.sum("n_tokens").over(slice_window), lit(0)
    )
    with_offsets_df = (
        _expand_epochs(keyed_df, leaves_df, seed)
        .join(slices_df, "slice")
        .withColumn("token_offset", token_offset)
    )
    sampled_df = with_offsets_df.filter("token_offset < budget").selectExpr(
        "*", "least(n_tokens, budget - token_offset) AS taken_tokens"
    )
    return Mixture(
        leaves_df.select("path", "documents", "tokens", "budget"),
        sampled_df,
        documents.columns,
    )


def _assign_budgets(
    leaf_totals_df: DataFrame,
    levels: Sequence[MixtureLevel],
    total_tokens: int | None,
    max_epochs: int,
) -> DataFrame:
    path = col("path")
    has_positive_weights = (
        array_min(
            array(*(level.weight(path[depth]) for depth, level in enumerate(levels)))
        )
        > 0
    )
    leaves_df = leaf_totals_df.withColumn(
        "path", from_json("leaf", "array<string>")
    ).withColumn(
        "capacity", when(has_positive_weights, col("tokens") * max_epochs).otherwise(0)
    )
    total_budget = (
        F.sum("tokens") if total_tokens is None else lit(total_tokens).cast("long")
    )
    budgets_df = leaves_df.groupBy(F.slice(path, 1, 0).alias("path")).agg(
        total_budget.alias("budget")
    )
    for depth, level in enumerate(levels):
        nodes_df = leaves_df.groupBy(F.slice(path, 1, depth + 1).alias("path")).agg(
            F.sum("capacity").alias("capacity")
        )
        children_df = nodes_df.filter("capacity > 0").withColumns(
            {"parent": F.slice(path, 1, depth), "weight": level.weight(path[depth])}
        )
        budgets_df = _allocate_sibling_budgets(
            children_df.join(budgets_df.toDF("parent", "available"), "parent")
        )
    return leaves_df.join(budgets_df, "path", "left").fillna(0, ["budget"])


def _allocate_sibling_budgets(children_df: DataFrame) -> DataFrame:
    """Allocate budgets by water-filling: saturated siblings get their full capacity, and the rest split the remainder by weight.

    Running totals are rounded instead of individual shares, so the integer budgets sum to the available tokens.
    """
    partition_by_parent = "PARTITION BY parent"
    saturation_window = f"{partition_by_parent} ORDER BY capacity / weight, path"
    cumulative_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
    remaining_budget = f"available - sum(capacity) OVER ({saturation_window} {cumulative_frame}) + capacity"
    remaining_weight = f"sum(weight) OVER ({partition_by_parent} ORDER BY capacity / weight DESC, path DESC {cumulative_frame})"
    return (
        children_df.selectExpr(
            "*",
            f"capacity * {remaining_weight} <= ({remaining_budget}) * weight AS runs_out",
        )
        .selectExpr(
            "*",
            f"available - sum(if(runs_out, capacity, 0)) OVER ({partition_by_parent}) AS rest",
            f"sum(if(runs_out, 0, weight)) OVER ({saturation_window} {cumulative_frame}) AS reached",
        )
        .selectExpr(
            "*",
            f"bigint(rint(rest * try_divide(reached, max(reached) OVER ({partition_by_parent})))) AS given",
        )
        .selectExpr(
            "path",
            f"if(runs_out, capacity, least(capacity, given - lag(given, 1, 0) OVER ({saturation_window}))) AS budget",
        )
    )


def _expand_epochs(
    documents_df: DataFrame, leaves_df: DataFrame, seed: int
) -> DataFrame:
    """Repeat each document once per full or partial epoch of its leaf, with a per-epoch shuffle key in ``order``.

    An epoch of n documents is split into about sqrt(n) ordered slices, so no window partition holds an entire leaf.
    """
    epochs_expr = "if(n_tokens > 0 AND budget > 0, sequence(0, int((budget - 1) div tokens)), NULL)"
    return (
        lookup_join(
            documents_df,
            leaves_df.select("leaf", "documents", "tokens", "budget"),
            "leaf",
        )
        .selectExpr("*", f"explode_outer({epochs_expr}) AS epoch")
        .filter("epoch IS NOT NULL")
        .withColumn("order", xxhash64(lit(seed), "epoch", "key"))
        .selectExpr(
            "*",
            "struct(leaf, epoch, floor(order / pow(2, 64) * sqrt(documents)) AS part) AS slice",
        )
    )


def _compute_slice_offsets(expanded_df: DataFrame) -> DataFrame:
    """Return each slice's starting token offset in its leaf's stream, for slices that start within the budget."""
    leaf_window = "PARTITION BY slice.leaf ORDER BY slice.epoch, slice.part"
    return (
        expanded_df.groupBy("slice", "budget")
        .agg(F.sum("n_tokens").alias("size"))
        .selectExpr("*", f"sum(size) OVER ({leaf_window}) - size AS slice_offset")
        .filter("slice_offset < budget")
        .select("slice", "slice_offset")
    )
