"""Aggregate a history table to one row per key in a single aggregation.

Every measure has a mergeable state, so the same definition supports batch jobs, streaming
aggregations, rollups through a bridge table and incremental updates of stored features. Spark
partially aggregates the states before the shuffle, so skewed keys add no extra cost.
"""

import re
from abc import ABC, abstractmethod
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame

from loanloom.functions.expressions import array_of, exprs, literal, quote
from loanloom.operators.cleaning import nan_to_null

_MAX_LABEL_LENGTH = 30


class AggregateState(NamedTuple):
    """A partial aggregation column, with its aggregate expression and merge function."""

    column: str
    aggregate: str
    merged_by: str = "sum"


@dataclass(frozen=True)
class Measure(ABC):
    """An output column aggregated from the SQL expression ``source``.

    ``source`` defaults to the input column with the same name. Null and NaN values are ignored.
    """

    name: str
    source: str | None = None

    @property
    def column(self) -> str:
        return quote(self.name)

    @property
    def expression(self) -> str:
        return self.source or self.column

    @abstractmethod
    def states(self) -> list[AggregateState]:
        """Return the per-key aggregation states, which read their input from ``column``."""

    def result(self) -> str:
        """Return the SQL expression that computes the final value from the state columns."""
        return self.column


class Count(Measure):
    """Count of non-null values, including duplicates."""

    def states(self) -> list[AggregateState]:
        return [AggregateState(self.column, f"count({self.column})")]


class Sum(Measure):
    """Sum of non-null values, or 0 if there are none."""

    def states(self) -> list[AggregateState]:
        return [AggregateState(self.column, f"sum({self.column})")]

    def result(self) -> str:
        return f"coalesce({self.column}, 0)"


class Max(Measure):
    def states(self) -> list[AggregateState]:
        return [AggregateState(self.column, f"max({self.column})", merged_by="max")]


class Mean(Measure):
    def states(self) -> list[AggregateState]:
        return [
            AggregateState(quote(f"{self.name}__total"), f"sum(double({self.column}))"),
            AggregateState(quote(f"{self.name}__count"), f"count({self.column})"),
        ]

    def result(self) -> str:
        total, count = self.states()
        return f"try_divide({total.column}, {count.column})"


@dataclass(frozen=True)
class CategoryCounts(Measure):
    """An array of row counts, one per category in ``values``, in code-point order.

    State columns are indexed by position in ``values``, so new categories can be appended
    without invalidating previously stored states.
    """

    values: tuple[str, ...] = ()

    def states(self) -> list[AggregateState]:
        return [
            AggregateState(
                quote(f"{self.name}__{index}"),
                f"count({_true_if_equal(self.column, value)})",
            )
            for index, value in enumerate(self.values)
        ]

    def result(self) -> str:
        sorted_states = sorted(zip(self.values, self.states()))
        return array_of(
            (f"coalesce({state.column}, 0)" for _, state in sorted_states), "bigint"
        )

    def spread(self) -> list[Count]:
        """Return one ``Count`` measure per category, such as ``credit_type_0_car_loan``.

        The number is the category code. It prevents column name collisions between values that
        differ only in case, whitespace or punctuation.
        """
        counts = []
        for code, value in enumerate(sorted(self.values)):
            label = re.sub(r"[^a-z0-9]+", "_", value.lower()).strip("_")[
                :_MAX_LABEL_LENGTH
            ]
            name = f"{self.name.removesuffix('_counts')}_{code}_{label}".rstrip("_")
            counts.append(Count(name, _true_if_equal(self.expression, value)))
        return counts


def _true_if_equal(expression: str, value: str) -> str:
    return f"IF({expression} = {literal(value)}, true, NULL)"


AGGREGATES = {"count": Count, "sum": Sum, "mean": Mean, "max": Max}


@dataclass(frozen=True)
class Rollup:
    """Measures grouped by non-null ``key``. A sum or mean over both +inf and -inf is null."""

    key: str
    measures: tuple[Measure, ...]

    @classmethod
    def from_spec(cls, key: str, spec: Mapping[str, str | Sequence[str]]) -> "Rollup":
        """Build a rollup from a mapping of column names to one or more aggregate names.

        A column with one aggregate keeps its name; otherwise outputs are named ``<column>_<aggregate>``.
        """
        measures = []
        for column, requested in spec.items():
            aggregates = [requested] if isinstance(requested, str) else list(requested)
            for aggregate in aggregates:
                if aggregate not in AGGREGATES:
                    raise ValueError(
                        f"Unknown aggregate {aggregate!r}; use one of {', '.join(AGGREGATES)}."
                    )
                name = column if len(aggregates) == 1 else f"{column}_{aggregate}"
                measures.append(AGGREGATES[aggregate](name, quote(column)))
        return cls(key, tuple(measures))

    @property
    def category_counts(self) -> list[CategoryCounts]:
        return [
            measure for measure in self.measures if isinstance(measure, CategoryCounts)
        ]

    def by(self, key: str) -> "Rollup":
        return replace(self, key=key)

    def counting(self, categories: Mapping[str, Sequence[str]]) -> "Rollup":
        """Return a copy with each ``CategoryCounts`` measure's values looked up by measure name."""
        measures = (
            (
                replace(measure, values=tuple(categories[measure.name]))
                if isinstance(measure, CategoryCounts)
                else measure
            )
            for measure in self.measures
        )
        return replace(self, measures=tuple(measures))

    def spread(self) -> "Rollup":
        """Return a copy with each count array expanded to one column per category, preserving order."""
        measures = []
        for measure in self.measures:
            measures += (
                measure.spread() if isinstance(measure, CategoryCounts) else [measure]
            )
        return replace(self, measures=tuple(measures))

    def apply(self, df: DataFrame) -> DataFrame:
        return self.finish(self.partial(df))

    def partial(self, df: DataFrame) -> DataFrame:
        """Aggregate history rows into one state row per key."""
        input_exprs = (
            f"{measure.expression} AS {measure.column}" for measure in self.measures
        )
        agg_exprs = (f"{state.aggregate} AS {state.column}" for state in self._states())
        return self._grouped(
            nan_to_null(df.selectExpr(quote(self.key), *input_exprs)), agg_exprs
        )

    def merge(self, states_df: DataFrame) -> DataFrame:
        """Merge partial states into one state row per key."""
        merge_exprs = (
            f"{state.merged_by}({state.column}) AS {state.column}"
            for state in self._states()
        )
        return self._grouped(states_df, merge_exprs)

    def finish(self, states_df: DataFrame) -> DataFrame:
        """Compute the final measure values from the states."""
        result_exprs = (
            f"{measure.result()} AS {measure.column}" for measure in self.measures
        )
        return nan_to_null(states_df.selectExpr(quote(self.key), *result_exprs))

    def _states(self) -> list[AggregateState]:
        return [state for measure in self.measures for state in measure.states()]

    def _grouped(self, df: DataFrame, agg_exprs: Iterable[str]) -> DataFrame:
        key = quote(self.key)
        return df.filter(f"{key} IS NOT NULL").groupBy(key).agg(*exprs(*agg_exprs))


def aggregate_by_spec(
    df: DataFrame, key: str, spec: Mapping[str, str | Sequence[str]]
) -> DataFrame:
    """Aggregate a DataFrame by ``key`` using count, sum, mean or max; see ``Rollup.from_spec``."""
    return Rollup.from_spec(key, spec).apply(df)
