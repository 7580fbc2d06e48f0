"""Class counts and balance statistics for binary labels. Label 1 is positive."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from loanloom.functions.expressions import exprs, quote


@dataclass(frozen=True)
class ClassCounts:
    negatives: int
    positives: int

    @property
    def total(self) -> int:
        return self.negatives + self.positives

    @property
    def minority_label(self) -> int:
        """The label of the minority class, or 1 if the classes are the same size."""
        return int(self.positives <= self.negatives)

    @property
    def positive_weight(self) -> float | None:
        """The positive-class weight that balances the classes, or None if there are no positives."""
        return self.negatives / self.positives if self.positives else None

    def of(self, label: int) -> int:
        return self.positives if label == 1 else self.negatives

    def __sub__(self, other: "ClassCounts") -> "ClassCounts":
        return ClassCounts(
            self.negatives - other.negatives, self.positives - other.positives
        )


def class_balance(df: DataFrame, label: str, by: Sequence[str] = ()) -> DataFrame:
    """Return the row count, class counts, positive rate and positive-class weight for each group."""
    positives = f"count_if({quote(label)} = 1)"
    return df.groupBy(*map(quote, by)).agg(
        *exprs(
            "count(*) AS row_count",
            f"{positives} AS positives",
            f"count(*) - {positives} AS negatives",
            f"try_divide({positives}, count(*)) AS positive_rate",
            f"try_divide(count(*) - {positives}, {positives}) AS positive_weight",
        )
    )


def count_classes(df: DataFrame, label: str) -> ClassCounts:
    return ClassCounts(
        *class_balance(df, label).select("negatives", "positives").first()
    )


def filter_by_class(df: DataFrame, label: str, value: int) -> DataFrame:
    return df.filter(f"{quote(label)} = {value}")


def validate_labelled_rows(df: DataFrame, key: str, label: str) -> ClassCounts:
    """Return class counts, raising ``ValueError`` on null or duplicate keys, or labels other than 0 or 1."""
    key_column = quote(key)
    label_column = quote(label)
    total, non_null_keys, distinct_keys, negatives, positives = df.selectExpr(
        "count(*)",
        f"count({key_column})",
        f"count(DISTINCT {key_column})",
        f"count_if({label_column} = 0)",
        f"count_if({label_column} = 1)",
    ).first()
    if non_null_keys < total:
        raise ValueError(f"{key} is null in {total - non_null_keys} rows.")
    if distinct_keys < total:
        raise ValueError(f"{key} is repeated in {total - distinct_keys} rows.")
    if negatives + positives < total:
        raise ValueError(
            f"{label} is neither 0 nor 1 in {total - negatives - positives} rows."
        )
    return ClassCounts(negatives, positives)
