"""Standardize the ``continuous`` array column by mean and population standard deviation."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from loanloom.functions.expressions import exprs, literal_array
from loanloom.functions.frames import cells, replace_columns


@dataclass(frozen=True)
class Scaler:
    means: list[float]
    deviations: list[float]
    row_count: int

    @classmethod
    def fit(cls, df: DataFrame) -> "Scaler":
        """Compute the mean and standard deviation of all features in a single pass.

        A constant feature gets its exact value as the mean and a standard deviation of 0.
        """
        is_constant = "min(value) = max(value)"
        moments = sorted(
            cells(df, "continuous", "value")
            .groupBy("place")
            .agg(
                *exprs(
                    f"IF({is_constant}, min(value), avg(value)) AS mean",
                    f"IF({is_constant}, 0D, stddev_pop(value)) AS deviation",
                    "count(*) AS row_count",
                )
            )
            .collect()
        )
        row_count = moments[0].row_count if moments else 0
        return cls(
            [row.mean for row in moments], [row.deviation for row in moments], row_count
        )

    @property
    def divisors(self) -> list[float]:
        """The standard deviations, with 0 replaced by 1 so constant features are only centred."""
        return [deviation or 1.0 for deviation in self.deviations]

    def apply(self, df: DataFrame) -> DataFrame:
        means = literal_array(self.means, "double")
        divisors = literal_array(self.divisors, "double")
        scaled_expr = (
            f"transform(continuous, (value, i) -> (value - {means}[i]) / {divisors}[i])"
        )
        return replace_columns(df, {"continuous": scaled_expr})
