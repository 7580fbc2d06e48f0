"""Feature matrix schema and imputation values, fitted on the training data and stored with the matrix."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from loanloom.functions.columns import string_columns
from loanloom.functions.expressions import array_of, quote
from loanloom.operators.categories import MAX_LISTED_VALUES, fit_modes
from loanloom.operators.classes import validate_labelled_rows
from loanloom.operators.cleaning import fill_mode, fill_zero
from loanloom.operators.joins import star_join
from loanloom.operators.rollup import Rollup
from loanloom.operators.vectors import FeatureRoles, array_exprs_by_type
from loanloom.plans.history import ROLLUPS, History
from loanloom.runtime import repartition_small_table, run_in_parallel
from loanloom.sources.tables import APPLICANT_KEY, TARGET, InputConventions


@dataclass(frozen=True)
class MatrixLayout:
    """Fitted state for building a feature matrix with the same columns and imputation on new applications."""

    # Application feature columns and their data types, in order.
    application_columns: dict[str, str]
    # Imputation value (the mode) for each string column.
    modes: dict[str, str | None]
    # Sorted category values for each count array. Empty if the matrix was not built from history tables.
    categories: dict[str, list[str]]
    # Names of the applicant key and label columns.
    key: str = APPLICANT_KEY
    label: str = TARGET

    @classmethod
    def fit(
        cls,
        applications_df: DataFrame,
        history: History,
        conventions: InputConventions = InputConventions(),
        max_listed_values: int = MAX_LISTED_VALUES,
    ) -> "MatrixLayout":
        modes, categories = run_in_parallel(
            applications_df.sparkSession,
            lambda: fit_modes(applications_df, string_columns(applications_df)),
            lambda: history.categories(max_values=max_listed_values),
        )
        key, label = map(conventions.own_name, (APPLICANT_KEY, TARGET))
        return cls(
            dict(applications_df.drop(key, label).dtypes), modes, categories, key, label
        )

    @classmethod
    def of_flat(cls, df: DataFrame, key: str, label: str) -> "MatrixLayout":
        """Create a layout for a flat matrix read from CSV.

        Strings read from CSV are never empty, so the empty string can safely represent missing values.
        """
        return cls(
            dict(df.drop(key, label).dtypes),
            dict.fromkeys(string_columns(df), ""),
            {},
            key,
            label,
        )

    @property
    def rollups(self) -> dict[str, Rollup]:
        """The rollup for each history table, with category counts expanded to one column per value."""
        if not self.categories:
            return {}
        return {
            name: rollup.counting(self.categories).spread()
            for name, rollup in ROLLUPS.items()
        }

    @property
    def count_columns(self) -> dict[str, list[str]]:
        """The matrix column names for each category count array."""
        return {
            measure.name: [count.name for count in measure.spread()]
            for rollup in ROLLUPS.values()
            for measure in rollup.counting(self.categories).category_counts
        }

    def roles(self, matrix_df: DataFrame) -> FeatureRoles:
        return FeatureRoles.by_type(matrix_df, exclude=(self.key, self.label))

    def check_labelled(self, matrix_df: DataFrame) -> None:
        validate_labelled_rows(matrix_df, self.key, self.label)

    def conform(self, applications_df: DataFrame) -> DataFrame:
        """Select the key and feature columns of unlabelled applications in the training table's column order."""
        if missing_columns := [
            name
            for name in self.application_columns
            if name not in applications_df.columns
        ]:
            raise ValueError(
                f"The applications lack the columns {', '.join(missing_columns)}."
            )
        return applications_df.selectExpr(
            *map(quote, [self.key, *self.application_columns])
        )

    def assemble(
        self, applications_df: DataFrame, feature_dfs: Sequence[DataFrame]
    ) -> DataFrame:
        """Join the applications with the feature tables built from ``rollups`` and impute missing values.

        Infinite values are preserved. Missing keys and labels are not imputed.
        """
        feature_dfs = [
            df.withColumnRenamed(APPLICANT_KEY, self.key) for df in feature_dfs
        ]
        joined_df = star_join(
            repartition_small_table(applications_df, quote(self.key)),
            feature_dfs,
            self.key,
        )
        return fill_mode(
            fill_zero(joined_df, exclude=(self.key, self.label)), self.modes
        )

    def pack(self, matrix_df: DataFrame) -> DataFrame:
        """Pack the matrix into a fixed schema that does not depend on the data.

        Count columns are combined into their category count arrays, and other features into one array per type.
        """
        passthrough_columns = [
            name for name in (self.key, self.label) if name in matrix_df.columns
        ]
        columns_by_array = self.count_columns
        count_column_names = [
            column for columns in columns_by_array.values() for column in columns
        ]
        return matrix_df.selectExpr(
            *map(quote, passthrough_columns),
            *array_exprs_by_type(
                matrix_df, exclude={*passthrough_columns, *count_column_names}
            ),
            *(
                f"{array_of(columns, 'bigint')} AS {name}"
                for name, columns in columns_by_array.items()
            ),
        )
