"""Preprocessing job that builds and stores the feature matrix from the seven input tables."""

import logging
from collections.abc import Callable
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from loanloom.operators.categories import MAX_LISTED_VALUES
from loanloom.plans.history import ROLLUPS, History
from loanloom.plans.layout import MatrixLayout
from loanloom.runtime import run_in_parallel, new_scratch_location
from loanloom.sources.files import Location
from loanloom.sources.store import StoredTable
from loanloom.sources.tables import (
    InputConventions,
    load_table_from_payloads,
    load_table,
    load_tables,
)

INPUT_TABLES = ("application_train", *ROLLUPS)

log = logging.getLogger(__name__)


def matrix_not_found_error(location: Location) -> FileNotFoundError:
    return FileNotFoundError(
        f"There is no feature matrix at {location}. Run the preprocess job (build_feature_matrix) first."
    )


@dataclass(frozen=True)
class FeatureMatrix:
    """A table with one row per applicant and one column per feature, plus the layout used to build it."""

    rows: DataFrame
    layout: MatrixLayout

    @classmethod
    def read(cls, location: Location) -> "FeatureMatrix":
        table = StoredTable(location)
        if not table.exists():
            raise matrix_not_found_error(location)
        return cls(table.read(), MatrixLayout(**table.properties()["layout"]))

    def write(
        self, location: Location, validate: Callable[[DataFrame], None] | None = None
    ) -> "FeatureMatrix":
        """Overwrite the matrix at ``location`` unless ``validate`` raises, and return the stored matrix."""
        stored_df = StoredTable(location).replace(
            self.rows, {"layout": asdict(self.layout)}, check=validate
        )
        return FeatureMatrix(stored_df, self.layout)

    def packed(self) -> DataFrame:
        return self.layout.pack(self.rows)


def load_inputs(
    spark: SparkSession,
    data_dir: str,
    conventions: InputConventions = InputConventions(),
) -> tuple[DataFrame, History]:
    """Load the training applications and the six history tables from Parquet or CSV with a header row."""
    tables = load_tables(spark, data_dir, *INPUT_TABLES, conventions=conventions)
    return tables.pop("application_train"), History(tables)


def build_and_write_matrix(
    applications: DataFrame,
    history: History,
    location: Location,
    conventions: InputConventions = InputConventions(),
    max_listed_values: int = MAX_LISTED_VALUES,
) -> FeatureMatrix:
    """Fit the layout, then build, validate and write the matrix, and log its size after each join."""
    fit_layout = partial(
        MatrixLayout.fit, applications, history, conventions, max_listed_values
    )
    layout, row_count = run_in_parallel(location.spark, fit_layout, applications.count)

    def validate_row_count(written_df: DataFrame) -> None:
        # Left joins never drop rows, so if the final count matches the input, every intermediate count does too.
        if (actual_count := written_df.count()) != row_count:
            raise RuntimeError(
                f"The matrix for {location} has {actual_count} rows, not {row_count}."
            )

    matrix_df = layout.assemble(applications, history.all_features(layout.rollups))
    matrix = FeatureMatrix(matrix_df, layout).write(location, validate_row_count)

    column_count = len(applications.columns)
    for name, rollup in layout.rollups.items():
        column_count += len(rollup.measures)
        log.info("Joined %s: %d rows, %d columns", name, row_count, column_count)
    log.info(
        "Stored the matrix at %s: %d rows, %d columns",
        location,
        row_count,
        column_count,
    )
    return matrix


def preprocess(
    data_dir: str,
    location: Location,
    conventions: InputConventions = InputConventions(),
    max_listed_values: int = MAX_LISTED_VALUES,
) -> FeatureMatrix:
    """Build the feature matrix from the tables in ``data_dir`` and store it at ``location``."""
    inputs = load_inputs(location.spark, data_dir, conventions)
    return build_and_write_matrix(*inputs, location, conventions, max_listed_values)


def load_new_applications(
    spark: SparkSession, data_dir: str, layout: MatrixLayout
) -> DataFrame:
    """Load the unlabelled applications and conform them to the training schema."""
    conventions = InputConventions(layout.key, layout.label)
    return layout.conform(
        load_table(
            spark, data_dir, "application_new", layout.application_columns, conventions
        )
    )


def build_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the preprocessing job and return the stored matrix, packed into array columns."""
    return preprocess(data_dir, new_scratch_location(spark, "matrix")).packed()


def feature_matrix_from_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the packed feature matrix from seven inputs delivered as CSV payloads in ``input_files``.

    Each input is parsed once and staged as a typed table, because building the matrix reads it more than once.
    """
    payloads = load_table(spark, data_dir, "input_files")
    base_dir = new_scratch_location(spark, "delivered-matrix")

    def stage_table(name: str) -> DataFrame:
        return StoredTable(base_dir / name).replace(
            load_table_from_payloads(payloads, name)
        )

    applications, *tables = run_in_parallel(
        spark, *(partial(stage_table, name) for name in INPUT_TABLES)
    )
    return build_and_write_matrix(
        applications, History(dict(zip(ROLLUPS, tables))), base_dir / "matrix"
    ).packed()


def new_applicant_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feature matrix for new applications using the training layout, and return it packed."""
    train_df, history = load_inputs(spark, data_dir)
    layout = MatrixLayout.fit(train_df, history)
    applications = load_new_applications(spark, data_dir, layout)
    features = history.focused_on(applications).all_features(layout.rollups)
    matrix_df = layout.assemble(applications, features)
    return (
        FeatureMatrix(matrix_df, layout)
        .write(new_scratch_location(spark, "new-matrix"))
        .packed()
    )
