"""Data preparation job that encodes the stored matrix into training, validation and test sets.

A *workspace* is the directory shared by a project's jobs. It contains the ``matrix``, the
``split``, one directory per training run under ``runs``, and those runs' ``records``.
"""

import logging
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from enum import StrEnum

from pyspark.sql import DataFrame, SparkSession

from loanloom.functions.expressions import quote
from loanloom.functions.hashing import seeded_hash
from loanloom.models.blocks import FitData
from loanloom.operators.classes import ClassCounts, class_balance, count_classes
from loanloom.operators.neighbours import EXACT, SearchScope
from loanloom.operators.resampling import Oversampled, draw_balanced_sample, oversample
from loanloom.operators.splitting import SPLITS, TRAIN, VAL, get_or_create_split
from loanloom.operators.vectors import FeatureRoles
from loanloom.operators.vocabulary import Vocabulary
from loanloom.plans.layout import MatrixLayout
from loanloom.plans.matrix import FeatureMatrix, preprocess
from loanloom.plans.sampling import SEED
from loanloom.runtime import checkpoint, run_in_parallel, new_scratch_location
from loanloom.sources.files import Location
from loanloom.sources.store import StoredTable
from loanloom.sources.tables import APPLICANT_KEY, TARGET

UNSEEN_CATEGORIES_COL = "unseen_categories"

log = logging.getLogger(__name__)


class ImbalanceStrategy(StrEnum):
    """Strategy for handling class imbalance in the training set."""

    NONE = "none"
    CLASS_WEIGHT = "class_weight"
    BALANCED_SAMPLE = "balanced_sample"
    OVERSAMPLE = "oversample"


@dataclass(frozen=True)
class Preparation:
    """Fitted preprocessing state used to transform raw applications into model input."""

    layout: MatrixLayout
    roles: FeatureRoles
    vocabulary: Vocabulary

    @classmethod
    def fit(cls, matrix: FeatureMatrix) -> "Preparation":
        roles = matrix.layout.roles(matrix.rows)
        return cls(matrix.layout, roles, Vocabulary.fit(matrix.rows, roles.categorical))

    @classmethod
    def load(cls, location: Location) -> "Preparation":
        metadata = (location / "columns.json").read_json()
        vocabulary = Vocabulary.load(location / "vocabulary")
        return cls(
            MatrixLayout(**metadata["layout"]),
            FeatureRoles(**metadata["roles"]),
            vocabulary,
        )

    def save(self, location: Location) -> None:
        self.vocabulary.save(location / "vocabulary")
        metadata = {"layout": asdict(self.layout), "roles": asdict(self.roles)}
        (location / "columns.json").write_json(metadata)

    def encode(self, matrix_df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Return the ``keep`` columns followed by the encoded ``continuous`` and ``categories`` arrays.

        ``keep`` may include ``unseen_categories``.
        """
        encoded = self.vocabulary.encode(
            matrix_df, UNSEEN_CATEGORIES_COL if UNSEEN_CATEGORIES_COL in keep else None
        )
        return self.roles.assemble(encoded, keep, category_type="bigint")


@dataclass(frozen=True)
class PreparedData:
    """All non-synthetic applicants, encoded and partitioned by ``split`` and label for partition pruning."""

    rows: DataFrame
    preparation: Preparation
    sizes: dict[str, ClassCounts]
    split_fingerprint: str
    seed: int

    def of_split(self, name: str) -> DataFrame:
        return self.rows.filter(f"split = '{name}'")

    def oversampled(self, scope: SearchScope = EXACT) -> Oversampled:
        """Oversample the training set's minority class. Validation and test rows are not used."""
        layout = self.preparation.layout
        counts = self.sizes[TRAIN]
        return oversample(
            self.of_split(TRAIN),
            layout.key,
            layout.label,
            self.seed,
            reach=scope,
            counts=counts,
        )

    def for_fitting(
        self,
        strategy: ImbalanceStrategy = ImbalanceStrategy.OVERSAMPLE,
        scope: SearchScope = EXACT,
    ) -> FitData:
        """Return the training set with ``strategy`` applied, and the validation set without resampling."""
        layout = self.preparation.layout

        def select_fit_columns(df: DataFrame, id_col: str | None = None) -> DataFrame:
            row_key = seeded_hash(
                self.seed, id_col or "applicant", quote(id_col or layout.key)
            )
            label = f"{quote(layout.label)} AS label"
            return df.selectExpr(
                f"{row_key} AS row_key", label, "continuous", "categories"
            )

        train_df = select_fit_columns(self.of_split(TRAIN))
        counts = self.sizes[TRAIN]
        if strategy == ImbalanceStrategy.OVERSAMPLE:
            oversampled = self.oversampled(scope)
            train_df = train_df.unionByName(
                checkpoint(select_fit_columns(oversampled.synthetic, "synthetic_no"))
            )
            counts = oversampled.after
        elif strategy == ImbalanceStrategy.BALANCED_SAMPLE:
            sampled_df = draw_balanced_sample(
                self.of_split(TRAIN), layout.key, layout.label, self.seed
            )
            train_df = checkpoint(select_fit_columns(sampled_df, "draw_no"))
            counts = count_classes(train_df, "label")

        is_weighted = strategy in (
            ImbalanceStrategy.CLASS_WEIGHT,
            ImbalanceStrategy.OVERSAMPLE,
        )
        return FitData(
            train_df,
            select_fit_columns(self.of_split(VAL)),
            counts,
            self.preparation.vocabulary.cardinalities,
            counts.positive_weight if is_weighted else 1.0,
        )


def prepare_data(workspace: Location, seed: int = SEED) -> PreparedData:
    """Encode the workspace's matrix and join it to the stored split, creating the split if needed."""
    matrix = FeatureMatrix.read(workspace / "matrix")
    key = matrix.layout.key
    label = matrix.layout.label
    preparation, split = run_in_parallel(
        workspace.spark,
        lambda: Preparation.fit(matrix),
        lambda: get_or_create_split(matrix.rows, key, label, workspace / "split", seed),
    )
    # Force a sort-merge join: Spark sizes an array as a single element, so it underestimates
    # the encoded rows even more than the split assignments.
    encoded = preparation.encode(matrix.rows, keep=[key, label]).join(
        split.assignments.hint("merge"), key
    )
    table = StoredTable(new_scratch_location(workspace.spark, "prepared-sets"))
    prepared_df = table.replace(encoded, partition_by=["split", label]).selectExpr(
        *map(quote, encoded.columns)
    )

    sizes = dict.fromkeys(SPLITS, ClassCounts(0, 0))
    for row in class_balance(prepared_df, label, by=["split"]).collect():
        sizes[row.split] = ClassCounts(row.negatives, row.positives)
    log.info("Set sizes: %s", {name: counts.total for name, counts in sizes.items()})
    return PreparedData(prepared_df, preparation, sizes, split.fingerprint, seed)


def create_workspace(spark: SparkSession, data_dir: str) -> Location:
    """Create a new workspace containing the feature matrix built from ``data_dir``."""
    workspace = new_scratch_location(spark, "workspace")
    preprocess(data_dir, workspace / "matrix")
    return workspace


def prepare_training_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the encoded splits, including the synthetic rows that balance the training set."""
    data = prepare_data(create_workspace(spark, data_dir))
    features_expr = f"{data.preparation.roles.in_table_order()} AS features"
    train_df = data.oversampled().balanced.fillna({"split": TRAIN}).drop("synthetic_no")
    holdout_df = data.rows.filter(f"split != '{TRAIN}'").selectExpr(
        "*", "false AS is_synthetic"
    )
    return train_df.unionByName(holdout_df).selectExpr(
        APPLICANT_KEY, "split", TARGET, "is_synthetic", features_expr
    )


def assemble_model_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one single-precision vector per applicant: continuous features, then category codes.

    The ``features`` column metadata gives the feature name and role at each index.
    """
    matrix = preprocess(data_dir, new_scratch_location(spark, "matrix"))
    preparation = Preparation.fit(matrix)
    continuous = preparation.roles.continuous
    categorical = preparation.roles.categorical
    feature_metadata = {
        "names": [*continuous, *categorical],
        "roles": ["continuous"] * len(continuous) + ["categorical"] * len(categorical),
    }
    vectors = preparation.encode(matrix.rows, keep=[APPLICANT_KEY, TARGET]).selectExpr(
        APPLICANT_KEY,
        TARGET,
        "CAST(concat(continuous, categories) AS ARRAY<FLOAT>) AS features",
        f"{len(continuous)}L AS first_category_index",
    )
    return vectors.withMetadata("features", feature_metadata)
