"""Train/validation/test splitting and class balancing for the applications."""

from pyspark.sql import DataFrame, SparkSession

from loanloom.functions.frames import create_names_df
from loanloom.operators.categories import fit_modes
from loanloom.operators.classes import class_balance, count_classes, filter_by_class
from loanloom.operators.cleaning import fill_mode
from loanloom.operators.neighbours import (
    APPROXIMATE,
    EXACT,
    SearchScope,
    find_nearest_neighbours,
)
from loanloom.operators.resampling import NEIGHBOURS, draw_balanced_sample, oversample
from loanloom.operators.splitting import (
    SPLITS,
    TEST,
    compute_split_fingerprints,
    get_or_create_split,
    filter_by_split,
)
from loanloom.operators.vectors import pack_by_type
from loanloom.plans.encoding import infer_feature_roles
from loanloom.runtime import checkpoint, new_scratch_location
from loanloom.sources.files import Location
from loanloom.sources.store import StoredTable
from loanloom.sources.tables import APPLICANT_KEY, TARGET, load_table

SEED = 42


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and store the split, then return it as reused by a later run with a different seed."""
    labels = load_table(spark, data_dir, "application_train").select(
        APPLICANT_KEY, TARGET
    )
    location = new_scratch_location(spark, "split")
    get_or_create_split(labels, APPLICANT_KEY, TARGET, location, SEED)
    reloaded_split = get_or_create_split(
        labels, APPLICANT_KEY, TARGET, location, seed=7
    )
    return labels.join(reloaded_split.assignments, APPLICANT_KEY).selectExpr(
        "*", f"{reloaded_split.reused} AS reused"
    )


def split_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each logged run's split fingerprint. Runs are comparable only if their fingerprints match."""
    scores_df = load_table(spark, data_dir, "checkpoint_scores")
    return compute_split_fingerprints(
        scores_df, APPLICANT_KEY, "dataset", by=["run_name"]
    )


def write_splits(df: DataFrame, location: Location, seed: int = SEED) -> DataFrame:
    """Write ``df`` partitioned by the split stored under ``location``, so each split can be read separately."""
    split = get_or_create_split(df, APPLICANT_KEY, TARGET, location / "split", seed)
    assigned_df = df.join(split.assignments, APPLICANT_KEY)
    return StoredTable(location / "sets").replace(assigned_df, partition_by=["split"])


def split_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the three splits and report each one's size, class counts and positive-class weight."""
    splits_df = write_splits(
        load_table(spark, data_dir, "application_train"),
        new_scratch_location(spark, "sets"),
    )
    balance_df = class_balance(splits_df, TARGET, by=["split"]).drop("positive_rate")
    split_names_df = create_names_df(spark, "split", SPLITS)
    return split_names_df.join(balance_df, "split", "left").fillna(
        0, ["row_count", "positives", "negatives"]
    )


def held_out_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the packed test set applications, so an external system can be evaluated on the same rows."""
    applications = load_table(spark, data_dir, "application_train")
    split = get_or_create_split(
        applications, APPLICANT_KEY, TARGET, new_scratch_location(spark, "split"), SEED
    )
    test_df = filter_by_split(applications, split.assignments, APPLICANT_KEY, TEST)
    return pack_by_type(test_df, [APPLICANT_KEY, TARGET])


def _load_application_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    applications = load_table(spark, data_dir, "application_train")
    roles = infer_feature_roles(applications)
    imputed_df = fill_mode(applications, fit_modes(applications, roles.categorical))
    return roles.assemble(imputed_df, [APPLICANT_KEY, TARGET])


def _find_minority_neighbours(
    spark: SparkSession, data_dir: str, scope: SearchScope
) -> DataFrame:
    vectors = _load_application_vectors(spark, data_dir)
    minority_df = filter_by_class(
        vectors, TARGET, count_classes(vectors, TARGET).minority_label
    )
    return find_nearest_neighbours(
        checkpoint(minority_df), APPLICANT_KEY, NEIGHBOURS, scope
    )


def minority_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each minority-class applicant's five exact nearest neighbours within that class."""
    return _find_minority_neighbours(spark, data_dir, EXACT)


def minority_neighbours_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five approximate nearest neighbours within the minority class, at a bounded cost per applicant."""
    return _find_minority_neighbours(spark, data_dir, APPROXIMATE)


def oversample_minority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate synthetic rows to balance the classes, each with the two applicants it is interpolated between."""
    return oversample(
        _load_application_vectors(spark, data_dir), APPLICANT_KEY, TARGET, SEED
    ).synthetic


def balanced_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample one epoch of applicants with replacement, giving both classes equal probability."""
    labels = load_table(spark, data_dir, "application_train").select(
        APPLICANT_KEY, TARGET
    )
    return draw_balanced_sample(labels, APPLICANT_KEY, TARGET, SEED)
