"""Imputation, label encoding and standardization jobs for the application table."""

from pyspark.sql import DataFrame, SparkSession

from loanloom.functions.columns import string_columns
from loanloom.functions.expressions import literal, literal_array
from loanloom.functions.frames import union_all
from loanloom.operators.categories import (
    assign_codes,
    describe_categories,
    fit_modes,
    value_counts,
)
from loanloom.operators.cleaning import impute
from loanloom.operators.scaling import Scaler
from loanloom.operators.vectors import FeatureRoles, pack_by_type
from loanloom.operators.vocabulary import Vocabulary
from loanloom.plans.history import ROLLUPS, get_category_columns
from loanloom.runtime import new_scratch_location
from loanloom.sources.store import StoredTable
from loanloom.sources.tables import APPLICANT_KEY, TARGET, load_table, load_tables


def infer_feature_roles(df: DataFrame) -> FeatureRoles:
    """Infer feature roles from the schema, excluding the applicant key and the target."""
    return FeatureRoles.by_type(df, exclude=(APPLICANT_KEY, TARGET))


def column_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each categorical column's mode, used for imputation, and its null count."""
    applications_df = load_table(spark, data_dir, "application_train")
    return describe_categories(applications_df, string_columns(applications_df)).drop(
        "distinct_count"
    )


def impute_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing and infinite application values and pack the features into arrays by type."""
    applications_df = load_table(spark, data_dir, "application_train")
    imputed_df = impute(
        applications_df, fit_modes(applications_df, string_columns(applications_df))
    )
    return pack_by_type(imputed_df, [APPLICANT_KEY, TARGET])


def category_vocabularies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each categorical column's sorted vocabulary, for interpreting codes and count arrays."""
    columns_by_table = {
        name: get_category_columns(name)
        for name in ROLLUPS
        if get_category_columns(name)
    }
    tables = load_tables(spark, data_dir, "application_train", *columns_by_table)
    columns_by_table["application_train"] = string_columns(tables["application_train"])
    counts_df = union_all(
        value_counts(df, columns_by_table[name]).selectExpr(
            f"{literal(name)} AS table_name", "*"
        )
        for name, df in tables.items()
    )
    vocabularies_df = assign_codes(counts_df, by=["table_name", "column_name"])
    return StoredTable(new_scratch_location(spark, "vocabularies")).replace(
        vocabularies_df
    )


def label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the applications' categorical columns as integers and store the fitted vocabulary."""
    applications_df = load_table(spark, data_dir, "application_train")
    categorical_cols = string_columns(applications_df)
    vocabulary = Vocabulary.fit(applications_df, categorical_cols)
    vocabulary.save(new_scratch_location(spark, "vocabulary"))
    return vocabulary.encode(
        applications_df.select(APPLICANT_KEY, TARGET, *categorical_cols)
    )


def category_cardinalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each categorical column's embedding table size and its index in the model input.

    The size includes one out-of-vocabulary code.
    """
    applications_df = load_table(spark, data_dir, "application_train")
    roles = infer_feature_roles(applications_df)
    index_expr = (
        f"array_position({literal_array(roles.categorical, 'string')}, column_name) - 1"
    )
    return describe_categories(applications_df, roles.categorical).selectExpr(
        "column_name",
        "distinct_count",
        "distinct_count + 1 AS cardinality",
        f"{len(roles.continuous)} + {index_expr} AS input_index",
    )


def encode_new_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode new applications with the stored training vocabulary and count unseen values per row."""
    tables = load_tables(spark, data_dir, "application_train", "application_new")
    categorical_cols = string_columns(tables["application_train"])
    location = new_scratch_location(spark, "vocabulary")
    Vocabulary.fit(tables["application_train"], categorical_cols).save(location)
    applications_df = tables["application_new"].select(APPLICANT_KEY, *categorical_cols)
    return Vocabulary.load(location).encode(
        applications_df, count_unseen_as="unseen_categories"
    )


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize both application tables using the training means and standard deviations.

    The feature names and fitted statistics are stored in the ``scaled_values`` column metadata.
    """
    tables = load_tables(spark, data_dir, "application_train", "application_new")
    roles = infer_feature_roles(tables["application_train"])
    assembled_dfs = {
        name: roles.assemble(df, [APPLICANT_KEY]) for name, df in tables.items()
    }
    scaler = Scaler.fit(assembled_dfs["application_train"])
    combined_df = union_all(
        df.selectExpr(f"{literal(name)} AS table_name", APPLICANT_KEY, "continuous")
        for name, df in assembled_dfs.items()
    )
    metadata = {
        "features": roles.continuous,
        "means": scaler.means,
        "deviations": scaler.deviations,
    }
    scaled_df = scaler.apply(combined_df).withColumnRenamed(
        "continuous", "scaled_values"
    )
    return scaled_df.withMetadata("scaled_values", metadata)
