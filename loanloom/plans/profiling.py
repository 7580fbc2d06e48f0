"""Univariate profiling of each feature against the target (repayment difficulty)."""

from pyspark.sql import DataFrame, SparkSession

from loanloom.functions.columns import string_columns
from loanloom.functions.expressions import literal_array
from loanloom.functions.frames import cells, create_names_df
from loanloom.operators.categories import fit_modes, unpivot_columns
from loanloom.operators.classes import class_balance
from loanloom.operators.cleaning import fill_mode
from loanloom.operators.metrics import evaluate
from loanloom.plans.encoding import infer_feature_roles
from loanloom.plans.matrix import preprocess
from loanloom.runtime import repartition_small_table, new_scratch_location
from loanloom.sources.tables import APPLICANT_KEY, TARGET, load_table

_SEPARATION_METRICS = ["mean_positive", "mean_negative", "auc", "gini", "ks"]


def compute_feature_separation(df: DataFrame) -> DataFrame:
    """Compute class means, AUC, Gini and KS for each numeric feature, using its value as the score."""
    roles = infer_feature_roles(df)
    exploded_df = cells(
        roles.assemble(df, [TARGET]), "continuous", "score", keep=[TARGET]
    )
    scores_df = exploded_df.withColumnRenamed(TARGET, "label")
    metrics_df = evaluate(scores_df, ["place"], _SEPARATION_METRICS).selectExpr(
        f"{literal_array(roles.continuous, 'string')}[place] AS column_name",
        *_SEPARATION_METRICS,
    )
    feature_names_df = create_names_df(df.sparkSession, "column_name", roles.continuous)
    return feature_names_df.join(metrics_df, "column_name", "left")


def feature_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well each numeric application feature separates the positive and negative classes."""
    return compute_feature_separation(
        repartition_small_table(
            load_table(spark, data_dir, "application_train"), APPLICANT_KEY
        )
    )


def history_feature_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure class separation for each history feature, to show which aggregations are worth computing."""
    matrix = preprocess(data_dir, new_scratch_location(spark, "matrix"))
    feature_cols = [
        name for name in matrix.rows.columns if name not in (APPLICANT_KEY, TARGET)
    ]
    return compute_feature_separation(
        matrix.rows.select(
            TARGET, *feature_cols[len(matrix.layout.application_columns) :]
        )
    )


def class_balance_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute class counts and the positive rate per category value, imputing nulls with the mode."""
    applications = load_table(spark, data_dir, "application_train")
    columns = string_columns(applications)
    imputed_df = fill_mode(
        applications.select(TARGET, *columns), fit_modes(applications, columns)
    )
    unpivoted_df = unpivot_columns(imputed_df, columns, keep=[TARGET]).filter(
        "category_value IS NOT NULL"
    )
    return class_balance(
        unpivoted_df, TARGET, by=["column_name", "category_value"]
    ).drop("row_count")
