"""Audit reports on the data retained, dropped, renamed and imputed when building the feature matrix."""

from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession

from loanloom.functions.columns import (
    find_ambiguous_names,
    float_columns,
    suffix_duplicate_names,
)
from loanloom.functions.expressions import (
    array_of,
    exprs,
    literal,
    literal_array,
    quote,
)
from loanloom.functions.frames import cells, create_local_df, create_names_df, union_all
from loanloom.functions.numeric import is_infinite, nan_as_null
from loanloom.operators.joins import star_join
from loanloom.operators.rollup import CategoryCounts
from loanloom.plans.history import ROLLUPS, History, get_join_key
from loanloom.plans.matrix import load_inputs
from loanloom.sources.tables import APPLICANT_KEY, TARGET, load_tables

# Rollups without their category count arrays, so reports can skip collecting the category values.
_SCALAR_ROLLUPS = {name: rollup.spread() for name, rollup in ROLLUPS.items()}


def audit_history_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per history table, count rows by applicant type, duplicates and training applicants with no rows."""
    tables = load_tables(
        spark, data_dir, "application_train", "application_new", *ROLLUPS
    )
    history = History(tables)

    def count_rows_per_applicant(table_name: str) -> DataFrame:
        df = tables[table_name]
        counts_df = (
            df.groupBy(*map(quote, df.columns))
            .agg(*exprs("count(*) AS _copies"))
            .groupBy(get_join_key(table_name))
            .agg(*exprs("sum(_copies) AS row_count", "count(*) AS distinct_rows"))
        )
        if get_join_key(table_name) != APPLICANT_KEY:
            counts_df = (
                history.with_owner(table_name, counts_df, "left")
                .groupBy(APPLICANT_KEY)
                .agg(
                    *exprs(
                        "sum(row_count) AS row_count",
                        "sum(distinct_rows) AS distinct_rows",
                    )
                )
            )
        return counts_df.selectExpr(f"{literal(table_name)} AS table_name", "*")

    train_df = tables["application_train"]
    # Add a zero-count placeholder row per table so that empty tables still appear in the report.
    placeholders_df = create_local_df(
        spark,
        ((name, None, 0, 0) for name in ROLLUPS),
        f"table_name string, {APPLICANT_KEY} bigint, row_count bigint, distinct_rows bigint",
    )
    applicant_counts_df = (
        union_all([*map(count_rows_per_applicant, ROLLUPS), placeholders_df])
        .join(
            train_df.selectExpr(APPLICANT_KEY, "'train' AS trained"),
            APPLICANT_KEY,
            "left",
        )
        .join(
            tables["application_new"].selectExpr(APPLICANT_KEY, "'new' AS waiting"),
            APPLICANT_KEY,
            "left",
        )
        .selectExpr(
            "*",
            f"coalesce(trained, waiting, IF({APPLICANT_KEY} IS NULL, 'ownerless', 'unknown')) AS kind",
        )
    )
    return applicant_counts_df.groupBy("table_name").agg(
        *exprs(
            "sum(row_count) AS row_count",
            *(
                f"sum(IF(kind = '{kind}', row_count, 0)) AS {kind}_rows"
                for kind in ("ownerless", "train", "new", "unknown")
            ),
            "sum(row_count - distinct_rows) AS repeated_rows",
            f"{train_df.count()} - count(trained) AS applicants_without",
        )
    )


def matrix_stage_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the matrix shape after each join, with each table's total and matched applicant counts.

    A left join yields one row per matching feature row, or a single row if there is no match. Row
    counts are derived from these per-key counts, so only the join keys are shuffled.
    """
    applications_df, history = load_inputs(spark, data_dir)
    categories = history.categories()
    stages = {"application_train": applications_df}
    stages |= zip(ROLLUPS, history.all_features(_SCALAR_ROLLUPS))
    added_column_counts = [len(applications_df.columns)]
    added_column_counts += [len(_feature_columns(name, categories)) for name in ROLLUPS]

    keys_df = union_all(
        df.selectExpr(APPLICANT_KEY, f"{stage} AS stage")
        for stage, df in enumerate(stages.values())
    )
    key_counts_df = keys_df.groupBy(APPLICANT_KEY).agg(
        *exprs(
            *(
                f"count_if(stage = {stage}) AS rows_{stage}"
                for stage in range(len(stages))
            )
        )
    )

    def shape_expr(stage: int, table_name: str, matrix_column_count: int) -> str:
        joined_row_count = " * ".join(
            ["rows_0", *(f"greatest(rows_{i}, 1)" for i in range(1, stage + 1))]
        )
        return f"""struct(
            {stage}L AS stage_no,
            {literal(table_name)} AS table_name,
            count_if(rows_{stage} > 0) AS applicant_count,
            count_if(rows_{stage} > 0 AND rows_0 > 0) AS matched_count,
            {added_column_counts[stage]}L AS added_columns,
            {matrix_column_count}L AS matrix_columns,
            coalesce(sum({joined_row_count}), 0) AS matrix_rows)"""

    shape_exprs = map(
        shape_expr, range(len(stages)), stages, accumulate(added_column_counts)
    )
    return key_counts_df.selectExpr(f"inline(array({', '.join(shape_exprs)}))")


def matrix_column_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each matrix column's source and role, naming count columns by their raw category value.

    ``ambiguous`` flags names that collide case-insensitively even after suffixing, which is why
    the stored matrix names count columns by measure name and category code instead.
    """
    applications_df, history = load_inputs(spark, data_dir)
    categories = history.categories()
    roles = {APPLICANT_KEY: "id", TARGET: "label"}
    columns = [
        (
            "application_train",
            name,
            roles.get(name, "categorical" if sql_type == "string" else "continuous"),
        )
        for name, sql_type in applications_df.dtypes
    ]
    for table in ROLLUPS:
        columns += [
            (*column, "continuous") for column in _feature_columns(table, categories)
        ]

    suffixed_names = suffix_duplicate_names([base_name for _, base_name, _ in columns])
    ambiguous_names = find_ambiguous_names(suffixed_names)
    return create_local_df(
        spark,
        (
            (origin, base_name, name, name in ambiguous_names, role)
            for (origin, base_name, role), name in zip(columns, suffixed_names)
        ),
        "origin string, base_name string, column_name string, ambiguous boolean, column_role string",
    )


def matrix_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values imputed per feature, since imputed zeros are indistinguishable from real ones."""
    applications_df, history = load_inputs(spark, data_dir)
    joined_df = star_join(
        applications_df, history.all_features(_SCALAR_ROLLUPS), APPLICANT_KEY
    )
    # Profile the application columns without the join to avoid shuffling the wide table.
    base_df = applications_df.drop(APPLICANT_KEY).toDF(
        *joined_df.columns[1 : len(applications_df.columns)]
    )
    history_features_df = joined_df.drop(APPLICANT_KEY, *base_df.columns)
    feature_dfs = [base_df.drop(TARGET), history_features_df]
    feature_names_df = create_names_df(
        spark, "column_name", [name for df in feature_dfs for name in df.columns]
    )
    report_df = feature_names_df.join(
        union_all(map(gap_report, feature_dfs)), "column_name", "left"
    )
    return report_df.fillna(0, ["missing_count", "infinite_count"])


def gap_report(table: DataFrame) -> DataFrame:
    """Return each column's missing and infinite value counts and their combined fraction of rows."""
    float_cols = set(float_columns(table))
    # Each flag is null for a missing value, true for an infinite value and false otherwise.
    flag_exprs = (
        (
            is_infinite(nan_as_null(quote(name)))
            if name in float_cols
            else f"IF({quote(name)} IS NULL, NULL, false)"
        )
        for name in table.columns
    )
    return (
        cells(table, array_of(flag_exprs, "boolean"), "infinite")
        .groupBy("place")
        .agg(
            *exprs(
                "count(*) - count(infinite) AS missing_count",
                "count_if(infinite) AS infinite_count",
                "count(*) AS row_count",
            )
        )
        .selectExpr(
            f"{literal_array(table.columns, 'string')}[place] AS column_name",
            "missing_count",
            "infinite_count",
            "(missing_count + infinite_count) / row_count AS replaced_share",
        )
    )


def _feature_columns(
    table: str, categories: dict[str, list[str]]
) -> list[tuple[str, str]]:
    """Return ``(origin, base_name)`` for each column that a history table adds to the matrix."""
    columns = []
    for measure in ROLLUPS[table].measures:
        if isinstance(measure, CategoryCounts):
            columns += [
                (f"{table}.{measure.source}", value)
                for value in categories[measure.name]
            ]
        else:
            columns.append((table, measure.name))
    return columns
