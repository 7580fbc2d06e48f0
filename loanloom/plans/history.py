"""Aggregate the six history tables into per-applicant features."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from loanloom.functions.expressions import exprs, literal, quote
from loanloom.functions.frames import union_all
from loanloom.functions.numeric import difference, safe_divide
from loanloom.operators.categories import (
    MAX_LISTED_VALUES,
    collect_distinct_values,
    unpivot_columns,
    one_hot,
    value_counts,
)
from loanloom.operators.joins import (
    can_broadcast_keys,
    bridge_join,
    get_broadcast_key_limit,
    hint_shuffle_unless_tiny,
)
from loanloom.operators.rollup import (
    CategoryCounts,
    Count,
    Max,
    Mean,
    Rollup,
    Sum,
    aggregate_by_spec,
)
from loanloom.sources.tables import (
    APPLICANT_KEY,
    InputConventions,
    load_table,
    load_tables,
)

BUREAU_KEY = "sk_id_bureau"
CONTRACT_KEY = "sk_id_prev"

DAYS_LATE = difference("days_entry_payment", "days_instalment")
PAYMENT_RATIO = safe_divide("amt_payment", "amt_instalment")
CREDIT_UTILIZATION = safe_divide("amt_balance", "amt_credit_limit_actual")

_DAYS_PAST_DUE = (
    Max("sk_dpd_max", "sk_dpd"),
    Mean("sk_dpd_mean", "sk_dpd"),
    Max("sk_dpd_def_max", "sk_dpd_def"),
    Mean("sk_dpd_def_mean", "sk_dpd_def"),
)

# Feature definitions per history table. Tables and measures follow the feature matrix column order.
ROLLUPS = {
    "bureau": Rollup(
        APPLICANT_KEY,
        (
            Count("bureau_count", BUREAU_KEY),
            CategoryCounts("credit_type_counts", "credit_type"),
            CategoryCounts("credit_active_counts", "credit_active"),
            Sum("amt_credit_sum"),
            Sum("amt_credit_sum_debt"),
            Sum("amt_credit_sum_overdue"),
            Max("amt_credit_max_overdue"),
            Sum("credit_day_overdue"),
            Sum("cnt_credit_prolong"),
            Max("days_credit"),
        ),
    ),
    "previous_application": Rollup(
        APPLICANT_KEY,
        (
            Count("prev_app_count", CONTRACT_KEY),
            CategoryCounts("prev_status_counts", "name_contract_status"),
            Mean("amt_application"),
            Mean("amt_credit"),
            Mean("amt_annuity"),
            Mean("amt_down_payment"),
            Mean("cnt_payment"),
            Max("days_decision"),
        ),
    ),
    "credit_card_balance": Rollup(
        APPLICANT_KEY,
        (
            Count("cc_count", CONTRACT_KEY),
            *_DAYS_PAST_DUE,
            Mean("amt_balance"),
            Mean("amt_credit_limit_actual"),
            Mean("amt_drawings_atm_current"),
            Mean("amt_drawings_current"),
            Mean("amt_payment_current"),
            Mean("amt_payment_total_current"),
            Mean("amt_receivable_principal"),
            Mean("credit_utilization", CREDIT_UTILIZATION),
            CategoryCounts("cc_status_counts", "name_contract_status"),
        ),
    ),
    "pos_cash_balance": Rollup(
        APPLICANT_KEY,
        (
            Count("pos_count", CONTRACT_KEY),
            *_DAYS_PAST_DUE,
            Mean("cnt_instalment"),
            Mean("cnt_instalment_future"),
            CategoryCounts("pos_status_counts", "name_contract_status"),
        ),
    ),
    "installments_payments": Rollup(
        APPLICANT_KEY,
        (
            Count("inst_count", CONTRACT_KEY),
            Mean("days_late_mean", DAYS_LATE),
            Max("days_late_max", DAYS_LATE),
            Mean("payment_ratio", PAYMENT_RATIO),
            Mean("amt_instalment"),
            Mean("amt_payment"),
        ),
    ),
    "bureau_balance": Rollup(
        APPLICANT_KEY,
        (
            Count("bb_months_count", "months_balance"),
            CategoryCounts("bb_status_counts", "status"),
        ),
    ),
}


def get_category_columns(table_name: str) -> list[str]:
    """Return the categorical columns of a history table whose values are counted per applicant."""
    return [measure.source for measure in ROLLUPS[table_name].category_counts]


def get_join_key(table_name: str) -> str:
    """Return the join key that links a history table's rows to an applicant."""
    return BUREAU_KEY if table_name == "bureau_balance" else APPLICANT_KEY


@dataclass(frozen=True)
class History:
    """Some or all of the history tables, keyed by name. ``bureau_balance`` requires ``bureau``."""

    tables: Mapping[str, DataFrame]

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        data_dir: str,
        *table_names: str,
        conventions: InputConventions = InputConventions(),
    ) -> "History":
        return cls(
            load_tables(
                spark, data_dir, *(table_names or ROLLUPS), conventions=conventions
            )
        )

    def categories(
        self, *table_names: str, max_values: int = MAX_LISTED_VALUES
    ) -> dict[str, list[str]]:
        """Collect the distinct category values to count from all rows, including those with no applicant."""
        exprs_by_table = {
            table_name: {
                measure.name: measure.expression
                for measure in ROLLUPS[table_name].category_counts
            }
            for table_name in table_names or ROLLUPS
        }
        unpivoted_dfs = [
            unpivot_columns(self.tables[table_name], columns)
            for table_name, columns in exprs_by_table.items()
            if columns
        ]
        if not unpivoted_dfs:
            return {}
        measure_names = [
            name for columns in exprs_by_table.values() for name in columns
        ]
        return collect_distinct_values(
            union_all(unpivoted_dfs), measure_names, max_values
        )

    def focused_on(
        self, applications_df: DataFrame, key: str = APPLICANT_KEY
    ) -> "History":
        """Filter the history to these applicants at the scan, if their keys are small enough to broadcast.

        Otherwise return it unfiltered: aggregating all rows first shuffles less than filtering would.
        """
        applicant_keys_df = applications_df.select(quote(key)).toDF(APPLICANT_KEY)
        if not can_broadcast_keys(
            applicant_keys_df, get_broadcast_key_limit(applications_df.sparkSession)
        ):
            return self
        filtered_tables = {
            table_name: df.join(
                broadcast(applicant_keys_df), APPLICANT_KEY, "left_semi"
            )
            for table_name, df in self.tables.items()
            if get_join_key(table_name) == APPLICANT_KEY
        }
        return History({**self.tables, **filtered_tables})

    def with_owner(
        self, table_name: str, df: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Add the applicant key to rows of ``table_name``, joining ``bureau_balance`` through ``bureau``.

        Aggregate by ``get_join_key(table_name)`` first, so that a credit with many rows cannot skew the join.
        """
        if get_join_key(table_name) == APPLICANT_KEY:
            return df
        key_mapping_df = self.tables["bureau"].select(BUREAU_KEY, APPLICANT_KEY)
        return hint_shuffle_unless_tiny(df).join(
            hint_shuffle_unless_tiny(key_mapping_df), BUREAU_KEY, how
        )

    def states(self, table_name: str, rollup: Rollup) -> DataFrame:
        """Compute the mergeable partial aggregates for a table's features."""
        partial_aggs_df = rollup.by(get_join_key(table_name)).partial(
            self.tables[table_name]
        )
        return (
            partial_aggs_df
            if get_join_key(table_name) == APPLICANT_KEY
            else rollup.merge(self.with_owner(table_name, partial_aggs_df))
        )

    def features(self, table_name: str, rollup: Rollup | None = None) -> DataFrame:
        """Return one feature row per applicant in the table. By default, count the categories found in it."""
        rollup = rollup or ROLLUPS[table_name].counting(self.categories(table_name))
        return rollup.finish(self.states(table_name, rollup))

    def all_features(self, rollups: Mapping[str, Rollup]) -> list[DataFrame]:
        return [
            self.features(table_name, rollup) for table_name, rollup in rollups.items()
        ]


def bureau_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each applicant's exposure, arrears and credit mix with other lenders."""
    return History.load(spark, data_dir, "bureau").features("bureau")


def previous_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each applicant's previous applications: status counts, mean amounts and latest decision day."""
    return History.load(spark, data_dir, "previous_application").features(
        "previous_application"
    )


def credit_card_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each applicant's credit card usage, mean utilisation and days past due."""
    return History.load(spark, data_dir, "credit_card_balance").features(
        "credit_card_balance"
    )


def pos_cash_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each applicant's point-of-sale and cash loans: terms, statuses and days past due."""
    return History.load(spark, data_dir, "pos_cash_balance").features(
        "pos_cash_balance"
    )


def installment_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each applicant's installment payments: days late, payment ratio and amounts."""
    return History.load(spark, data_dir, "installments_payments").features(
        "installments_payments"
    )


def bureau_balance_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each applicant's months per past-due status across all their bureau credits."""
    return History.load(spark, data_dir, "bureau_balance", "bureau").features(
        "bureau_balance"
    )


def installment_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each payment's days late (negative if early) and ratio of amount paid to amount due."""
    payments_df = load_table(
        spark,
        data_dir,
        "installments_payments",
        also={"num_instalment_number": "bigint"},
    )
    return payments_df.selectExpr(
        APPLICANT_KEY,
        CONTRACT_KEY,
        "num_instalment_number",
        f"{DAYS_LATE} AS days_late",
        f"{PAYMENT_RATIO} AS payment_ratio",
    )


def card_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each card statement's ratio of balance to credit limit, without clipping."""
    statements_df = load_table(
        spark, data_dir, "credit_card_balance", also={"months_balance": "bigint"}
    )
    return statements_df.selectExpr(
        APPLICANT_KEY,
        CONTRACT_KEY,
        "months_balance",
        f"{CREDIT_UTILIZATION} AS credit_utilization",
    )


def bureau_balance_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the applicant key to each monthly bureau row. Unmatched rows are kept and flagged as orphans."""
    tables = load_tables(spark, data_dir, "bureau_balance", "bureau")
    balances_df = tables["bureau_balance"].select(
        BUREAU_KEY, "months_balance", "status"
    )
    return bridge_join(balances_df, tables["bureau"], BUREAU_KEY, APPLICANT_KEY)


def history_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per applicant and category in long format, which avoids collecting distinct values first."""
    table_names = [
        table_name for table_name in ROLLUPS if get_category_columns(table_name)
    ]
    history = History.load(spark, data_dir, *table_names)

    def count_categories(table_name: str) -> DataFrame:
        counts_df = value_counts(
            history.tables[table_name],
            get_category_columns(table_name),
            by=[get_join_key(table_name)],
        )
        if get_join_key(table_name) != APPLICANT_KEY:
            counts_df = (
                history.with_owner(table_name, counts_df)
                .groupBy(APPLICANT_KEY, "column_name", "category_value")
                .agg(*exprs("sum(row_count) AS row_count"))
            )
        return counts_df.filter(
            f"{APPLICANT_KEY} IS NOT NULL AND category_value IS NOT NULL"
        ).selectExpr(
            f"{literal(table_name)} AS table_name",
            "column_name",
            APPLICANT_KEY,
            "category_value",
            "row_count",
        )

    return union_all(map(count_categories, table_names))


def aggregate_spec_by_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate payments per contract rather than per applicant."""
    spec = {
        "amt_payment": ["count", "sum", "mean", "max"],
        "amt_instalment": "mean",
        "days_entry_payment": "max",
    }
    return aggregate_by_spec(
        load_table(spark, data_dir, "installments_payments"), CONTRACT_KEY, spec
    )


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode each bureau record's credit type and status. Column metadata lists the categories."""
    bureau_df = load_table(spark, data_dir, "bureau")
    columns = get_category_columns("bureau")
    categories = collect_distinct_values(unpivot_columns(bureau_df, columns), columns)
    return one_hot(
        bureau_df.select(BUREAU_KEY, APPLICANT_KEY, *columns), categories
    ).drop(*columns)
