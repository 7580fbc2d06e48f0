"""The lender's input tables: required schemas, path resolution and loading."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from loanloom.functions.columns import cast_to_feature_types
from loanloom.functions.expressions import literal, quote
from loanloom.functions.frames import replace_columns
from loanloom.runtime import checkpoint, run_in_parallel
from loanloom.sources.csv_fields import LATIN_1, UTF_8
from loanloom.sources.csv_files import read_csv
from loanloom.sources.csv_payloads import read_payload_header, parse_payloads_as_strings
from loanloom.sources.csv_types import cast_columns
from loanloom.sources.files import Location

APPLICANT_KEY = "sk_id_curr"
TARGET = "target"


@dataclass(frozen=True)
class TableSpec:
    """Required columns and CSV read options for an input table."""

    columns: Mapping[str, str]
    encoding: str = LATIN_1
    # Whether columns beyond the required ones are used as features, so their types matter.
    open_ended: bool = False
    # Whether the table has free-text fields, which may contain quoted line breaks.
    multiline: bool = False


@dataclass(frozen=True)
class InputConventions:
    """A lender's applicant key and label column names, and whether all its CSV files are multiline."""

    key: str = APPLICANT_KEY
    label: str = TARGET
    multiline: bool = False

    def own_name(self, column: str) -> str:
        return {APPLICANT_KEY: self.key, TARGET: self.label}.get(column, column).lower()


TABLES = {
    "application_train": TableSpec(
        {APPLICANT_KEY: "bigint", TARGET: "bigint"},
        UTF_8,
        open_ended=True,
        multiline=True,
    ),
    "application_new": TableSpec(
        {APPLICANT_KEY: "bigint"}, UTF_8, open_ended=True, multiline=True
    ),
    "bureau": TableSpec(
        {
            "sk_id_bureau": "bigint",
            APPLICANT_KEY: "bigint",
            "credit_type": "string",
            "credit_active": "string",
            "days_credit": "bigint",
            "credit_day_overdue": "bigint",
            "cnt_credit_prolong": "bigint",
            "amt_credit_sum": "double",
            "amt_credit_sum_debt": "double",
            "amt_credit_sum_overdue": "double",
            "amt_credit_max_overdue": "double",
        },
    ),
    "bureau_balance": TableSpec(
        {"sk_id_bureau": "bigint", "months_balance": "bigint", "status": "string"}
    ),
    "previous_application": TableSpec(
        {
            "sk_id_prev": "bigint",
            APPLICANT_KEY: "bigint",
            "name_contract_status": "string",
            "days_decision": "bigint",
            "amt_application": "double",
            "amt_credit": "double",
            "amt_annuity": "double",
            "amt_down_payment": "double",
            "cnt_payment": "double",
        },
        UTF_8,
        multiline=True,
    ),
    "credit_card_balance": TableSpec(
        {
            APPLICANT_KEY: "bigint",
            "sk_id_prev": "bigint",
            "name_contract_status": "string",
            "sk_dpd": "bigint",
            "sk_dpd_def": "bigint",
            "amt_balance": "double",
            "amt_credit_limit_actual": "double",
            "amt_drawings_atm_current": "double",
            "amt_drawings_current": "double",
            "amt_payment_current": "double",
            "amt_payment_total_current": "double",
            "amt_receivable_principal": "double",
        }
    ),
    "pos_cash_balance": TableSpec(
        {
            APPLICANT_KEY: "bigint",
            "sk_id_prev": "bigint",
            "name_contract_status": "string",
            "sk_dpd": "bigint",
            "sk_dpd_def": "bigint",
            "cnt_instalment": "double",
            "cnt_instalment_future": "double",
        }
    ),
    "installments_payments": TableSpec(
        {
            APPLICANT_KEY: "bigint",
            "sk_id_prev": "bigint",
            "days_instalment": "double",
            "days_entry_payment": "double",
            "amt_instalment": "double",
            "amt_payment": "double",
        }
    ),
    "model_scores": TableSpec(
        {
            APPLICANT_KEY: "bigint",
            "model_name": "string",
            "score": "double",
            "scored_at": "timestamp_ntz",
        },
        UTF_8,
    ),
    "checkpoint_scores": TableSpec(
        {
            APPLICANT_KEY: "bigint",
            "run_name": "string",
            "step": "bigint",
            "dataset": "string",
            "score": "double",
        },
        UTF_8,
    ),
    "csv_files": TableSpec(
        {"file_id": "bigint", "feed": "string", "payload": "binary"}
    ),
    "input_files": TableSpec(
        {"file_id": "bigint", "feed": "string", "payload": "binary"}
    ),
}


def load_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    also: Mapping[str, str] | None = None,
    conventions: InputConventions = InputConventions(),
) -> DataFrame:
    """Read ``<name>.parquet``, the Parquet directory ``<name>`` or ``<name>.csv``, matched case-insensitively.

    Column names are lowercased. The required columns, and any in ``also``, must be present and are
    cast to their declared types. Application tables keep the lender's key and label column names so
    that outputs can use them; in all other tables the key is renamed to ``APPLICANT_KEY``.
    """
    spec = TABLES[name]
    required = {
        conventions.own_name(column): sql_type
        for column, sql_type in spec.columns.items()
    } | dict(also or {})
    source = _find_input_path(Location(spark, data_dir), name)
    if source.uri.lower().endswith(".csv"):
        multiline = spec.multiline or conventions.multiline
        df = read_csv(
            source,
            required,
            encoding=spec.encoding,
            infer_rest=spec.open_ended,
            multiline=multiline,
        )
    else:
        df = spark.read.parquet(source.uri)
        if any(column != column.lower() for column in df.columns):
            df = df.toDF(*(column.lower() for column in df.columns))

    actual_types = dict(df.dtypes)
    missing_columns = [column for column in required if column not in actual_types]
    if missing_columns:
        raise ValueError(
            f"Input {name} at {source} lacks the columns {', '.join(missing_columns)}."
        )
    casts = {
        column: f"CAST({quote(column)} AS {sql_type})"
        for column, sql_type in required.items()
        if actual_types[column] != sql_type
    }
    if spec.open_ended:
        return cast_to_feature_types(replace_columns(df, casts))
    return replace_columns(df, casts).withColumnRenamed(
        conventions.own_name(APPLICANT_KEY), APPLICANT_KEY
    )


def load_tables(
    spark: SparkSession,
    data_dir: str,
    *names: str,
    conventions: InputConventions = InputConventions(),
) -> dict[str, DataFrame]:
    """Load several tables, listing their files and reading their schemas in parallel."""
    load = partial(load_table, spark, data_dir, conventions=conventions)
    return dict(
        zip(names, run_in_parallel(spark, *(partial(load, name) for name in names)))
    )


def load_table_from_payloads(files_df: DataFrame, name: str) -> DataFrame:
    """Parse the CSV payloads of feed ``name`` into a table with the same types as CSV files read from disk."""
    spec = TABLES[name]
    feed_df = files_df.filter(f"feed = {literal(name)}")
    if not spec.open_ended:
        return cast_columns(
            parse_payloads_as_strings(feed_df, list(spec.columns), spec.encoding),
            spec.columns,
        )
    columns = list(
        dict.fromkeys([*read_payload_header(feed_df, spec.encoding), *spec.columns])
    )
    return cast_to_feature_types(
        cast_columns(
            checkpoint(parse_payloads_as_strings(feed_df, columns, spec.encoding)),
            spec.columns,
        )
    )


def _find_input_path(input_dir: Location, name: str) -> Location:
    default_path = input_dir / f"{name}.parquet"
    if default_path.exists():
        return default_path
    entries = {entry.lower(): entry for entry in input_dir.names()}
    for candidate in (f"{name}.parquet", name, f"{name}.csv"):
        if candidate in entries:
            return input_dir / entries[candidate]
    raise FileNotFoundError(
        f"Input {name} is absent: {input_dir} has no {name}.parquet or {name}.csv."
    )
