"""Incrementally update applicants' history features as new rows arrive.

These are lifetime features, so there is no watermark: late-arriving rows are always included.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from loanloom.operators.joins import semi_join_keys
from loanloom.plans.history import BUREAU_KEY, ROLLUPS, History
from loanloom.plans.refresh import IncrementalFeatureTable
from loanloom.runtime import checkpoint, new_scratch_location
from loanloom.sources.files import Location
from loanloom.sources.store import StoredTable
from loanloom.sources.tables import APPLICANT_KEY, load_table, load_tables
from loanloom.streaming.backfill import backfill
from loanloom.streaming.sinks import create_checkpointed_writer, upsert_changes


def track_installment_features(
    payments: DataFrame, output: Location
) -> DataStreamWriter:
    """Run the batch payments rollup as a streaming aggregation and upsert it into a stored table."""
    return upsert_changes(
        ROLLUPS["installments_payments"].apply(payments), [APPLICANT_KEY], output
    )


def track_bureau_balance_features(
    balance_stream: DataFrame,
    bureau_df: DataFrame,
    feature_table: IncrementalFeatureTable,
) -> DataStreamWriter:
    """Merge each micro-batch of monthly bureau balances into ``feature_table``.

    A streaming aggregation would fix the set of statuses at startup. Merging allows a new status in
    any batch, without rewriting the applicants that do not have it. Only the ``bureau_df`` rows for
    credits in the batch are shuffled.
    """

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        matched_bureau_df = semi_join_keys(
            bureau_df, checkpoint(batch_df.select(BUREAU_KEY).distinct())
        )
        feature_table.merge(
            History({"bureau_balance": batch_df, "bureau": matched_bureau_df}),
            "stream",
            batch_id,
        )

    return create_checkpointed_writer(
        balance_stream, feature_table.location
    ).foreachBatch(merge_batch)


def stream_installment_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all payments, with restarts, and return the stored late-payment features."""
    work_dir = new_scratch_location(spark, "payment-stream")
    payments = load_table(spark, data_dir, "installments_payments")
    backfill(
        payments,
        work_dir,
        lambda stream: track_installment_features(stream, work_dir / "features"),
    )
    return StoredTable(work_dir / "features").read()


def stream_bureau_balance_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all monthly bureau balances, with restarts, and return the stored status counts."""
    work_dir = new_scratch_location(spark, "bureau-stream")
    tables = load_tables(spark, data_dir, "bureau_balance", "bureau")
    feature_table = IncrementalFeatureTable("bureau_balance", work_dir / "features")
    backfill(
        tables["bureau_balance"],
        work_dir,
        lambda stream: track_bureau_balance_features(
            stream, tables["bureau"], feature_table
        ),
    )
    return feature_table.read()
