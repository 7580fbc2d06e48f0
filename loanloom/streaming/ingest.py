"""Streaming ingestion of CSV files with exactly-once semantics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from loanloom.plans.ingest import parse_feed
from loanloom.runtime import new_scratch_location
from loanloom.sources.csv_payloads import OUTCOME_COL, filter_accepted_records
from loanloom.sources.files import Location
from loanloom.sources.tables import load_table
from loanloom.streaming.backfill import backfill
from loanloom.streaming.sinks import create_checkpointed_writer


def ingest_feed_stream(
    file_stream: DataFrame, feed: str, output: Location
) -> DataStreamWriter:
    """Append a feed's records to ``output``/records, with accepted and rejected records in separate partitions.

    Spark's file sink commits a batch's accepted and rejected records atomically and exactly once.
    """
    return (
        create_checkpointed_writer(parse_feed(file_stream, feed), output)
        .format("parquet")
        .partitionBy(OUTCOME_COL)
        .option("path", (output / "records").uri)
    )


def stream_installment_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all installment CSV files, with restarts, and return the accepted records."""
    feed = "installments_payments"
    work_dir = new_scratch_location(spark, "delivery-stream")
    files_df = load_table(spark, data_dir, "csv_files").filter(f"feed = '{feed}'")
    backfill(
        files_df,
        work_dir,
        lambda stream: ingest_feed_stream(stream, feed, work_dir / feed),
    )
    reader = spark.read.schema(parse_feed(files_df, feed).schema)
    return filter_accepted_records(reader.parquet((work_dir / feed / "records").uri))
