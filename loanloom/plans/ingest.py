"""Ingest CSV feeds into typed tables and export tables as CSV."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from loanloom.functions.expressions import literal
from loanloom.functions.frames import union_all
from loanloom.operators.vectors import pack_by_type
from loanloom.runtime import (
    repartition_small_table,
    run_in_parallel,
    new_scratch_location,
)
from loanloom.sources import csv_payloads
from loanloom.sources.csv_fields import LATIN_1, UTF_8
from loanloom.sources.csv_files import CsvExport
from loanloom.sources.files import Location
from loanloom.sources.store import StoredTable
from loanloom.sources.tables import APPLICANT_KEY, TABLES, TARGET, load_table

FEEDS = ("bureau", "previous_application", "installments_payments")
# The only UTF-8 encoded feed; all others are Latin-1.
UTF_8_FEED = "previous_application"


def parse_feed(csv_files_df: DataFrame, feed: str) -> DataFrame:
    """Parse a feed against its table's declared schema, returning both accepted and rejected records."""
    table_spec = TABLES[feed]
    feed_files_df = csv_files_df.filter(f"feed = {literal(feed)}")
    return csv_payloads.parse_payloads(
        feed_files_df, table_spec.columns, table_spec.encoding
    )


def ingest_feed(csv_files_df: DataFrame, feed: str, location: Location) -> DataFrame:
    """Write a feed's records to ``location``, overwriting any previous load, and return them.

    Accepted and rejected records are written to separate partitions in one pass. Select them with
    ``csv_payloads.filter_accepted_records`` or ``filter_rejected_records``; each scans only its own partition.
    """
    records_df = parse_feed(csv_files_df, feed)
    return StoredTable(location).replace(
        records_df, partition_by=[csv_payloads.OUTCOME_COL]
    )


def _ingest_accepted_records(
    spark: SparkSession, data_dir: str, feed: str
) -> DataFrame:
    csv_files_df = load_table(spark, data_dir, "csv_files")
    return csv_payloads.filter_accepted_records(
        ingest_feed(csv_files_df, feed, new_scratch_location(spark, feed))
    )


def ingest_bureau_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the Latin-1 credit bureau feed and return the accepted records."""
    return _ingest_accepted_records(spark, data_dir, "bureau")


def ingest_previous_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the UTF-8 previous applications feed and return the accepted records."""
    return _ingest_accepted_records(spark, data_dir, "previous_application")


def rejected_csv_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all feeds and return the rejected records, with source position and reason, for the data providers."""
    csv_files_df = load_table(spark, data_dir, "csv_files")
    base_location = new_scratch_location(spark, "feeds")

    def ingest_rejected_records(feed: str) -> DataFrame:
        rejected_df = csv_payloads.filter_rejected_records(
            ingest_feed(csv_files_df, feed, base_location / feed)
        )
        return rejected_df.selectExpr(f"{literal(feed)} AS feed", "*")

    return union_all(
        run_in_parallel(
            spark, *(partial(ingest_rejected_records, feed) for feed in FEEDS)
        )
    )


def infer_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each CSV column's type from all its values, since types determine which columns are categorical."""
    decode_expr = f"""IF(feed = {literal(UTF_8_FEED)},
                  {csv_payloads.decode("payload", UTF_8)},
                  {csv_payloads.decode("payload", LATIN_1)})"""
    return csv_payloads.infer_payload_types(
        load_table(spark, data_dir, "csv_files"), decode_expr, ["feed"]
    )


def wide_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the applications as CSV with a header, read them back and pack the features into arrays by type."""
    location = new_scratch_location(spark, "applications-csv")
    CsvExport(location).replace(
        repartition_small_table(
            load_table(spark, data_dir, "application_train"), APPLICANT_KEY
        )
    )
    return pack_by_type(CsvExport(location).read(), [APPLICANT_KEY, TARGET])
