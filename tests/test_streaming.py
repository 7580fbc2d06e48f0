"""Test streaming job recovery from a crash between writing output and committing the checkpoint."""

from datetime import date
from pathlib import Path

import pytest

from loanloom.operators.joins import lookup_join
from loanloom.plans import history_sql
from loanloom.plans.ingest import parse_feed
from loanloom.plans.refresh import IncrementalFeatureTable
from loanloom.sources.store import StoredTable
from loanloom.sources.tables import load_table
from loanloom.streaming.backfill import read_landing_stream, backfill, run_available_now
from loanloom.streaming.features import (
    track_bureau_balance_features,
    track_installment_features,
)
from loanloom.streaming.ingest import ingest_feed_stream
from loanloom.streaming.scores import track_daily_quality
from loanloom.streaming.scores_sql import DAILY_SCORE_QUALITY
from loanloom.streaming.sinks import write_exactly_once
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    get_executed_plan,
    collect_rows,
)


@pytest.fixture
def run_with_a_crash(folder):
    """Stream the rows matching a condition, delete that batch's commit, then restart with the remaining rows."""

    def run(df, condition: str, job) -> None:
        landing_dir = folder / "landing"
        df.filter(condition).write.parquet((landing_dir / "first").uri)
        run_available_now(
            job(read_landing_stream(landing_dir, df.schema), folder / "output")
        )
        for commit_file in Path(folder.uri, "output", "progress", "commits").iterdir():
            commit_file.unlink()
        df.filter(f"({condition}) IS NOT TRUE").write.parquet(
            (landing_dir / "second").uri
        )
        run_available_now(
            job(read_landing_stream(landing_dir, df.schema), folder / "output")
        )

    return run


def test_payment_features_count_late_rows_exactly_once(
    spark, rough_dir, folder, run_with_a_crash
):
    payments_df = load_table(spark, rough_dir, "installments_payments")
    run_with_a_crash(payments_df, "days_instalment > -900", track_installment_features)
    output_table = StoredTable(folder / "output")
    assert len(output_table.folders()) == 3
    assert_matches_sql(output_table.read(), history_sql.INSTALLMENT_FEATURES, rough_dir)


def test_status_first_seen_in_later_batch_appears_in_all_count_arrays(
    spark, rough_dir, folder, run_with_a_crash
):
    bureau_df = load_table(spark, rough_dir, "bureau")
    feature_table = IncrementalFeatureTable("bureau_balance", folder / "output")
    run_with_a_crash(
        load_table(spark, rough_dir, "bureau_balance"),
        "status = 'C'",
        lambda stream_df, _: track_bureau_balance_features(
            stream_df, bureau_df, feature_table
        ),
    )
    assert_matches_sql(
        feature_table.read(), history_sql.BUREAU_BALANCE_FEATURES, rough_dir
    )


def test_late_scores_are_aggregated_by_event_date(
    spark, rough_dir, folder, run_with_a_crash
):
    outcomes_df = load_table(spark, rough_dir, "application_train")
    run_with_a_crash(
        load_table(spark, rough_dir, "model_scores"),
        "hour(scored_at) > 11",
        lambda stream_df, output_dir: track_daily_quality(
            stream_df, outcomes_df, output_dir
        ),
    )
    assert_matches_sql(
        StoredTable(folder / "output").read(), DAILY_SCORE_QUALITY, rough_dir
    )


def test_each_file_is_ingested_exactly_once(spark, data_root, folder, run_with_a_crash):
    files_df = load_table(spark, str(data_root / "sf0.01"), "csv_files")
    run_with_a_crash(
        files_df,
        "file_id > 30",
        lambda stream_df, output_dir: ingest_feed_stream(
            stream_df, "bureau", output_dir
        ),
    )
    ingested_df = spark.read.parquet((folder / "output" / "records").uri)
    assert_rows_equal(ingested_df, collect_rows(parse_feed(files_df, "bureau")))


def test_hot_key_is_salted_only_in_skewed_batch(
    spark, folder, as_on_a_cluster, run_with_a_crash, monkeypatch
):
    salted_per_batch = []

    def spy_lookup_join(*args):
        joined_df = lookup_join(*args, hot_rows=200)
        salted_per_batch.append("_salt" in get_executed_plan(joined_df))
        return joined_df

    monkeypatch.setattr("loanloom.plans.evaluation.lookup_join", spy_lookup_join)
    outcomes_df = spark.range(1_000).selectExpr("id AS sk_id_curr", "id % 2 AS target")
    scores_df = spark.range(3_000).selectExpr(
        "IF(id < 1000, id, 7) AS sk_id_curr",
        "'m' AS model_name",
        "IF(id < 1000, 0D, 1D) AS score",
        "TIMESTAMP_NTZ '2024-01-01 10:00:00' AS scored_at",
    )
    run_with_a_crash(
        scores_df,
        "score = 0",
        lambda stream_df, output_dir: track_daily_quality(
            stream_df, outcomes_df, output_dir
        ),
    )
    assert salted_per_batch == [False, True]
    expected = ("m", date(2024, 1, 1), 3_000, 2_500, 2 / 3, 1 / 6, 5 / 6)
    assert_rows_equal(StoredTable(folder / "output").read(), [expected])


def test_replayed_batch_is_not_appended_twice(spark, folder, run_with_a_crash):
    run_with_a_crash(
        spark.range(10),
        "id < 4",
        lambda stream_df, output_dir: write_exactly_once(
            stream_df, lambda df: df, output_dir
        ),
    )
    assert_rows_equal(StoredTable(folder / "output").read(), zip(range(10)))


@pytest.mark.parametrize(("row_count", "batches"), [(100, 3), (0, 1)])
def test_backfill_writes_all_rows_in_micro_batches(spark, folder, row_count, batches):
    output_dir = folder / "output"
    backfill(
        spark.range(row_count),
        folder,
        lambda stream_df: write_exactly_once(stream_df, lambda df: df, output_dir),
    )
    assert len(StoredTable(output_dir).folders()) == batches
    assert_rows_equal(StoredTable(output_dir).read(), zip(range(row_count)))
