from loanloom.plans.history import History
from loanloom.plans.matrix import FeatureMatrix, load_inputs, build_and_write_matrix
from loanloom.plans.matrix_sql import FEATURE_MATRIX
from loanloom.plans.refresh import (
    RECENT_PAYMENT_FILTER,
    IncrementalFeatureTable,
    refresh_payment_features,
)
from loanloom.sources.store import StoredTable
from loanloom.sources.tables import load_table
from tests.support import assert_matches_sql, assert_rows_equal, collect_rows


def test_merge_deduplicates_batches_by_content_and_accepts_new_statuses(
    spark, rough_dir, folder
):
    name = "credit_card_balance"
    statements_df = load_table(spark, rough_dir, name)
    active_df = statements_df.filter("name_contract_status <=> 'Active'")
    non_active_df = statements_df.filter("NOT name_contract_status <=> 'Active'")

    feature_table = IncrementalFeatureTable(name, folder)
    applied = [
        feature_table.merge(History({name: df}))
        for df in (active_df, non_active_df, active_df.repartition(3))
    ]
    assert applied == [True, True, False] and not feature_table.merge(
        History({name: non_active_df})
    )
    assert StoredTable(folder).properties()["applied"] == {}
    assert_rows_equal(
        feature_table.read(),
        collect_rows(History({name: statements_df}).features(name)),
    )


def test_payment_refresh_writes_only_affected_rows_and_is_idempotent(
    spark, rough_dir, folder
):
    applications_df, history = load_inputs(spark, rough_dir)
    payments_df = history.tables["installments_payments"]
    older_payments_df = payments_df.filter(f"({RECENT_PAYMENT_FILTER}) IS NOT TRUE")
    initial_tables = {**history.tables, "installments_payments": older_payments_df}
    build_and_write_matrix(applications_df, History(initial_tables), folder)
    for _ in range(2):
        affected_df = refresh_payment_features(
            folder, payments_df, payments_df.filter(RECENT_PAYMENT_FILTER)
        )

    written_count = spark.read.parquet(StoredTable(folder).folders()[-1].uri).count()
    assert (
        0
        < written_count
        == affected_df.join(applications_df, "sk_id_curr").count()
        < applications_df.count()
    )
    assert_matches_sql(FeatureMatrix.read(folder).packed(), FEATURE_MATRIX, rough_dir)
