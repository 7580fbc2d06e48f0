"""Incremental refresh of stored features, with a cost that scales with the size of the new batch."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from loanloom.functions.hashing import content_digest
from loanloom.operators.cleaning import fill_zero
from loanloom.operators.joins import semi_join_keys
from loanloom.plans.history import ROLLUPS, History
from loanloom.plans.matrix import FeatureMatrix, load_inputs, build_and_write_matrix
from loanloom.runtime import checkpoint, new_scratch_location
from loanloom.sources.files import Location
from loanloom.sources.store import StoredTable
from loanloom.sources.tables import APPLICANT_KEY, load_table

LATEST_MONTH_FILTER = "months_balance >= -1"
RECENT_PAYMENT_FILTER = "days_entry_payment >= -30 AND NOT isnan(days_entry_payment)"


@dataclass(frozen=True)
class IncrementalFeatureTable:
    """The features of one history table, stored as partial aggregates that support incremental merges.

    Each applicant's row stores sums and counts rather than means, so old history is never reread.
    The table properties track the category values seen so far and the batches applied, and
    are committed atomically with the rows.
    """

    name: str
    location: Location

    def read(self) -> DataFrame:
        table = StoredTable(self.location)
        return (
            ROLLUPS[self.name]
            .counting(table.properties()["categories"])
            .finish(table.read())
        )

    def merge(
        self, batch: History, source: str | None = None, batch_id: int = 0
    ) -> bool:
        """Merge a batch idempotently. Return True if it was merged, or False if it was already applied.

        A batch is identified by ``source`` and ``batch_id``, which must increase within a source.
        Without a source, it is identified by a digest of its rows.
        """
        table = StoredTable(self.location)
        properties = (
            table.properties() if table.exists() else {"applied": {}, "categories": {}}
        )
        if source is None:
            (digest,) = (
                batch.tables[self.name]
                .selectExpr(content_digest("to_json(struct(*))"))
                .first()
            )
            batch_metadata = {"last_digest": digest}
            already_applied = self._has_digest(digest, properties.get("last_digest"))
        else:
            batch_metadata = {"applied": properties["applied"] | {source: batch_id}}
            already_applied = batch_id <= properties["applied"].get(source, -1)
        if already_applied:
            return False

        # Append new category values so that existing ones keep their indices in the stored counts.
        categories = {
            name: list(
                dict.fromkeys([*properties["categories"].get(name, ()), *values])
            )
            for name, values in batch.categories(self.name).items()
        }
        rollup = ROLLUPS[self.name].counting(categories)
        states = batch.states(self.name, rollup)
        if table.exists():
            states = checkpoint(states)
            existing_states = semi_join_keys(table.read(), states.select(APPLICANT_KEY))
            states = rollup.merge(
                states.unionByName(existing_states, allowMissingColumns=True)
            )
        table.upsert(
            states,
            [APPLICANT_KEY],
            properties | batch_metadata | {"categories": categories},
        )
        return True

    def _has_digest(self, digest: str, last_digest: str | None) -> bool:
        """Return whether a batch with this digest was already applied.

        Only the latest digest is committed with the rows, so it is saved as a marker file before being replaced.
        """
        marker_dir = self.location / "receipts"
        if last_digest and not (marker_dir / last_digest).exists():
            (marker_dir / last_digest).write_bytes(b"")
        return (marker_dir / digest).exists()


def refresh_payment_features(
    location: Location, payments: DataFrame, batch: DataFrame
) -> DataFrame:
    """Recompute the stored matrix's payment features for the applicants in ``batch``.

    ``payments`` is the full payment history, including the batch. Recomputing from it keeps
    imputed zeros out of the new means and makes the refresh idempotent. No other history
    table is read, and only the affected rows are upserted. Returns the affected applicant keys.
    """
    affected_keys = checkpoint(batch.select(APPLICANT_KEY).distinct())
    features = fill_zero(
        ROLLUPS["installments_payments"].apply(semi_join_keys(payments, affected_keys))
    )
    stale_cols = [name for name in features.columns if name != APPLICANT_KEY]
    affected_df = semi_join_keys(FeatureMatrix.read(location).rows, affected_keys)
    updated_df = affected_df.drop(*stale_cols).join(features, APPLICANT_KEY)
    StoredTable(location).upsert(updated_df, [APPLICANT_KEY])
    return affected_keys


def refresh_pos_cash_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store POS/cash features for earlier months, merge the latest month, and tag each row's change type."""
    table_name = "pos_cash_balance"
    balances = load_table(
        spark, data_dir, table_name, also={"months_balance": "bigint"}
    )
    feature_table = IncrementalFeatureTable(
        table_name, new_scratch_location(spark, "pos-cash-features")
    )
    feature_table.merge(
        History({table_name: balances.filter(f"({LATEST_MONTH_FILTER}) IS NOT TRUE")}),
        "older months",
    )
    existing_keys = feature_table.read().selectExpr(APPLICANT_KEY, "true AS known")

    batch = balances.filter(LATEST_MONTH_FILTER)
    feature_table.merge(History({table_name: batch}))
    affected_keys = (
        batch.select(APPLICANT_KEY).distinct().selectExpr("*", "true AS touched")
    )
    merged_df = feature_table.read()
    change_type_expr = "CASE WHEN known AND touched THEN 'updated' WHEN known THEN 'kept' ELSE 'inserted' END"
    return (
        merged_df.join(existing_keys, APPLICANT_KEY, "left")
        .join(affected_keys, APPLICANT_KEY, "left")
        .selectExpr(*merged_df.columns, f"{change_type_expr} AS row_change")
    )


def refresh_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the matrix without the last 30 days of payments, apply them incrementally, and return it packed."""
    applications, history = load_inputs(spark, data_dir)
    payments = history.tables["installments_payments"]
    older_payments = payments.filter(f"({RECENT_PAYMENT_FILTER}) IS NOT TRUE")
    initial_tables = {**history.tables, "installments_payments": older_payments}
    location = new_scratch_location(spark, "matrix")
    build_and_write_matrix(applications, History(initial_tables), location)

    affected_keys = refresh_payment_features(
        location, payments, payments.filter(RECENT_PAYMENT_FILTER)
    )
    matrix = FeatureMatrix.read(location)
    result_df = matrix.packed().join(
        affected_keys.selectExpr("*", "true AS refreshed"), APPLICANT_KEY, "left"
    )
    return result_df.fillna(False, "refreshed")
