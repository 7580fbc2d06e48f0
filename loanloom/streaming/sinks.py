"""Idempotent sinks that neither lose nor duplicate rows when a micro-batch is replayed after a restart."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from loanloom.sources.files import Location
from loanloom.sources.store import StoredTable


def create_checkpointed_writer(stream: DataFrame, output: Location) -> DataStreamWriter:
    """Create a writer whose checkpoint is stored under its output, so the two cannot be mismatched."""
    return stream.writeStream.option("checkpointLocation", (output / "progress").uri)


def upsert_changes(
    aggregated_df: DataFrame, key: Sequence[str], output: Location
) -> DataStreamWriter:
    """Keep a stored table in sync with a streaming aggregation, upserting only the changed groups."""
    return (
        create_checkpointed_writer(aggregated_df, output)
        .outputMode("update")
        .foreachBatch(lambda updates_df, _: StoredTable(output).upsert(updates_df, key))
    )


def write_exactly_once(
    stream: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    output: Location,
    key: Sequence[str] = (),
) -> DataStreamWriter:
    """Transform each micro-batch and append it to a stored table, or upsert it by ``key``, exactly once."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        table = StoredTable(output)
        if table.exists() and table.properties()["last_batch"] >= batch_id:
            return
        write = partial(table.upsert, key=key) if key else table.append
        write(transform(batch_df), properties={"last_batch": batch_id})

    return create_checkpointed_writer(stream, output).foreachBatch(write_batch)
