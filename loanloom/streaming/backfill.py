"""Backfill a streaming job by replaying an existing table as its initial input files.

Each streaming job is a function from a stream to a ``DataStreamWriter`` with a checkpoint location.
A backfill runs the job once per batch. Starting the same writer afterwards, with any trigger,
resumes from the checkpoint and processes newly arrived files.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from loanloom.sources.files import Location

NUM_BACKFILL_BATCHES = 3
# A larger backlog is split into several micro-batches, so a failure reprocesses only one of them.
MAX_BATCH_BYTES = 256 * 2**30

StreamingJob = Callable[[DataFrame], DataStreamWriter]


def read_landing_stream(landing_dir: Location, schema: StructType) -> DataFrame:
    """Return a stream of all Parquet files that arrive under ``landing_dir``."""
    reader = landing_dir.spark.readStream.schema(schema).option(
        "maxBytesPerTrigger", MAX_BATCH_BYTES
    )
    return reader.parquet(landing_dir.uri, recursiveFileLookup=True)


def run_available_now(writer: DataStreamWriter) -> None:
    """Resume from the checkpoint, process all available data, and stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


def backfill(
    df: DataFrame,
    work_dir: Location,
    job: StreamingJob,
    num_batches: int = NUM_BACKFILL_BATCHES,
) -> None:
    """Write ``df`` to ``work_dir``/landing in batches, restarting ``job`` for each batch."""
    staging_dir = work_dir / "staging"
    landing_dir = work_dir / "landing"
    partitioned_df = df.selectExpr(
        "*", f"pmod(xxhash64(*), {num_batches}) AS backfill_part"
    )
    partitioned_df.write.parquet(staging_dir.uri, partitionBy="backfill_part")
    if not staging_dir.names():
        # An empty table still gets one batch, so that the job creates its output.
        df.write.parquet((staging_dir / "empty").uri)

    landing_dir.make_folder()
    for batch_index, name in enumerate(staging_dir.names()):
        (staging_dir / name).move_to(landing_dir / f"backfill-{batch_index}")
        run_available_now(job(read_landing_stream(landing_dir, df.schema)))
