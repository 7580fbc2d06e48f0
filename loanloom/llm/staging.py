"""Materialize intermediate tables in the cluster's shared storage, so they survive executor loss."""

import threading
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from loanloom.runtime import new_scratch_location, trigger_driver_cleanup
from loanloom.sources.files import Location

_WRITE_CONF = {
    # Staging truncates the lineage, so upstream shuffle files can be deleted immediately.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Keep Arrow batches small: tasks rebatch their rows anyway, and each batch has several off-heap copies.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}

# A single row can be several megabytes, so the writer checks its buffer sizes from the first row.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": str(16 * 2**20),
    "parquet.page.size.row.check.min": "1",
}

_lock = threading.Lock()
_active_writes: Counter[SparkSession] = Counter()
_saved_conf: dict[SparkSession, dict[str, str]] = {}


def stage(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` as a new Parquet table and return a DataFrame that reads from it."""
    return _read_staged(df, new_scratch_location(df.sparkSession, label))


class Scratch:
    """Context manager that stages temporary tables and deletes them on exit."""

    def __init__(self, label: str):
        self._purpose = label
        self._folders: dict[DataFrame, Location] = {}

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_) -> None:
        self.discard(*self._folders)

    def stage(self, df: DataFrame) -> DataFrame:
        location = new_scratch_location(df.sparkSession, self._purpose)
        staged_df = _read_staged(df, location)
        self._folders[staged_df] = location
        return staged_df

    def discard(self, *staged_dfs: DataFrame) -> None:
        """Delete tables returned by ``stage``. They must not be read afterwards."""
        for staged_df in staged_dfs:
            location = self._folders.pop(staged_df)
            path = location.spark._jvm.org.apache.hadoop.fs.Path(location.uri)
            path.getFileSystem(location.spark._jsc.hadoopConfiguration()).delete(
                path, True
            )


def _read_staged(df: DataFrame, location: Location) -> DataFrame:
    trigger_driver_cleanup(location.spark.sparkContext)
    with _override_write_conf(location.spark):
        df.write.options(**_PARQUET_OPTIONS).parquet(location.uri)
    return location.spark.read.schema(df.schema).parquet(location.uri)


@contextmanager
def _override_write_conf(spark: SparkSession) -> Iterator[None]:
    """Apply ``_WRITE_CONF``, restoring the session's settings when its last concurrent write finishes."""

    def apply_conf(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            spark.conf.set(name, value)

    with _lock:
        _saved_conf.setdefault(
            spark, {name: spark.conf.get(name) for name in _WRITE_CONF}
        )
        _active_writes[spark] += 1
        apply_conf(_WRITE_CONF)
    try:
        yield
    finally:
        with _lock:
            _active_writes[spark] -= 1
            if not _active_writes[spark]:
                apply_conf(_saved_conf.pop(spark))
