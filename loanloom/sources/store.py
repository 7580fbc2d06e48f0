"""Result tables with atomic overwrite, append and upsert.

Each write goes to a new directory and becomes visible only when a manifest that references it is
committed. A failed job leaves the previous version readable, and concurrent readers are unaffected.
This module never deletes data; ``unused_folders`` lists what a retention job can remove. Each table
supports only one writer at a time.
"""

import uuid
from bisect import bisect_left
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from loanloom.functions.expressions import literal_array, partition_by_clause
from loanloom.runtime import trigger_driver_cleanup
from loanloom.sources.files import Location

# Compact the newest data directories once a table has more than this many.
MAX_FOLDERS = 8


@dataclass(frozen=True)
class _Manifest:
    folders: list[str]
    key: list[str]
    fields: list[dict]
    properties: dict


def _get_schema_fields(rows: DataFrame) -> list[dict]:
    return rows.schema.jsonValue()["fields"]


class StoredTable:
    """A Parquet table whose properties, such as a fingerprint, are committed atomically with its data."""

    def __init__(self, location: Location):
        self.location = location
        self._data = location / "data"

    def exists(self) -> bool:
        return self._manifest(1).exists()

    def properties(self) -> dict[str, Any]:
        return self._current().properties

    def folders(self) -> list[Location]:
        """Return the data directories of the current version, oldest first."""
        return [self._data / name for name in self._current().folders]

    def unused_folders(self) -> list[Location]:
        """Return the data directories of superseded versions and uncommitted writes."""
        active_folders = self._current().folders
        return [
            self._data / name
            for name in self._data.names()
            if name not in active_folders
        ]

    def read(self) -> DataFrame:
        return self._rows(self._current())

    def replace(
        self,
        rows: DataFrame,
        properties: Mapping[str, Any] | None = None,
        partition_by: Sequence[str] = (),
        check: Callable[[DataFrame], object] | None = None,
    ) -> DataFrame:
        """Overwrite the table with ``rows`` and return the stored data.

        ``check`` validates the written data before the commit. If it raises, the table is unchanged.
        """
        folder = self._add_folder(rows, partition_by)
        manifest = _Manifest(
            [folder], [], _get_schema_fields(rows), dict(properties or {})
        )
        stored_df = self._rows(manifest)
        if check:
            check(stored_df)
        self._commit(manifest)
        return stored_df

    def append(
        self, rows: DataFrame, properties: Mapping[str, Any] | None = None
    ) -> None:
        """Append ``rows`` to a table that has no key. Unspecified properties keep their values."""
        self._commit(self._compacted(self._extended(rows, [], properties)))

    def upsert(
        self,
        rows: DataFrame,
        key: Sequence[str],
        properties: Mapping[str, Any] | None = None,
    ) -> None:
        """Upsert ``rows`` by ``key``, which must be unique and non-null.

        The operation is idempotent and writes only the given rows. They may add new columns, which
        are null for the other rows.
        """
        self._commit(self._compacted(self._extended(rows, key, properties)))

    def _extended(
        self, rows: DataFrame, key: Sequence[str], properties: Mapping[str, Any] | None
    ) -> _Manifest:
        previous = self._current() if self.exists() else _Manifest([], [], [], {})
        existing_cols = {field["name"] for field in previous.fields}
        return _Manifest(
            [*previous.folders, self._add_folder(rows)],
            list(key),
            [
                *previous.fields,
                *(
                    field
                    for field in _get_schema_fields(rows)
                    if field["name"] not in existing_cols
                ),
            ],
            previous.properties | dict(properties or {}),
        )

    def _compacted(self, manifest: _Manifest) -> _Manifest:
        """Compact the newest data directories if there are more than ``MAX_FOLDERS``.

        Older directories are included until one is more than twice the combined size of those after it.
        """
        if len(manifest.folders) <= MAX_FOLDERS:
            return manifest
        sizes = [(self._data / name).size_in_bytes() for name in manifest.folders]
        start_index = len(sizes) - 2
        while start_index and sizes[start_index - 1] <= 2 * sum(sizes[start_index:]):
            start_index -= 1
        recent_df = self._rows(
            replace(manifest, folders=manifest.folders[start_index:])
        )
        compacted_folder = self._add_folder(recent_df.hint("rebalance"))
        return replace(
            manifest, folders=[*manifest.folders[:start_index], compacted_folder]
        )

    def _add_folder(
        self, rows: DataFrame, partition_columns: Sequence[str] = ()
    ) -> str:
        name = uuid.uuid4().hex
        trigger_driver_cleanup(rows.sparkSession.sparkContext)
        rows.write.parquet(
            (self._data / name).uri, partitionBy=list(partition_columns) or None
        )
        return name

    def _rows(self, manifest: _Manifest) -> DataFrame:
        """Read the data that ``manifest`` references.

        Keyed tables use merge-on-read, which takes three scans: each key resolves to its latest
        change, or to its row in the base directory if it has none.
        """
        schema = StructType.fromJson({"fields": manifest.fields})

        def read_folders(*names: str) -> DataFrame:
            return self.location.spark.read.schema(schema).parquet(
                *((self._data / name).uri for name in names)
            )

        base_folder, *change_folders = manifest.folders
        if not (manifest.key and change_folders):
            return read_folders(*manifest.folders)
        latest_df = changes_df = read_folders(*change_folders)
        if len(change_folders) > 1:
            age_expr = f"array_position({literal_array(change_folders[::-1], 'string')}, split_part(_metadata.file_path, '/', -2))"
            row_number_expr = (
                f"row_number() OVER ({partition_by_clause(manifest.key)} ORDER BY _age)"
            )
            with_age_df = changes_df.selectExpr("*", f"{age_expr} AS _age")
            latest_df = (
                with_age_df.selectExpr("*", f"{row_number_expr} AS _nth")
                .filter("_nth = 1")
                .drop("_age", "_nth")
            )
        return latest_df.unionByName(
            read_folders(base_folder).join(changes_df, manifest.key, "left_anti")
        )

    def _current(self) -> _Manifest:
        version = self._version()
        if not version:
            raise FileNotFoundError(
                f"No finished table has been written to {self.location}."
            )
        return _Manifest(**self._manifest(version).read_json())

    def _commit(self, manifest: _Manifest) -> None:
        self._manifest(self._version() + 1).write_json(asdict(manifest))

    def _manifest(self, version: int) -> Location:
        return self.location / "manifests" / f"{version:012d}.json"

    def _version(self) -> int:
        """Return the latest committed version, or 0 if there is none.

        Uses exponential search instead of a directory listing, because streaming jobs create many manifests.
        """
        low, high = 0, 1
        while self._manifest(high).exists():
            low, high = high, 2 * high
        candidates = range(low + 1, high)
        return low + bisect_left(
            candidates, True, key=lambda version: not self._manifest(version).exists()
        )
