"""Small-file I/O and directory listings on any file system that Spark is configured for."""

import json
import uuid
from contextlib import closing
from dataclasses import dataclass
from functools import cached_property
from typing import Any

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Location:
    """A file or directory on local disk, HDFS or an object store, accessed through the Hadoop FileSystem API."""

    spark: SparkSession
    uri: str

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.uri.rstrip('/')}/{name}")

    def __str__(self) -> str:
        return self.uri

    @cached_property
    def _path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.uri)

    @cached_property
    def _file_system(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, excluding those that Spark treats as hidden."""
        return list(self._entries())

    def files(self) -> list["Location"]:
        """Recursively list the non-hidden files in this directory in name order. A file returns only itself."""
        if self._file_system.isFile(self._path):
            return [self]
        files = []
        for name, status in self._entries().items():
            files += [self / name] if status.isFile() else (self / name).files()
        return files

    def _entries(self) -> dict[str, Any]:
        statuses = self._file_system.listStatus(self._path) if self.exists() else []
        status_by_name = {status.getPath().getName(): status for status in statuses}
        return {
            name: status_by_name[name]
            for name in sorted(status_by_name)
            if not name.startswith((".", "_"))
        }

    def size_in_bytes(self) -> int:
        return self._file_system.getContentSummary(self._path).getLength()

    def make_folder(self) -> None:
        self._file_system.mkdirs(self._path)

    def move_to(self, target: "Location") -> None:
        """Rename this path to ``target``, which must not already exist."""
        if target.exists():
            raise FileExistsError(f"{target} already exists.")
        if not self._file_system.rename(self._path, target._path):
            raise OSError(f"Could not rename {self} to {target}.")

    def read_bytes(self) -> bytes:
        with closing(self._file_system.open(self._path)) as stream:
            return bytes(stream.readAllBytes())

    def read_beginning(self, num_bytes: int) -> bytes:
        """Read up to ``num_bytes`` bytes, decompressing based on the file extension as Spark's readers do."""
        codec_factory_cls = getattr(
            self.spark._jvm, "org.apache.hadoop.io.compress.CompressionCodecFactory"
        )
        codec = codec_factory_cls(self.spark._jsc.hadoopConfiguration()).getCodec(
            self._path
        )
        raw_stream = self._file_system.open(self._path)
        with closing(
            raw_stream if codec is None else codec.createInputStream(raw_stream)
        ) as stream:
            return bytes(stream.readNBytes(num_bytes))

    def write_bytes(self, content: bytes) -> None:
        """Create this file atomically by writing a hidden temporary file and renaming it."""
        temp_file = (
            Location(self.spark, self.uri.rpartition("/")[0])
            / f"_draft-{uuid.uuid4().hex}"
        )
        stream = self._file_system.create(temp_file._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        temp_file.move_to(self)

    def read_json(self) -> Any:
        return json.loads(self.read_bytes())

    def write_json(self, document: Any) -> None:
        self.write_bytes(json.dumps(document).encode())
