"""Read CSV files by header name and write them losslessly."""

import csv
import io
import re
import uuid
from collections import defaultdict
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from loanloom.functions.columns import float_columns, string_columns
from loanloom.functions.expressions import literal, quote
from loanloom.functions.frames import replace_columns, union_all
from loanloom.functions.numeric import is_infinite, nan_as_null
from loanloom.sources import csv_fields
from loanloom.sources.csv_types import cast_columns
from loanloom.sources.files import Location

_GLOB_CHARACTER = re.compile(r"[][{}*?\\]")
_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}".encode()
_HEADER_BYTES, _HEADERS_AT_ONCE = 2**14, 16

# Quotes are escaped by doubling, there is no other escape character, and whitespace is preserved.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_csv(
    location: Location,
    column_types: Mapping[str, str] | None = None,
    *,
    encoding: str = csv_fields.UTF_8,
    infer_rest: bool = True,
    multiline: bool = False,
) -> DataFrame:
    """Read a CSV file or directory, using each file's own header and lowercasing the column names.

    Columns are cast by ``csv_types.cast_columns``. Columns missing from a file and fields missing from
    a short record are filled with null. A record with more fields than its header fails the job,
    regardless of which columns are selected.

    Set ``multiline`` if quoted fields contain line breaks; each file is then read by a single task.
    Otherwise Spark splits large files across tasks, and a record that spans lines fails the job.
    """
    files = location.files()
    paths_by_header = defaultdict(list)
    with ThreadPoolExecutor(_HEADERS_AT_ONCE) as pool:
        for file, header in zip(
            files, pool.map(partial(_read_header, encoding), files)
        ):
            paths_by_header[header].append(_GLOB_CHARACTER.sub(r"\\\g<0>", file.uri))
    paths_by_header.pop((), None)
    if not paths_by_header:
        raise FileNotFoundError(f"There are no CSV files at {location}.")
    dfs = (
        _read_as_strings(location.spark, paths, header, encoding, multiline)
        for header, paths in paths_by_header.items()
    )
    return cast_columns(
        union_all(dfs, allow_missing=True), column_types or {}, infer_rest
    )


def _read_header(encoding: str, file: Location) -> tuple[str, ...]:
    """Return the lowercased column names, reading only the start of the file."""
    num_bytes = _HEADER_BYTES
    while True:
        head = file.read_beginning(num_bytes)
        text = head.removeprefix(_BYTE_ORDER_MARK).decode(encoding, "replace")
        records = list(
            islice(filter(None, csv.reader(io.StringIO(text, newline=""))), 2)
        )
        if len(records) == 2 or len(head) < num_bytes:
            return tuple(name.lower() for record in records[:1] for name in record)
        num_bytes *= 2


def _read_as_strings(
    spark: SparkSession,
    paths: list[str],
    header: Sequence[str],
    encoding: str,
    multiline: bool,
) -> DataFrame:
    fields = [f"field_{index}" for index in range(len(header))]
    raw_df = spark.read.csv(
        paths,
        ", ".join(f"{name} string" for name in (*fields, "uneven")),
        encoding=encoding,
        multiLine=multiline,
        columnNameOfCorruptRecord="uneven",
        **_CSV_OPTIONS,
    )
    # Spark fills the corrupt record column only on a field count mismatch, and detects one only when it
    # parses all fields. Referencing every field here prevents column pruning.
    error_message = f"""concat(input_file_name(), ': the record ', trim('\\r\\n' FROM uneven), ' has ', fault,
                           ' and would be read as ', concat_ws(' | ', {", ".join(fields)}))"""
    error_reason = f"""CASE WHEN {csv_fields.has_unclosed_quote("uneven")} THEN 'an open quote (is the file multiline?)'
                     WHEN {csv_fields.count_fields("uneven")} > {len(fields)} THEN 'too many fields' END"""
    return (
        raw_df.selectExpr("*", f"{error_reason} AS fault")
        .filter(f"IF(fault IS NULL, true, raise_error({error_message}))")
        .selectExpr(
            *(f"{field} AS {quote(name)}" for field, name in zip(fields, header))
        )
    )


def write_csv(
    rows: DataFrame, output_dir: Location, encoding: str = csv_fields.UTF_8
) -> None:
    """Write UTF-8 or Latin-1 CSV files with headers to a new directory. Unencodable text fails the job.

    Missing values are written as empty fields, and infinities as inf and -inf.
    """
    if encoding not in (csv_fields.UTF_8, csv_fields.LATIN_1):
        raise ValueError(
            f"CSV is written as {csv_fields.UTF_8} or {csv_fields.LATIN_1}, not {encoding}."
        )
    is_latin_1 = encoding == csv_fields.LATIN_1
    if is_latin_1 and max("".join(rows.columns)) > "\xff":
        raise ValueError(
            f"Not all of the names {rows.columns} can be written as {encoding}."
        )

    def format_float(name: str) -> str:
        infinity = f"IF({quote(name)} > 0, 'inf', '-inf')"
        return f"IF({is_infinite(quote(name))}, {infinity}, string({nan_as_null(quote(name))}))"

    def format_string(name: str) -> str:
        value = csv_fields.parse_field(quote(name), "string")
        error_expr = f"raise_error({literal(f'Column {name} cannot be written as {encoding}: ')} || {quote(name)})"
        return (
            rf"IF({quote(name)} RLIKE r'[^\x00-\xFF]', {error_expr}, {value})"
            if is_latin_1
            else value
        )

    column_exprs = {name: format_float(name) for name in float_columns(rows)}
    column_exprs |= {name: format_string(name) for name in string_columns(rows)}
    replace_columns(rows, column_exprs).write.csv(
        output_dir.uri, encoding=encoding, lineSep="\n", **_CSV_OPTIONS
    )


@dataclass(frozen=True)
class CsvExport:
    """A directory of UTF-8 CSV files with headers, for exporting a table to tools without Parquet support.

    Each write replaces the previous export, so reruns never produce duplicate rows. Values round-trip
    unchanged, except that NaN and strings matching a missing-value token become null.
    """

    location: Location

    _NOTES = "_columns.json"

    @property
    def history(self) -> Location:
        """The sibling directory that holds previous versions and incomplete writes."""
        return Location(self.location.spark, f"{self.location.uri.rstrip('/')}.history")

    def exists(self) -> bool:
        return (self.location / self._NOTES).exists()

    def replace(self, rows: DataFrame) -> DataFrame:
        """Write ``rows`` to a staging directory, swap it in once complete, and return the exported data."""
        if self.location.names() and not self.exists():
            raise FileExistsError(
                f"{self.location} holds files that are not an earlier export."
            )
        version = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        staging_dir = self.history / f"draft-{version}"
        write_csv(rows, staging_dir)
        is_multiline = (
            not staging_dir.spark.read.text(staging_dir.uri)
            .filter(csv_fields.has_unclosed_quote("value"))
            .isEmpty()
        )
        (staging_dir / self._NOTES).write_json(
            {"schema": rows.schema.jsonValue(), "multiline": is_multiline}
        )

        if self.location.exists():
            self.location.move_to(self.history / f"replaced-{version}")
        staging_dir.move_to(self.location)
        return self.read()

    def is_multiline(self) -> bool:
        """Return whether any field contains a line break, which prevents Spark from splitting the files."""
        return self._notes()["multiline"]

    def read(self) -> DataFrame:
        metadata = self._notes()
        return self.location.spark.read.csv(
            self.location.uri,
            StructType.fromJson(metadata["schema"]),
            multiLine=metadata["multiline"],
            lineSep="\n",
            positiveInf="inf",
            negativeInf="-inf",
            mode="FAILFAST",
            **_CSV_OPTIONS,
        )

    def _notes(self) -> dict:
        if not self.exists():
            raise FileNotFoundError(
                f"No finished table has been written to {self.location}."
            )
        return (self.location / self._NOTES).read_json()
