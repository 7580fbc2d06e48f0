"""Tests for CSV reading and writing. All file contents, including the malformed ones, are synthetic."""

import csv
import gzip
import io
import random
import re
from collections import Counter, defaultdict
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from loanloom.functions.frames import create_local_df
from loanloom.plans import ingest
from loanloom.plans.history import ROLLUPS
from loanloom.sources.csv_fields import (
    LATIN_1,
    MISSING_TOKENS,
    UTF_8,
    parse_field,
    parse_number_fast,
)
from loanloom.sources.csv_files import CsvExport, read_csv, write_csv
from loanloom.sources.csv_payloads import (
    filter_accepted_records,
    parse_payloads,
    filter_rejected_records,
)
from loanloom.sources.tables import TABLES, load_table
from loanloom.streaming.ingest import stream_installment_csv
from tests.rough_tables import EDGE_CASE_TEXTS
from tests.support import INF, NAN, assert_rows_equal, collect_rows, settings

COLUMNS = {"id": "bigint", "amount": "double", "note": "string"}


def parse_test_payloads(spark, *payloads, encoding=UTF_8, columns=COLUMNS):
    files_df = create_local_df(
        spark, enumerate(payloads), "file_id bigint, payload binary"
    )
    return parse_payloads(files_df, columns, encoding)


def read_reference_rows(file: dict) -> list[list[str]]:
    """Parse a file's payload with Python's csv module, skipping blank lines."""
    codec = "utf-8-sig" if file["feed"] == "previous_application" else "latin-1"
    text = (file["payload"] or b"").decode(codec, "replace")
    return [row for row in csv.reader(io.StringIO(text, newline="")) if row]


def read_reference_records(file: dict) -> list[dict]:
    """Return the file's records keyed by column name, dropping those with too many fields."""
    header, *records = read_reference_rows(file) or [[]]
    names = [name.lower() for name in header]
    padded_rows = (
        row + [""] * (len(names) - len(row))
        for row in records
        if len(row) <= len(names)
    )
    return [
        {
            name: None if text in MISSING_TOKENS else text
            for name, text in zip(names, row)
        }
        for row in padded_rows
    ]


def parse_reference_value(text: str | None, sql_type: str):
    if text is None or sql_type == "string":
        return text
    if (
        sql_type == "bigint"
        and re.fullmatch(r"[+-]?\d+", text)
        and -(2**63) <= int(text) < 2**63
    ):
        return int(text)
    if sql_type == "double" and re.fullmatch(r"[0-9eE.+-]+|-?inf", text):
        return float(text)
    raise ValueError(text)


def all_parse_as(texts, sql_type: str) -> bool:
    try:
        for text in texts:
            parse_reference_value(text, sql_type)
    except ValueError:
        return False
    return True


def is_valid_record(record: dict, columns: dict) -> bool:
    return all(
        all_parse_as([record.get(name)], sql_type) for name, sql_type in columns.items()
    )


@pytest.mark.parametrize(
    ("job", "feed"),
    [
        (ingest.ingest_bureau_csv, "bureau"),
        (ingest.ingest_previous_csv, "previous_application"),
        (stream_installment_csv, "installments_payments"),
    ],
)
def test_ingested_feeds_match_reference_reader(spark, data_root, job, feed):
    columns = TABLES[feed].columns
    expected = [
        (
            file["file_id"],
            *(
                parse_reference_value(record.get(name), sql_type)
                for name, sql_type in columns.items()
            ),
        )
        for file in pq.read_table(data_root / "sf0.1" / "csv_files.parquet").to_pylist()
        if file["feed"] == feed
        for record in read_reference_records(file)
        if is_valid_record(record, columns)
    ]
    assert_rows_equal(job(spark, str(data_root / "sf0.1")), expected)


def test_inferred_schema_matches_reference_reader(spark, data_root):
    values_by_column = defaultdict(list)
    for file in pq.read_table(data_root / "sf0.1" / "csv_files.parquet").to_pylist():
        for record in read_reference_records(file):
            for name, text in record.items():
                values_by_column[file["feed"], name].append(text)
    expected = []
    for key, texts in values_by_column.items():
        null_count = texts.count(None)
        candidate_types = (
            ("bigint", "double", "string") if null_count < len(texts) else ("double",)
        )
        inferred_type = next(
            sql_type for sql_type in candidate_types if all_parse_as(texts, sql_type)
        )
        expected.append((*key, inferred_type, len(texts) - null_count, null_count))
    assert_rows_equal(
        ingest.infer_csv_schema(spark, str(data_root / "sf0.1")), expected
    )


def test_schema_inference_widens_on_single_value_and_includes_header_only_files(
    spark, folder
):
    files = [
        (1, "f", b"A,B,C,D\n1,1,1,NA\n"),
        (2, "f", b"a,b,c\n9223372036854775807,9223372036854775808, 2\n3\nx,x,x,x\n"),
        (3, "f", b"only_header\n"),
        (4, "F", b"only_overlong\n1,2\n"),
    ]
    df = create_local_df(spark, files, "file_id bigint, feed string, payload binary")
    df.write.parquet((folder / "csv_files").uri)
    assert_rows_equal(
        ingest.infer_csv_schema(spark, folder.uri),
        [
            ("f", "a", "bigint", 3, 0),
            ("f", "b", "double", 2, 1),
            ("f", "c", "string", 2, 1),
            ("f", "d", "double", 0, 1),
            ("f", "only_header", "double", 0, 0),
            ("F", "only_overlong", "double", 0, 0),
        ],
    )


def test_resolves_columns_by_name_and_preserves_text(spark):
    records_df = parse_test_payloads(
        spark,
        b'\r\nNOTE,Extra,Id\r\n"a,""b""\r\nc",x,+1\r\n\r\n back\\ ,x,"2"\r\n"NA"\r\nlone\rcr,,3',
        b'\xef\xbb\xbf"amount",note\n-inf,caf\xc3\xa9\n1e3,bad\xff\n.5,""\n',
        b"id,amount,note\n",
        b"",
        None,
    )
    assert_rows_equal(
        filter_accepted_records(records_df),
        [
            (0, 1, None, 'a,"b"\r\nc'),
            (0, 2, None, " back\\ "),
            (0, None, None, None),
            (0, 3, None, "lone\rcr"),
            (1, None, -INF, "café"),
            (1, None, 1000.0, "bad\N{REPLACEMENT CHARACTER}"),
            (1, None, 0.5, None),
        ],
    )


def test_latin_1_decodes_any_byte(spark):
    records_df = parse_test_payloads(
        spark, b"note\nPr\xeat \x81\xff\n", encoding=LATIN_1
    )
    assert_rows_equal(
        filter_accepted_records(records_df), [(0, None, None, "Prêt \x81ÿ")]
    )


def test_rejects_malformed_records_with_reason(spark):
    reason_by_record = {
        "1,2,x,extra": "too many fields",
        "1.0,2,x": "id is not a bigint",
        " 1,2,x": "id is not a bigint",
        "9223372036854775808,2,x": "id is not a bigint",
        "1,Infinity,x": "amount is not a double",
        "1,2d,x": "amount is not a double",
        '1,"2\n",x': "amount is not a double",
    }
    records_df = parse_test_payloads(
        spark, "\n".join(["id,amount,note", *reason_by_record]).encode()
    )
    assert filter_accepted_records(records_df).isEmpty()
    expected = [
        (0, number, reason_by_record[text], text)
        for number, text in enumerate(reason_by_record, start=1)
    ]
    assert_rows_equal(filter_rejected_records(records_df), expected)


def test_parses_python_csv_writer_output(spark):
    rng = random.Random(3)
    notes = [
        "".join(rng.choices('ab ,"\n\\é', k=rng.randint(1, 8))) for _ in range(300)
    ]
    notes.append('long "field", ' * 20_000)
    buffer = io.StringIO(newline="")
    csv.writer(buffer).writerows(
        [("note", "id"), *((note, n) for n, note in enumerate(notes))]
    )
    expected = [(0, number, None, note) for number, note in enumerate(notes)]
    assert_rows_equal(
        filter_accepted_records(parse_test_payloads(spark, buffer.getvalue().encode())),
        expected,
    )


def test_ingest_feed_is_idempotent(spark, data_root, folder):
    files_df = load_table(spark, str(data_root / "sf0.01"), "csv_files")
    first_df = ingest.ingest_feed(files_df, "bureau", folder)
    second_df = ingest.ingest_feed(files_df, "bureau", folder)
    assert (
        second_df.count()
        == first_df.count()
        > filter_rejected_records(second_df).count()
        > 0
    )


def test_every_record_is_accepted_or_reported_as_rejected(spark, data_root):
    expected = Counter()
    for file in pq.read_table(data_root / "sf0.1" / "csv_files.parquet").to_pylist():
        columns = TABLES[file["feed"]].columns
        accepted_count = sum(
            is_valid_record(record, columns) for record in read_reference_records(file)
        )
        expected[file["feed"], file["file_id"]] = (
            len(read_reference_rows(file)[1:]) - accepted_count
        )
    rejected_rows = collect_rows(
        ingest.rejected_csv_records(spark, str(data_root / "sf0.1"))
    )
    assert rejected_rows and Counter(row[:2] for row in rejected_rows) == expected


@pytest.mark.parametrize("line_breaks", ["\n\r", ""], ids=["multiline", "splittable"])
def test_csv_export_round_trips_values(spark, folder, line_breaks):
    rng = random.Random(4)
    alphabet = line_breaks + 'a ,"\t\\#\0é\N{BYTE ORDER MARK}\N{LINE SEPARATOR}'
    texts = [*EDGE_CASE_TEXTS, *MISSING_TOKENS, None, '""', "\r", "\n", "x" * 100_000]
    texts += ["".join(rng.choices(alphabet, k=rng.randint(1, 6))) for _ in range(1_000)]
    texts = [
        text for text in texts if line_breaks or not re.search("[\r\n]", text or "")
    ]
    doubles = [
        INF,
        -INF,
        NAN,
        None,
        5e-324,
        1.7976931348623157e308,
        0.1 + 0.2,
        2e-3,
        1e23,
    ]
    integers = [2**63 - 1, -(2**63), None]
    rows = [
        (text, doubles[n % 9], integers[n % 3], text) for n, text in enumerate(texts)
    ]
    df = create_local_df(spark, rows, "first string, x double, n bigint, last string")

    export = CsvExport(folder / "csv")
    export.replace(df)
    export.replace(df)
    assert export.is_multiline() == bool(line_breaks)

    def normalize_missing(value):
        return None if value in MISSING_TOKENS or value != value else value

    assert_rows_equal(
        export.read(), [tuple(map(normalize_missing, row)) for row in rows], rel=0
    )


def test_export_writes_missing_values_as_empty_fields_and_infinities_as_inf(
    spark, folder
):
    rows = [(1, INF, "NA"), (2, -INF, ""), (None, NAN, " a")]
    output_dir = folder / "csv"
    CsvExport(output_dir).replace(
        create_local_df(spark, rows, "id bigint, x double, s string").coalesce(1)
    )
    (name,) = output_dir.names()
    assert (output_dir / name).read_bytes() == b"id,x,s\n1,inf,\n2,-inf,\n,, a\n"


def test_export_overwrite_leaves_no_duplicates_and_protects_unrelated_files(
    spark, folder
):
    for count in (7, 10):
        CsvExport(folder / "csv").replace(spark.range(count))
    files = Path(folder.uri, "csv").rglob("*.csv")
    ids = [
        int(row["id"])
        for file in files
        for row in csv.DictReader(file.read_text().splitlines())
    ]
    assert sorted(ids) == list(range(10))

    (folder / "mine" / "notes.txt").write_bytes(b"keep")
    with pytest.raises(FileExistsError, match="not an earlier export"):
        CsvExport(folder / "mine").replace(spark.range(1))


def test_write_fails_on_text_not_encodable_as_latin_1(spark, folder):
    with pytest.raises(
        Exception, match="Column city cannot be written as ISO-8859-1: Київ"
    ):
        write_csv(
            create_local_df(spark, [("Prêt",), ("Київ",)], "city string"),
            folder / "csv",
            LATIN_1,
        )


@pytest.mark.parametrize("multiline", [False, True])
@pytest.mark.parametrize("record", ["1,1,500,2000", '1,"a,b",500,'])
def test_record_with_too_many_fields_fails_despite_column_pruning(
    folder, multiline, record
):
    (folder / "a.csv").write_bytes(
        f'id,amount,limit\n2,"x,y,z"\n{record}\n3,4,5\n'.encode()
    )
    df = read_csv(folder, infer_rest=False, multiline=multiline)
    for action in (df.select("id").filter("id = '3'").collect, df.count):
        with pytest.raises(
            Exception, match=f"a.csv: the record {record} has too many fields"
        ):
            action()


def test_quoted_line_break_requires_multiline_and_short_record_is_padded(folder):
    (folder / "a.csv").write_bytes(b'id,note,size\n1,5" disk\n2,"two\nlines",7\n')
    assert_rows_equal(
        read_csv(folder, multiline=True), [(1, '5" disk', None), (2, "two\nlines", 7)]
    )
    with pytest.raises(Exception, match="open quote"):
        read_csv(folder, infer_rest=False).collect()


def test_accepts_integers_with_zero_fraction_and_infers_booleans(folder):
    content = b"days,flag,almost\n-3.0,True,true\n9007199254740993.00,fALSE,maybe\nNA,,False\n"
    (folder / "a.csv").write_bytes(content)
    df = read_csv(folder / "a.csv", {"days": "bigint"})
    assert df.schema.simpleString() == "struct<days:bigint,flag:boolean,almost:string>"
    assert_rows_equal(
        df, [(-3, True, "true"), (2**53 + 1, False, "maybe"), (None, None, "False")]
    )
    (folder / "b.csv").write_bytes(b"days\n-3.5\n")
    with pytest.raises(Exception, match="needs a bigint but holds: -3.5"):
        read_csv(folder / "b.csv", {"days": "bigint"}).collect()


def test_reads_long_header_without_spark_job(spark, folder):
    names = [f"{'long' * 100}_{number}" for number in range(100)]
    (folder / "a.csv").write_bytes(f"{','.join(names)}\n1\n".encode())
    get_job_ids = spark.sparkContext.statusTracker().getJobIdsForGroup
    job_ids_before = set(get_job_ids())
    assert read_csv(folder, infer_rest=False).columns == names
    assert set(get_job_ids()) <= job_ids_before


def test_read_csv_infers_types_from_all_values(folder):
    content = (
        '\N{BYTE ORDER MARK}"ID",Amount,Empty,Mixed\r\n1,inf,,7\r\n2,NA,NULL,"x\ny"\r\n'
    )
    (folder / "a.csv").write_bytes(content.encode())
    df = read_csv(folder / "a.csv", multiline=True)
    assert (
        df.schema.simpleString()
        == "struct<id:bigint,amount:double,empty:double,mixed:string>"
    )
    assert_rows_equal(df, [(1, INF, None, "7"), (2, None, None, "x\ny")])


def test_file_without_quoted_line_breaks_is_split_into_partitions(spark, folder):
    (folder / "a.csv").write_bytes(
        b"id,note\n" + b"".join(b'%d,"\xe9, ""x"""\n' % n for n in range(500))
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        df = read_csv(folder / "a.csv", encoding=LATIN_1)
        assert df.rdd.getNumPartitions() > 1
        assert_rows_equal(df, [(number, 'é, "x"') for number in range(500)])


def test_each_file_in_directory_uses_its_own_header(folder):
    files = {
        "a.csv": b"id,note\n1,x\n",
        "b [copy] 100%.csv": b"id,note\n2,y\n",
        "c.csv": b'\r\nNOTE,EXTRA,ID\r\n"two\nlines",0.5,3\r\n',
        "older/d.csv.gz": gzip.compress(b"note,id\nz,4\n"),
        "empty.csv": b"",
    }
    for name, content in files.items():
        (folder / name).write_bytes(content)
    df = read_csv(folder, multiline=True)
    assert df.columns == ["id", "note", "extra"]
    assert_rows_equal(
        df, [(1, "x", None), (2, "y", None), (3, "two\nlines", 0.5), (4, "z", None)]
    )


def test_csv_reads_raise_descriptive_errors(folder):
    with pytest.raises(FileNotFoundError, match="no CSV files"):
        read_csv(folder / "absent.csv")
    with pytest.raises(FileNotFoundError, match="No finished table"):
        CsvExport(folder / "absent").read()
    (folder / "a.csv").write_bytes(b"id\nseven\n")
    with pytest.raises(Exception, match="Column id needs a bigint but holds: seven"):
        read_csv(folder / "a.csv", {"id": "bigint"}).collect()


@pytest.mark.parametrize("name", ["credit_card_balance", "installments_payments"])
def test_csv_rollup_codegen_stays_within_jit_method_size_limit(
    spark, folder, capsys, name
):
    (folder / f"{name}.csv").write_bytes(
        f"{','.join(TABLES[name].columns)}\n1,2\n".encode()
    )
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        ROLLUPS[name].partial(load_table(spark, folder.uri, name)).explain("codegen")
    assert (
        0
        < max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        <= 8_000
    )


def test_parses_unusual_literals_regardless_of_column_name(folder):
    (folder / "a.csv").write_bytes(
        b"field,amount,huge\nTrue,n/a,9223372036854775808\n+7.,-inf,1\nNone,1e2,NA\n"
    )
    assert_rows_equal(
        read_csv(folder, {"field": "bigint"}),
        [(1, None, 2.0**63), (7, -INF, 1.0), (None, 100.0, None)],
    )


@pytest.mark.parametrize("sql_type", ["bigint", "double"])
def test_fast_number_parser_matches_regex_parser(spark, sql_type):
    rng = random.Random(5)
    alphabet = "0123456789" * 2 + "+-..eE xXpdf,/_\t\x7f\N{ARABIC-INDIC DIGIT ONE}"
    texts = [
        "0x1p3",
        "-0X1P3",
        "+Infinity",
        "-inf",
        "NaN",
        "",
        "1e999",
        str(2**63),
        str(-(2**63)),
    ]
    texts += ["".join(rng.choices(alphabet, k=rng.randint(1, 6))) for _ in range(5_000)]
    df = create_local_df(spark, zip(texts), "text string")
    parsed = collect_rows(
        df.selectExpr(
            "text", parse_number_fast("text", sql_type), parse_field("text", sql_type)
        )
    )
    assert [fast for _, fast, _ in parsed] == [
        exact if text[-1:].isdigit() else None for text, _, exact in parsed
    ]
