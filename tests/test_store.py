from types import SimpleNamespace

import pytest

from loanloom.functions.frames import create_local_df
from loanloom.runtime import checkpoint, new_scratch_location, get_shared_dir
from loanloom.sources.store import MAX_FOLDERS, StoredTable
from tests.support import assert_rows_equal, get_executed_plan


def create_key_value_df(spark, *rows):
    return create_local_df(spark, rows, "id bigint, value string").coalesce(1)


def test_reading_missing_table_raises_file_not_found(folder):
    with pytest.raises(FileNotFoundError, match="No finished table"):
        StoredTable(folder).read()


def test_replace_keeps_one_active_version_and_preserves_existing_readers(spark, folder):
    table = StoredTable(folder)
    previous_df = table.replace(create_key_value_df(spark, (1, "a")), {"note": "first"})
    table.replace(create_key_value_df(spark, (2, "b")))

    assert_rows_equal(table.read(), [(2, "b")])
    assert_rows_equal(previous_df, [(1, "a")])
    assert table.properties() == {}
    assert len(table.folders()) == len(table.unused_folders()) == 1


@pytest.mark.parametrize("write", ["replace", "upsert", "append"])
def test_failed_write_leaves_table_unchanged(spark, folder, write):
    table = StoredTable(folder)
    table.replace(create_key_value_df(spark, (1, "a")))
    failing_df = spark.range(8).selectExpr(
        "id", "IF(id = 7, raise_error('lost'), 'x') AS value"
    )
    with pytest.raises(Exception, match="lost"):
        getattr(table, write)(failing_df, *([["id"]] if write == "upsert" else []))
    assert_rows_equal(table.read(), [(1, "a")])


def test_append_adds_rows_and_updates_properties(spark, folder):
    table = StoredTable(folder)
    table.append(create_key_value_df(spark, (1, "a")), {"last": 0, "owner": "scores"})
    table.append(create_key_value_df(spark, (1, "a")), {"last": 1})
    assert_rows_equal(table.read(), [(1, "a"), (1, "a")])
    assert table.properties() == {"last": 1, "owner": "scores"}


@pytest.mark.parametrize(("first_rows", "folders_left"), [(3, 1), (20_000, 2)])
def test_upsert_keeps_latest_row_after_compaction(
    spark, folder, first_rows, folders_left
):
    table = StoredTable(folder)
    table.replace(spark.range(first_rows).selectExpr("id", "'old' AS value"))
    expected = dict.fromkeys(range(first_rows), "old")
    for i in range(MAX_FOLDERS):
        updates = {i % 2: f"change {i}", -i - 1: "new"}
        table.upsert(create_key_value_df(spark, *updates.items()), ["id"])
        expected |= updates
        if i == 2:
            assert_rows_equal(table.read(), expected.items())

    assert len(table.folders()) == folders_left
    assert_rows_equal(table.read(), expected.items())


@pytest.mark.parametrize("key", [[], ["id"]], ids=["appends", "upserts"])
def test_folder_and_scan_counts_stay_bounded_over_many_writes(spark, folder, key):
    table = StoredTable(folder)
    rows = [(i % 7, str(i)) for i in range(50)]
    for row in rows:
        if key:
            table.upsert(create_key_value_df(spark, row), key)
        else:
            table.append(create_key_value_df(spark, row))
        assert len(table.folders()) <= MAX_FOLDERS
        assert get_executed_plan(table.read()).count("FileScan") <= 3
    assert_rows_equal(table.read(), dict(rows).items() if key else rows)


def test_failed_validation_leaves_table_unchanged(spark, folder):
    def fail_validation(df) -> None:
        raise ValueError(f"{df.count()} rows")

    table = StoredTable(folder)
    table.replace(create_key_value_df(spark, (1, "a")))
    with pytest.raises(ValueError, match="2 rows"):
        table.replace(
            create_key_value_df(spark, (2, "b"), (3, "c")), check=fail_validation
        )
    assert_rows_equal(table.read(), [(1, "a")])


def test_write_json_does_not_overwrite_existing_file(folder):
    (folder / "note.json").write_json({"text": "é"})
    with pytest.raises(FileExistsError):
        (folder / "note.json").write_json({})
    assert (folder / "note.json").read_json() == {"text": "é"}
    assert folder.names() == ["note.json"]


def test_get_shared_dir_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_scratch_data_uses_shared_dir(spark):
    shared_dir = get_shared_dir(spark)
    assert shared_dir == spark.conf.get("spark.checkpoint.dir", shared_dir)
    assert new_scratch_location(spark, "a").uri.startswith(shared_dir)
    assert new_scratch_location(spark, "a") != new_scratch_location(spark, "a")
    lineage = checkpoint(spark.range(3)).rdd.toDebugString().decode()
    assert "ReliableCheckpointRDD" in lineage
