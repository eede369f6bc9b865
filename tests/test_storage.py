from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from farpoint.sources import workspace
from farpoint.sources.output import OutputFolder
from farpoint.sources.stored import AppendTable, Journal, KeyedTable


def ids(table) -> list[int]:
    return sorted(row.id for row in table.read().collect())


def keyed(spark, path) -> KeyedTable:
    return KeyedTable(spark, path, "id long", ["id"])


def plain(spark, path) -> OutputFolder:
    return OutputFolder(spark, path, "id long")


@pytest.mark.parametrize("open_table", [keyed, plain])
def test_failed_write_preserves_previous_version(spark, tmp_path, open_table):
    table = open_table(spark, tmp_path)
    table.replace(spark.range(3))
    with pytest.raises(Exception, match="lost"):
        table.replace(
            spark.range(9).filter(F.assert_true(F.col("id") < 8, "lost").isNull())
        )
    assert ids(table) == [0, 1, 2]
    table.replace(table.read().filter("id > 0"))
    assert ids(table) == [1, 2]


def test_replace_archives_previous_output_and_keeps_unrelated_files(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        plain(spark, tmp_path).read()
    plain(spark, tmp_path).replace(spark.range(5))
    original_files = {path.name for path in tmp_path.glob("part-*")}
    plain(spark, tmp_path).replace(spark.range(2))
    assert sorted(row.id for row in spark.read.parquet(str(tmp_path)).collect()) == [
        0,
        1,
    ]
    assert {path.name for path in tmp_path.glob("_earlier/*/part-*")} == original_files

    (tmp_path / "part-of-my-notes.txt").write_text("not a result")
    plain(spark, tmp_path).replace(spark.range(0))
    assert (
        ids(plain(spark, tmp_path)) == []
        and (tmp_path / "part-of-my-notes.txt").exists()
    )


def test_writer_deletes_only_its_own_expired_versions(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("not a version")
    table = keyed(spark, tmp_path)
    assert ids(table) == []
    keyed(spark, tmp_path).replace(spark.range(1))
    for n_rows in range(5):
        table.replace(spark.range(n_rows))
    assert list(table.versions()) == [0, 3, 4, 5] and len(list(tmp_path.iterdir())) == 5
    assert ids(table) == [0, 1, 2, 3]


def test_upsert_rewrites_only_affected_buckets(spark, tmp_path):
    table = keyed(spark, tmp_path)
    table.replace(spark.range(200))
    before = set(table.read().inputFiles())
    for _ in range(KeyedTable.KEPT_VERSIONS + 2):
        table.upsert(spark.range(500, 501))
    after = set(table.read().inputFiles())
    assert len(before) == 8 and len(before - after) == len(after - before) == 1
    assert ids(table) == [*range(200), 500]


def test_superseded_buckets_are_deleted_without_data_loss(spark, tmp_path):
    table = keyed(spark, tmp_path)
    for n_rows in range(100, 106):
        table.upsert(spark.range(n_rows))
    assert len(list(tmp_path.glob("*/bucket=*"))) == 8 * KeyedTable.KEPT_VERSIONS
    assert ids(keyed(spark, tmp_path)) == list(range(105))


def test_upsert_matches_null_keys(spark, tmp_path):
    schema = "key long, value string"
    table = KeyedTable(spark, tmp_path, schema, ["key"])
    table.upsert(spark.createDataFrame([(None, "old"), (1, "old"), (2, "old")], schema))
    table.upsert(spark.createDataFrame([(None, "new"), (2, "new"), (3, "new")], schema))
    rows = table.read().orderBy("key").collect()
    assert rows == [(None, "new"), (1, "old"), (2, "new"), (3, "new")]


def test_append_is_idempotent_per_version(spark, tmp_path):
    table = AppendTable(spark, tmp_path, "id long")
    for version in (0, 1, 1):
        table.append(spark.range(version, version + 2), version)
    assert ids(table) == [0, 1, 1, 2]


def test_journal_round_trips_latest_record(spark, tmp_path):
    journal = Journal(spark, tmp_path / "journal")
    assert journal.latest() is None
    for i in range(12):
        journal.append({"value": i / 7})
    assert Journal(spark, tmp_path / "journal").latest() == {"value": 11 / 7}


def test_scratch_folders_are_unique_and_under_shared_folder(spark):
    first, second = (workspace.create_scratch_folder(spark, "test") for _ in range(2))
    assert first != second
    assert Path(first).parent == Path(workspace.get_shared_folder(spark))


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert workspace.get_shared_folder(session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
