"""Tests for file I/O round trips and atomic updates to stored tables."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error, when

from matchprint.sources.file_tree import read_tree, write_tree
from matchprint.sources.match_csv import read_league_csv, write_league
from matchprint.sources.scratch import create_scratch_folder
from matchprint.sources.storage import get_arrow_filesystem_factory
from matchprint.sources.stored import StoredTable
from matchprint.sources.tables import read_league
from tests.comparing import collect_sorted_rows


def test_league_csv_round_trip(cramped, data_dirs, tmp_path):
    league = read_league(cramped, data_dirs["awkward"])
    write_league(league, str(tmp_path))
    for infer_types in (False, True):
        reloaded = read_league_csv(cramped, str(tmp_path), infer_types)
        for table_name in ("players", "matches", "results"):
            assert collect_sorted_rows(
                getattr(reloaded, table_name)
            ) == collect_sorted_rows(getattr(league, table_name))


def test_read_tree_reads_all_files_recursively(spark, tmp_path):
    root = tmp_path / "odd %20 [root]"
    files = {
        "top.cs": b"a\r\n",
        "a/_b/.c/d/e/deep.cs": b"deep",
        "a/empty": b"",
        "a/bad.gz": b"x\xff",
    }
    for path, content in files.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(content)
    (root / "vacant").mkdir()
    expected = sorted(
        (path, content.decode(errors="replace")) for path, content in files.items()
    )
    assert collect_sorted_rows(read_tree(spark, str(root))) == expected


@pytest.mark.parametrize("path", ["../out.cs", "/absolute.cs", "a//b.cs", "a/"])
def test_write_tree_rejects_unsafe_paths(spark, tmp_path, path):
    files_df = spark.createDataFrame([(path, "x")], "path string, content string")
    with pytest.raises(PySparkException, match="not a plain relative path"):
        write_tree(files_df, str(tmp_path / "root"))
    assert [entry.name for entry in tmp_path.rglob("*")] == ["root"]


def test_write_tree_does_not_overwrite_existing_files(spark, tmp_path):
    (tmp_path / "a.cs").write_text("mine")
    with pytest.raises(FileExistsError):
        write_tree(
            spark.createDataFrame([("a.cs", "x")], "path string, content string"),
            str(tmp_path),
        )


def test_read_tree_resolves_viewfs_mounts(spark, tmp_path):
    (tmp_path / "a.cs").write_text("mounted")
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.trial.link./handed_in", tmp_path.as_uri()
    )
    assert collect_sorted_rows(read_tree(spark, "viewfs://trial/handed_in")) == [
        ("a.cs", "mounted")
    ]


def test_filesystem_factory_uses_session_s3_endpoint_and_credentials(spark):
    # The endpoint and credentials are dummy values; no connection is made.
    s3_config = {
        "endpoint": "store.test:9000",
        "access.key": "a",
        "secret.key": "s",
        "bucket.b.secret.key": "t",
    }
    session = spark.newSession()
    for name, value in s3_config.items():
        session.conf.set(f"fs.s3a.{name}", value)
    fs_factory, path = get_arrow_filesystem_factory(session, "s3a://b/handed%20in/")
    assert fs_factory.keywords == {
        "endpoint_override": "store.test:9000",
        "access_key": "a",
        "secret_key": "t",
    }
    assert path == "b/handed in"


def test_scratch_folder_is_created_under_checkpoint_dir(spark):
    folder = Path(create_scratch_folder(spark, "trial").removeprefix("file:"))
    assert folder.is_dir() and folder.is_relative_to(
        spark.conf.get("spark.checkpoint.dir")
    )


@pytest.fixture
def table(spark, tmp_path):
    stored_table = StoredTable(spark, str(tmp_path), key=["key"])
    stored_table.replace(
        create_key_value_df(spark, (1, "a"), (1, "b"), (2, "c"), (3, "d")),
        origin="first",
    )
    return stored_table


def create_key_value_df(spark, *rows):
    return spark.createDataFrame(list(rows), "key int, value string")


def test_upsert_replaces_and_deletes_rows_by_key(spark, table):
    table.upsert(
        create_key_value_df(spark, (1, "x"), (4, "y")),
        clear=create_key_value_df(spark, (2, ""), (4, "")),
        step=1,
    )
    table.append(create_key_value_df(spark, (1, "z")))
    expected = [(1, "x"), (1, "z"), (3, "d"), (4, "y")]
    assert collect_sorted_rows(table.read()) == expected
    assert collect_sorted_rows(table.written_since(1)) == [(1, "x"), (1, "z"), (4, "y")]
    assert table.read(1).count() == 4
    table.compact()
    assert collect_sorted_rows(table.read()) == expected
    assert collect_sorted_rows(table.written_since(2)) == [(1, "z")]
    assert table.properties == {"origin": "first", "step": 1}


def test_repeated_writes_trigger_auto_compaction(spark, table):
    table.max_parts = 3
    for key in (1, 2, 3):
        table.append(
            create_key_value_df(spark, (9, str(key))),
            clear=create_key_value_df(spark, (key, "")),
        )
    reopened = StoredTable(spark, table.path, table.key)
    assert collect_sorted_rows(reopened.read()) == [(9, "1"), (9, "2"), (9, "3")]
    assert len({Path(file).parent for file in reopened.read().inputFiles()}) == 1


def test_failed_write_leaves_table_unchanged(spark, table):
    original_rows = collect_sorted_rows(table.read())
    failing_expr = when(col("key") == 2, raise_error("lost")).otherwise("new")
    with pytest.raises(Exception, match="lost"):
        table.upsert(
            create_key_value_df(spark, (1, ""), (2, "")).withColumn(
                "value", failing_expr
            ),
            origin="second",
        )
    assert (collect_sorted_rows(table.read()), table.properties) == (
        original_rows,
        {"origin": "first"},
    )


def test_append_rejects_schema_mismatch(spark, table):
    with pytest.raises(ValueError, match="columns"):
        table.append(spark.range(1))


def test_read_tree_result_is_not_auto_broadcast(spark, tmp_path, capsys):
    files_df = read_tree(spark, str(tmp_path))
    files_df.join(files_df.toDF("path", "other"), "path").explain()
    assert "Broadcast" not in capsys.readouterr().out
