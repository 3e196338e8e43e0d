"""Tests for versioned folders, scratch storage and scoped session settings."""

from types import SimpleNamespace

import pytest

from churnlake.errors import LakeError
from churnlake.session import default_settings
from churnlake.sources import versions
from churnlake.sources.scratch import materialize, get_checkpoint_dir
from churnlake.sources.small_tables import create_local_dataframe
from churnlake.sources.storage import Location
from tests.support import inject_task_failure, collect_sorted_rows

SCHEMA = "name string, amount int"


def test_failed_write_preserves_existing_data(spark, tmp_path):
    folder = versions.VersionedFolder(spark, str(tmp_path), SCHEMA)
    assert collect_sorted_rows(folder.read()) == []
    folder.replace(create_local_dataframe(spark, [("a", 1)], SCHEMA))
    for write in (folder.replace, folder.append):
        with pytest.raises(Exception, match="stopped for the test"):
            write(inject_task_failure(folder.read()))
    folder.append(create_local_dataframe(spark, [("b", 2)], SCHEMA))
    assert collect_sorted_rows(folder.read()) == [("a", 1), ("b", 2)]


def test_append_upserts_by_key_before_and_after_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(versions, "FOLD_AT", 4)
    expected = {}
    for amount, name in enumerate("abacbb"):
        folder = versions.UpsertFolder(spark, str(tmp_path), SCHEMA, "name")
        folder.append(create_local_dataframe(spark, [(name, amount)], SCHEMA))
        expected[name] = amount
        assert collect_sorted_rows(folder.read()) == sorted(expected.items())
    superseded = versions.list_superseded_versions(Location(spark, str(tmp_path)))
    assert len(superseded) == 4
    assert not any(
        version in path for version in superseded for path in folder.read().inputFiles()
    )


def test_writer_deletes_only_its_own_versions(spark, tmp_path):
    df = create_local_dataframe(spark, [("a", 1)], SCHEMA)
    versions.VersionedFolder(spark, str(tmp_path), SCHEMA).replace(df)
    second_writer = versions.VersionedFolder(spark, str(tmp_path), SCHEMA)
    for _ in range(4):
        second_writer.replace(df)
    assert sorted(int(path.name.split("-")[0]) for path in tmp_path.iterdir()) == [
        1,
        4,
        5,
    ]


def test_create_does_not_overwrite_existing_file(spark, tmp_path):
    file = Location(spark, str(tmp_path)) / "new" / "marker"
    file.create("é")
    with pytest.raises(FileExistsError):
        file.create("other")
    assert file.read_text() == "é"


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(10)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(LakeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_default_settings_are_scoped_and_do_not_override_session_config(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxPartitionBytes"
    with default_settings(spark, {configured_key: "3", unset_key: "1k"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == (
            "8",
            "1k",
        )
    assert spark.conf.get(unset_key, None) is None
