"""Tests for releases, upserts and shared storage, including jobs that fail partway through."""

import os
from types import SimpleNamespace

import pytest

from panelkit.session import make_scratch_path, get_checkpoint_dir
from panelkit.sources import upserts
from panelkit.sources.files import SharedPath
from panelkit.sources.releases import (
    Release,
    load_tables,
    create_release,
    run_stage,
    save_tables,
)
from panelkit.sources.upserts import UpsertTable
from tests.support import SimulatedJobFailure, rows, stop


def test_release_replaces_tables_atomically(spark, table, tmp_path):
    output_dir = str(tmp_path / "out [1]")
    with pytest.raises(FileNotFoundError):
        load_tables(spark, output_dir)
    save_tables(spark, {"a": table("x int", 1), "b/../c": table("y date")}, output_dir)
    with pytest.raises(SimulatedJobFailure), create_release(
        spark, output_dir
    ) as release:
        release.save("a", table("x int", 2))
        stop()
    saved = load_tables(spark, output_dir)
    assert {name: rows(df) for name, df in saved.items()} == {"a": [(1,)], "b/../c": []}
    assert saved["b/../c"].dtypes == [("y", "date")]

    paths_before = set(tmp_path.rglob("*"))
    save_tables(spark, {"a": table("x int", 3)}, output_dir)
    assert {name: rows(df) for name, df in load_tables(spark, output_dir).items()} == {
        "a": [(3,)]
    }
    assert paths_before < set(tmp_path.rglob("*"))


def test_latest_release_is_resolved_without_relisting_directory(
    spark, tmp_path, monkeypatch
):
    output_dir = str(tmp_path)
    for _ in range(2):
        save_tables(spark, {}, output_dir)
    monkeypatch.setattr(SharedPath, "entries", stop)
    (tmp_path / "release-000003").mkdir()
    assert (
        save_tables(spark, {}, output_dir).number
        == load_tables(spark, output_dir).number
        == 4
    )


def test_partitioned_table_preserves_schema(spark, table, tmp_path):
    df = table("k string, x int", ("007", 1), (None, 2))
    with create_release(spark, str(tmp_path)) as release:
        release.save("t", df, partition_by=["k"])
    assert rows(load_tables(spark, str(tmp_path))["t"]) == rows(df)


def test_stage_reruns_only_when_source_changes(spark, table, tmp_path):
    output_dir = str(tmp_path)
    run_stage(spark, output_dir, "first", lambda: {"t": table("x int", 1)})
    assert rows(run_stage(spark, output_dir, "first", stop)["t"]) == [(1,)]
    assert rows(
        run_stage(spark, output_dir, "next", lambda: {"t": table("x int", 2)})["t"]
    ) == [(2,)]


def test_fingerprint_detects_in_place_file_change(spark, tmp_path):
    part_file = tmp_path / "year=1" / "part"
    part_file.parent.mkdir()
    part_file.write_text("old")
    os.utime(part_file, (0, 0))
    source_dir = SharedPath(spark, str(tmp_path))
    before = source_dir.fingerprint()
    assert source_dir.fingerprint() == before
    part_file.write_text("new")
    assert source_dir.fingerprint() != before


def test_upsert_replaces_all_rows_for_key_when_version_is_newer(
    spark, table, tmp_path, monkeypatch
):
    target = UpsertTable(spark, str(tmp_path), "key", ["version"])

    def merge(versions, *records):
        versions_df = table("key string, version int", *versions.items())
        target.merge(table("x int, key string", *records), versions_df)

    merge({"a": 2, "b": 2, "c": None}, (1, "a"), (2, "a"), (3, "b"), (4, "c"))
    with monkeypatch.context() as patch, pytest.raises(SimulatedJobFailure):
        patch.setattr(Release, "publish", stop)
        merge({"a": 3}, (5, "a"))
    assert len(rows(target.read())) == 4

    merge({"a": 3, "b": 2, "c": 0, "d": 1}, (5, "a"), (6, "b"), (7, "d"))
    expected = [(3, "b"), (5, "a"), (7, "d")]
    assert rows(target.read()) == expected
    target.compact()
    merge({"a": 1, "c": -1}, (8, "a"), (9, "c"))
    assert rows(target.read()) == expected


def test_change_sets_are_compacted_without_rewriting_base_release(
    spark, table, tmp_path, monkeypatch
):
    monkeypatch.setattr(upserts, "MAX_CHANGE_SETS", 1)
    target = UpsertTable(spark, str(tmp_path), "key", ["version"])
    for batch in ([(1, 1), (2, 1)], [(1, 2), (3, 2)], [(1, 3)]):
        target.merge(table("key int, version int", *batch))
    assert rows(target.read()) == [(1, 3), (2, 1), (3, 2)]
    scanned_releases = {path.split("/")[-3] for path in target.read().inputFiles()}
    assert scanned_releases == {"release-000001", "release-000004"}


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first = make_scratch_path(spark, "job")
    second = make_scratch_path(spark, "job")
    assert first != second and first.startswith(get_checkpoint_dir(spark))


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
