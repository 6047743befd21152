"""Stored tables show only finished writes, apply a tag once and never delete anything."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from clickforge.runtime import get_shared_dir
from clickforge.sources import files, stored
from tests.support import create_df


def pairs(spark, *rows):
    return create_df(spark, "key int, value string", rows)


def content(rows):
    return sorted(map(tuple, rows.collect()), key=repr)


def test_upserts_supersede_by_key_and_null_is_a_key(spark, folder):
    table = folder.table("t", key=["key"])
    table.add(pairs(spark, (1, "a"), (2, "b"), (None, "c")), "first")
    table.add(pairs(spark, (2, "B"), (None, "C")), "second")
    table.add(pairs(spark, (2, None), (3, "d")), "third")
    assert content(table.read()) == [(1, "a"), (2, None), (3, "d"), (None, "C")]
    assert content(table.read(before="third")) == [(1, "a"), (2, "B"), (None, "C")]
    assert not table.exists(before="first")


def test_a_tag_is_written_once(spark, folder):
    table = folder.table("t")
    assert table.add(pairs(spark, (1, "a")), "batch-0")
    assert not table.add(pairs(spark, (1, "a")), "batch-0")
    assert table.add(pairs(spark, (1, "a")), "batch-1")
    assert content(table.read()) == [(1, "a"), (1, "a")]
    with pytest.raises(ValueError, match="tag"):
        table.add(pairs(spark), "../elsewhere")


def test_a_failed_write_changes_nothing(spark, folder):
    table = folder.table("t")
    table.replace(pairs(spark, (1, "a")))
    failing = spark.range(8).selectExpr("if(id = 7, raise_error('lost'), id) AS key")
    with pytest.raises(Exception, match="lost"):
        table.replace(failing)
    assert content(table.read()) == [(1, "a")]


def test_replacing_leaves_snapshots_and_foreign_files_alone(spark, folder):
    table = folder.table("t")
    snapshot = table.replace(pairs(spark, (1, "a")))
    note = Path(table.path, "note.txt")
    note.write_text("keep")
    table.replace(pairs(spark))
    assert content(table.read()) == []
    assert content(snapshot) == [(1, "a")]
    assert note.read_text() == "keep"


def test_compaction_keeps_rows_and_tags(spark, folder, monkeypatch):
    monkeypatch.setattr(stored, "_MOST_DELTAS", 2)
    table = folder.table("t", key=["key"])
    for n in range(4):
        table.add(pairs(spark, (0, f"v{n}"), (n + 1, "new")), f"batch-{n}")
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 1
    assert not table.add(pairs(spark, (0, "replayed")), "batch-3")
    assert content(table.read()) == [(0, "v3"), *((n, "new") for n in range(1, 5))]


@pytest.mark.parametrize("key", [[], ["key"]])
def test_compaction_leaves_a_large_write_in_place(spark, folder, monkeypatch, key):
    monkeypatch.setattr(stored, "_MOST_DELTAS", 2)
    table = folder.table("t", key)
    many = spark.range(5000).selectExpr("int(id) AS key", "md5(string(id)) AS value")
    large = table.replace(many)
    for n in range(3):
        table.add(pairs(spark, (0, f"v{n}")), f"batch-{n}")
    assert set(large.inputFiles()) < set(table.read().inputFiles())
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 2
    added = content(table.read().filter("value LIKE 'v%'"))
    assert added == [(0, "v0"), (0, "v1"), (0, "v2")][2 if key else 0 :]
    assert table.read().count() == (5000 if key else 5003)


def test_adding_costs_the_same_after_a_long_history(spark, folder, monkeypatch):
    table, touched = folder.table("t"), []

    def watch(function):
        def watched(*arguments):
            result = function(*arguments)
            touched.extend(result if isinstance(result, list) else [result])
            return result

        monkeypatch.setattr(files, function.__name__, watched)

    def cost_of_adding(tag):
        touched.clear()
        table.add(pairs(spark, (1, tag)), tag)
        return len(touched)

    watch(files._locate)
    watch(files.glob)
    early = [cost_of_adding(tag) for tag in "abc"][-1]
    manifests = Path(table.path, "_manifests")
    for version in range(3, 10_000):
        (manifests / f"{version:010d}.json").hardlink_to(manifests / "0000000002.json")
    after_a_restart, late = map(cost_of_adding, "de")
    assert late == early and after_a_restart < early + 100
    assert folder.table("t").read().count() == 5


def test_a_tag_whose_write_was_stopped_can_be_written_later(spark, folder, monkeypatch):
    table = folder.table("t")
    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(files, "rename")
        table.add(pairs(spark, (1, "lost")), "first")
    assert table.add(pairs(spark, (2, "b")), "second")
    assert table.add(pairs(spark, (1, "a")), "first")
    assert content(table.read()) == [(1, "a"), (2, "b")]


def test_folder_names_may_hold_special_characters(spark, folder):
    table = folder.child("run [1] {a,b} 100%").table("t")
    assert (
        content(table.replace(pairs(spark, (1, "a"))))
        == content(table.read())
        == [(1, "a")]
    )


def test_a_missing_table_is_reported(folder):
    with pytest.raises(FileNotFoundError, match="absent"):
        folder.table("absent").read()


def test_a_cluster_must_name_a_shared_folder():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
