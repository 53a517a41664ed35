"""Tables that change at once: readers, partitions, repeated merges and interrupted ones."""

from __future__ import annotations

import pytest

from tessera.sources import versions


def rows_of(df) -> list:
    return sorted(map(tuple, df.collect()), key=str)


@pytest.fixture
def table(spark, tmp_path):
    return lambda rows: spark.createDataFrame(rows, "id long, at int, name string, part long"), str(tmp_path / "table")


def test_a_reader_sees_one_version(spark, table, monkeypatch):
    frame, path = table
    assert versions.read_current(spark, path) is None
    versions.merge_by_key(spark, frame([(1, 1, "a", 0), (2, 1, "b", 1), (3, 1, "c", None)]), path, ["id"], ["at"], partition_by="part")
    old = versions.read_current(spark, path)

    def interrupted(*_):
        assert rows_of(versions.read_current(spark, path)) == rows_of(old)  # all new data is written, none is visible
        raise RuntimeError("made-up crash")

    updates = frame([(1, 2, "new", 0), (2, 0, "late", 1), (4, 1, "d", 7)])
    with monkeypatch.context() as patch:
        patch.setattr(versions, "_publish", interrupted)
        with pytest.raises(RuntimeError):
            versions.merge_by_key(spark, updates, path, ["id"], ["at"], partition_by="part")
    for _ in range(2):  # a repeated merge changes nothing
        merged = versions.merge_by_key(spark, updates, path, ["id"], ["at"], partition_by="part")
        assert rows_of(merged) == rows_of(versions.read_current(spark, path)) == [(1, 2, "new", 0), (2, 1, "b", 1), (3, 1, "c", None), (4, 1, "d", 7)]
    assert rows_of(old) == [(1, 1, "a", 0), (2, 1, "b", 1), (3, 1, "c", None)]


def test_only_named_partitions_are_opened(spark, table):
    frame, path = table
    versions.merge_by_key(spark, frame([(i, 1, "x", i % 5) for i in range(50)]), path, ["id"], ["at"], partition_by="part")
    files = set(versions.read_current(spark, path).inputFiles())
    part = versions.read_current(spark, path, [3])
    assert {r["part"] for r in part.collect()} == {3} and all("_part=3/" in f for f in part.inputFiles())
    versions.merge_by_key(spark, frame([(3, 2, "y", 3)]), path, ["id"], ["at"], partition_by="part")
    after = set(versions.read_current(spark, path).inputFiles())
    assert {f for f in files if "_part=3/" not in f} == {f for f in after if "_part=3/" not in f} and versions.read_current(spark, path, [99]).count() == 0


def test_all_rows_of_a_key_are_replaced(spark, table):
    frame, path = table
    versions.merge_by_key(spark, frame([(1, 1, "a", 0), (1, 2, "b", 0), (2, 1, "c", 0)]), path, ["id"], [], keep="replace")
    assert rows_of(versions.merge_by_key(spark, frame([(1, 3, "n", 0), (1, 4, "m", 0)]), path, ["id"], [], keep="replace")) == [(1, 3, "n", 0), (1, 4, "m", 0), (2, 1, "c", 0)]
    assert versions.merge_by_key(spark, frame([]), path, ["id"], [], keep="replace").count() == 3


def test_many_appends_are_rewritten_as_one(spark, table, monkeypatch):
    monkeypatch.setattr(versions, "MOST_FOLDERS", 3)
    frame, path = table
    for i in range(6):
        assert versions.append_rows(frame([(i, 1, "x", 0)]), path, "part").count() == 1
    assert versions.append_new_rows(spark, frame([(5, 1, "x", 0), (6, 1, "x", 0)]), path, ["id"]).count() == 1
    assert sorted(r["id"] for r in versions.read_current(spark, path).collect()) == list(range(7))
    with pytest.raises(RuntimeError):  # another writer was faster
        versions._publish(spark, path, {"version": 0}, frame([]).schema, {})
