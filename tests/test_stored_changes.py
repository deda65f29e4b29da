"""Keyed loads stored as changes: only the rows they bring are written, and every snapshot
reads as the whole table. All rows are made up for the tests."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from periodmart.operators.loads import stamp_delta
from periodmart.plans.warehouse import Warehouse, keyed_load, load_delivery, replay_keyed, replay_periods
from periodmart.session import new_work_dir
from periodmart.sources import storage
from periodmart.sources.storage import SnapshotTable


def ids(df):
    return Counter((r["id"], r["v"]) for r in df.collect())


def test_a_keyed_load_writes_only_the_rows_it_brings(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(storage, "MOST_CHANGES", 2)
    first = [(i, "a") for i in range(50)] + [(None, "b")]
    days = {"20190301": first, "20190302": [(1, "c"), (1, "c"), (None, "d")], "20190303": [(1, "e")], "20190304": [(2, "f")]}
    rows = spark.createDataFrame([(*row, day) for day, some in days.items() for row in some], "id long, v string, etl_time string")
    table = SnapshotTable(spark, str(tmp_path / "t+1"), stamp_delta(rows).schema)
    replay_keyed(table, rows, "20190301", "20190304", ["id"])
    stored = [spark.read.parquet(path).count() for _, path in table.snapshots()]
    assert stored == [51, 3, 1, 52]  # after two loads stored as changes, one writes the whole table
    expected = Counter()
    for label, path in table.snapshots():
        carried = {key for key, _ in days[label]} - {None}
        expected = Counter({row: n for row, n in expected.items() if row[0] not in carried}) + Counter(days[label])
        assert ids(SnapshotTable(spark, table.root).read_path(path)) == expected


def test_the_whole_table_is_written_ever_more_rarely(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(storage, "MOST_CHANGES", 1)
    labels = [f"201903{d:02}" for d in range(1, 14)]
    rows = spark.createDataFrame([(i, "a", label) for i, label in enumerate(labels)], "id long, v string, etl_time string")
    table = SnapshotTable(spark, str(tmp_path), stamp_delta(rows).schema)
    found = replay_periods(table, rows, labels)
    assert [spark.read.parquet(path).count() for _, path in table.snapshots()] == [1, 1, 1, 4] + [1] * 8 + [13]
    assert ids(found) == Counter((i, "a") for i in range(13))


def test_runs_by_second_store_only_their_own_rows(spark, tmp_path):
    runs = [("a", 1, "20190302022116"), ("a", 1, "20190302022116"), ("", 2, "20190302022116"), (None, 3, "20190302022116"),
            ("", 4, "20190302022117"), (None, 5, "20190302022117"), ("A", 6, "20190303000000")]
    rows = spark.createDataFrame(runs, "buid string, v int, etl_time string")
    table = SnapshotTable(spark, str(tmp_path), stamp_delta(rows).schema)
    found = replay_periods(table, rows, sorted({r[2] for r in runs}), ["buid"])
    assert sorted(r["v"] for r in found.collect()) == [1, 1, 3, 4, 5, 6]
    assert [spark.read.parquet(path).count() for _, path in table.snapshots()] == [4, 2, 1]


def test_a_reload_stores_only_the_rows_of_its_periods(spark, tmp_path):
    def deliveries(price):
        rows = [(1, price, "20190301"), (2, 5, "20190301"), (3, price, "20190302"), (2, 6, "20190303")]
        return spark.createDataFrame(rows, "id long, v int, etl_time string")

    table = SnapshotTable(spark, str(tmp_path), stamp_delta(deliveries(0)).schema)
    replay_keyed(table, deliveries(1), "20190301", "20190303")
    found = replay_keyed(table, deliveries(30), "20190302", "20190303", reload=True)
    assert ids(found) == Counter([(1, 1), (3, 30), (2, 6)])
    assert [spark.read.parquet(path).count() for _, path in table.snapshots()] == [2, 1, 1, 1, 1]
    table.drop_superseded()
    assert table.labels() == ["20190301", "20190302", "20190303"] and len(table.snapshots()) == 3
    assert ids(table.read()) == Counter([(1, 1), (3, 30), (2, 6)])


def test_rewritten_copies_store_no_more_than_before(spark, tmp_path):
    days = [(1, "a", "20190301"), (2, "b", "20190301"), (None, "c", "20190301"), (1, "d", "20190302"), (3, "e", "20190303")]
    rows = spark.createDataFrame(days, "id long, v string, etl_time string")
    table = SnapshotTable(spark, str(tmp_path), stamp_delta(rows).schema)
    replay_keyed(table, rows, "20190301", "20190303")
    for _ in range(2):  # again, which changes nothing
        table.rewrite(lambda some: some.withColumn("v", F.when(~some["v"].isin("a", "e"), some["v"])))
        assert table.drop_superseded() == []
        assert [spark.read.parquet(path).count() for _, path in table.snapshots()] == [3, 1, 1]
        assert [ids(table.read_path(path)) for _, path in table.snapshots()] == [
            Counter([(1, None), (2, "b"), (None, "c")]), Counter([(1, "d"), (2, "b"), (None, "c")]),
            Counter([(1, "d"), (2, "b"), (None, "c"), (3, None)])]
    keyed_load(table, rows.where("id = 2"), "20190302", rebuilding=True)  # the last copy no longer builds on it
    table.rewrite(lambda some: some)
    assert [spark.read.parquet(path).count() for _, path in table.snapshots()][-1] == 4


def test_a_delivery_with_new_fields_leaves_stored_snapshots_as_they_are(spark):
    wh = Warehouse(spark, new_work_dir(spark, "test_new_fields"))
    first = spark.createDataFrame([(1, "a", "20190301"), (2, "b", "20190301")], "id long, v string, etl_time string")
    later = spark.createDataFrame([("20190302", 7, 2)], "etl_time string, w int, id long")
    raw, keyed = wh.period_table("ods", first.schema), wh.snapshot_table("dwd", "t")
    load_delivery(raw, keyed, first, "20190301")
    load_delivery(raw, keyed, later, "20190302")
    stored = [spark.read.parquet(path).count() for _, path in keyed.snapshots()]
    states = [sorted((r["id"], r["v"], r["w"]) for r in keyed.read_path(path).collect()) for _, path in keyed.snapshots()]
    assert stored == [2, 1] and states == [[(1, "a", None), (2, "b", None)], [(1, "a", None), (2, None, 7)]]


def test_periods_stored_as_changes_are_written_in_one_job(spark, tmp_path):
    def jobs(days):
        labels = [f"201903{d:02}" for d in range(1, days + 1)]
        rows = spark.createDataFrame([(i % 5, label, label) for i, label in enumerate(labels)], "id long, v string, etl_time string")
        table = SnapshotTable(spark, str(tmp_path / str(days)), stamp_delta(rows).schema)
        spark.sparkContext.setJobGroup(f"{days} days", "")
        found = replay_periods(table, rows, labels)
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        assert table.current_labels() == labels and ids(found) == Counter((i % 5, labels[i]) for i in range(max(0, days - 5), days))
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"{days} days"))

    assert jobs(4) == jobs(25)


def test_periods_that_fail_together_leave_the_table_as_it_was(spark, tmp_path):
    rows = spark.createDataFrame([(1, "a", "20190301"), (1, "b", "20190302"), (2, "c", "20190304")], "id long, v string, etl_time string")
    table = SnapshotTable(spark, str(tmp_path), stamp_delta(rows).schema)
    replay_keyed(table, rows, "20190301", "20190301")
    stored = os.listdir(tmp_path)
    broken = rows.withColumn("v", F.when(F.col("id") == 2, F.raise_error(F.lit("made up for the test"))).otherwise(F.col("v")))
    with pytest.raises(Exception, match="made up for the test"):
        replay_keyed(table, broken, "20190301", "20190304")
    assert os.listdir(tmp_path) == stored and ids(table.read()) == Counter([(1, "a")])
    replay_keyed(table, rows, "20190301", "20190304")
    states = [ids(SnapshotTable(spark, table.root).read_path(path)) for _, path in table.snapshots()]  # nothing came on the third day
    assert states == [Counter([(1, "a")]), Counter([(1, "b")]), Counter([(1, "b")]), Counter([(1, "b"), (2, "c")])]


def test_waiting_deliveries_load_together_as_if_each_came_alone(spark):
    def delivery(*rows):
        return spark.createDataFrame(rows, "v string, etl_time string, id long")

    days = ["20190301", "20190302", "20190303"]
    first = delivery(("a", days[0], 1), ("a", days[0], 1), ("b", days[1], 1), ("c", days[2], 2), ("not asked for", "20190304", 3))
    again = delivery(("d", days[0], 1), ("e", days[2], None))  # and nothing for the second day
    found = []
    for together in (True, False):
        wh = Warehouse(spark, new_work_dir(spark, "test_waiting"))
        raw, keyed = wh.period_table("ods", first.schema), wh.snapshot_table("dwd", "t")
        load_delivery(raw, keyed, first.where("false"), "20190228")
        for rows in (first, again):
            if together:
                assert load_delivery(raw, keyed, rows, days) == keyed.latest()
            else:
                raw.drop_periods(days)
                keyed = wh.snapshot_table("dwd", f"t{len(found)}{rows is again}")
                for day in days:
                    load_delivery(raw, keyed, rows.where(F.col("etl_time") == day), day)
            states = {label: ids(keyed.read_path(path)) for label, path in keyed.snapshots() if label in days}
            found.append((ids(raw.read()), states))
    assert found[:2] == found[2:]
    assert found[1] == (Counter([(1, "d"), (None, "e")]), {**dict.fromkeys(days[:2], Counter([(1, "d")])), days[2]: Counter([(1, "d"), (None, "e")])})
    with pytest.raises(ValueError, match=days[2]):
        load_delivery(raw, keyed, first, days[:2])
