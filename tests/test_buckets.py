"""Bucketed keyed tables: a load gives the same rows as without buckets and moves only its own."""

from __future__ import annotations

import glob
from collections import Counter

from periodmart.operators.loads import stamp_delta
from periodmart.plans.warehouse import folded, keyed_load, replay_keyed
from periodmart.session import read_table
from periodmart.sources.storage import Buckets, SnapshotTable


def bag(df):
    return Counter(map(tuple, df.collect()))


def shuffled_scans(node, moved=False):
    """``(bucketed, moved)`` for every file scan below a plan node: whether it reads by bucket
    and whether a shuffle stands above it."""
    if node.getClass().getSimpleName() == "AdaptiveSparkPlanExec":
        return shuffled_scans(node.initialPlan(), moved)
    moved = moved or node.nodeName() == "Exchange"
    found = [("Bucketed: true" in node.toString(), moved)] if node.nodeName().startswith("Scan parquet") else []
    children = node.children()
    return sum((shuffled_scans(children.apply(i), moved) for i in range(children.size())), found)


def test_a_daily_load_moves_only_the_rows_of_the_day(spark, sf_small, tmp_path):
    orders = read_table(spark, sf_small, "biz_order")
    table = SnapshotTable(spark, str(tmp_path), stamp_delta(orders).schema, Buckets(("id",), 5))
    keyed_load(table, orders.where("etl_time < '20190310'"), "20190309")
    load = folded(table, orders.where("etl_time = '20190310'"), "20190310")
    scans = shuffled_scans(load._jdf.queryExecution().executedPlan())
    assert (True, False) in scans and set(scans) == {(True, False), (False, True)}, scans
    path = table.write(load, "20190310")
    assert len(glob.glob(f"{path}/*.parquet")) <= 2 * 5  # a file per bucket from the old rows and one from the new


def test_buckets_do_not_change_the_table(spark, odd_tables, tmp_path):
    orders = read_table(spark, odd_tables, "biz_order")
    schema = stamp_delta(orders).schema
    plain, bucketed = (SnapshotTable(spark, str(tmp_path / name), schema) for name in ("plain", "bucketed"))
    expected = bag(replay_keyed(plain, orders, "20190301", "20190306"))
    replay_keyed(bucketed, orders, "20190301", "20190302")
    for last, count in (("20190304", 3), ("20190306", 4)):  # a table gets buckets, then more of them
        bucketed.buckets = Buckets(("id",), count)
        replay_keyed(bucketed, orders, "20190301", last)
    assert bag(bucketed.read()) == expected
    assert not [t.name for t in spark.catalog.listTables() if t.name.startswith("snapshot_")]


def test_missing_keys_and_new_fields_in_a_bucketed_table(spark, tmp_path):
    first = stamp_delta(spark.createDataFrame([(1, "a"), (None, "b"), (2, "c"), (2, "c")], "id long, v string"))
    table = SnapshotTable(spark, str(tmp_path), first.schema, Buckets(("id",), 3))
    keyed_load(table, first, "20190301")
    later = spark.createDataFrame([(2, "d", 5), (None, "e", 6)], "id long, v string, w int")
    table.schema = stamp_delta(later).schema
    keyed_load(table, later, "20190302")
    assert bag(table.read()) == Counter([(1, "a", None, 0), (None, "b", None, 0), (2, "d", 5, 0), (None, "e", 6, 0)])
