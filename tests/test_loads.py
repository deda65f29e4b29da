"""Load operators and table layouts on small rows built here."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from periodmart.operators.loads import delete_where, keyed_fold, stamp_delta, update_where, upsert_by_key
from periodmart.operators.mart import refresh_mart
from periodmart.plans.warehouse import Warehouse, append_period, keyed_load
from periodmart.session import new_work_dir

SCHEMA = "k int, v string, etl_time string"


def _bag(df, *cols):
    return Counter(tuple(r) for r in df.select(*cols).collect())


def test_upsert_by_key_rules(spark):
    target = spark.createDataFrame([(1, "a", "1"), (2, "b", "1"), (2, "b2", "1"), (None, "n", "1")], SCHEMA)
    delta = spark.createDataFrame([(2, None, "2"), (3, "c", "2"), (3, "c2", "2"), (None, "m", "2")], SCHEMA)
    out = upsert_by_key(target, delta, ["k"])
    assert _bag(out, "k", "v") == Counter([(1, "a"), (2, None), (3, "c"), (3, "c2"), (None, "n"), (None, "m")])


def test_upsert_with_empty_delta_keeps_target(spark):
    target = spark.createDataFrame([(1, "a", "1"), (1, "a", "1")], SCHEMA)
    delta = spark.createDataFrame([], SCHEMA)
    assert _bag(upsert_by_key(target, delta, ["k"]), "k", "v") == Counter([(1, "a"), (1, "a")])


def test_delete_and_update_keep_null_conditions(spark):
    df = spark.createDataFrame([(1, "x", "1"), (None, "y", "2"), (3, "z", "3")], SCHEMA)
    kept = delete_where(df, F.col("k") >= 2)
    assert sorted(r["v"] for r in kept.collect()) == ["x", "y"]
    updated = update_where(df, F.col("k") >= 2, {"v": F.lit("new"), "k": F.col("k") * 10,
                                                  "etl_time": F.col("v")})
    rows = {r["v"]: r for r in updated.collect()}
    assert rows["new"]["k"] == 30 and rows["new"]["etl_time"] == "z"  # every assignment saw the old row
    assert rows["y"]["k"] is None


def test_keyed_fold_is_independent_of_arrival_order(spark):
    rows = [(1, "old", "20190301"), (1, "new", "20190303"), (1, "new2", "20190303"),
            (2, "only", "20190302"), (None, "nk", "20190301")]
    df = spark.createDataFrame(rows, SCHEMA)
    empty = stamp_delta(spark.createDataFrame([], SCHEMA))
    in_order = keyed_fold(keyed_fold(empty, stamp_delta(df.where("etl_time < '20190303'")), ["k"]),
                          stamp_delta(df.where("etl_time >= '20190303'")), ["k"])
    reversed_ = keyed_fold(keyed_fold(empty, stamp_delta(df.where("etl_time >= '20190303'")), ["k"]),
                           stamp_delta(df.where("etl_time < '20190303' or k is null")), ["k"])
    expected = Counter([(1, "new"), (1, "new2"), (2, "only"), (None, "nk")])
    assert _bag(in_order, "k", "v") == expected
    assert _bag(reversed_, "k", "v") == expected


def test_keyed_load_rerun_and_failure(spark):
    wh = Warehouse(spark, new_work_dir(spark, "test_keyed"))
    table = wh.snapshot_table("dwd", "t", stamp_delta(spark.createDataFrame([], SCHEMA)).schema)
    day1 = spark.createDataFrame([(1, "a", "20190301"), (2, "b", "20190301")], SCHEMA)
    day2 = spark.createDataFrame([(2, "b2", "20190302")], SCHEMA)
    keyed_load(table, day1, "20190301", ["k"])
    keyed_load(table, day2, "20190302", ["k"])
    first = _bag(table.read(), "k", "v")
    keyed_load(table, day2, "20190302", ["k"])
    assert _bag(table.read(), "k", "v") == first == Counter([(1, "a"), (2, "b2")])
    # A made-up bad delta that fails inside the write tasks.
    bad = day2.withColumn("v", F.raise_error(F.lit("boom")).cast("string"))
    with pytest.raises(Exception, match="boom"):
        keyed_load(table, bad, "20190303", ["k"])
    assert _bag(table.read(), "k", "v") == first
    assert table.labels() == ["20190301", "20190302"]


def test_period_table_partitions(spark):
    wh = Warehouse(spark, new_work_dir(spark, "test_periods"))
    table = wh.period_table("keyless", stamp_delta(spark.createDataFrame([], SCHEMA)).schema)
    rows = spark.createDataFrame([(1, "a", "20190301"), (1, "a", "20190301"), (2, "b", "20190302")], SCHEMA)
    for p in ("20190301", "20190302", "20190303"):
        append_period(table, rows.where(F.col("etl_time") == p), p)
    append_period(table, rows.where(F.col("etl_time") == "20190301"), "20190301")
    assert table.read().count() == 3  # loading a period twice never doubles it
    assert table.read().columns == ["k", "v", "etl_time", "record_is_delete"]
    append_period(table, rows.where(F.lit(False)), "20190302")
    assert table.scan_period("20190302").count() == 0  # an empty load empties the partition
    assert table.drop_from("20190302") == ["20190302", "20190303"]
    assert table.periods() == ["20190301"]
    plan = table.scan_period("20190301")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(etl_time" in plan


def test_mart_refresh_replaces_from_the_period_on(spark):
    schema = "area_code string, order_rows bigint, business_count bigint, stat_time string"
    wh = Warehouse(spark, new_work_dir(spark, "test_mart"))
    mart = wh.period_table("mart", spark.createDataFrame([], schema).schema, "stat_time")
    mart.append(spark.createDataFrame([("a", 1, 1, "20190314"), ("a", 2, 2, "20190315"), ("a", 3, 3, "20190316")],
                                      schema))
    fresh = spark.createDataFrame([("a", 9, 9, "20190314"), ("b", 5, 4, "20190315")], schema)
    refresh_mart(mart, fresh, "20190315")
    assert _bag(mart.read(), "stat_time", "area_code", "order_rows") == Counter(
        [("20190314", "a", 1), ("20190315", "b", 5)])
    assert mart.periods() == ["20190314", "20190315"]
