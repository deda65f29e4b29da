"""Streams on small folders the tests write: results equal the batch answers,
whatever the arrival order and after restarts."""

from __future__ import annotations

import os
import time
from collections import Counter

from pyspark.sql import functions as F

from periodmart.operators.mart import daily_order_stats
from periodmart.operators.relational import latest_delivery
from periodmart.plans.warehouse import Warehouse
from periodmart.session import new_work_dir
from periodmart.sources.storage import SnapshotTable
from periodmart.sources.schemas import PARTNER_ODS
from periodmart.streaming.loads import (LANDING_LOG, read_appended, stream_append, stream_landing,
                                        stream_mart, stream_upsert)

SCHEMA = "id bigint, buid string, area_code string, etl_time string"
ROWS = [(1, "B1", "010", "20190301"), (1, "B1", "010", "20190302"), (1, "B1", "011", "20190302"),
        (2, "B2", None, "20190301"), (2, "B2", None, "20190301"), (None, "B3", "", "20190302"),
        (3, "", "010", "20190303"), (3, None, "010", "20190303"), (1, "B1", "012", "20190303")]


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


def _write_period(spark, folder, period):
    df = spark.createDataFrame(ROWS, SCHEMA).where(F.col("etl_time") == period).drop("etl_time")
    df.coalesce(1).write.parquet(f"{folder}/etl_time={period}")
    time.sleep(0.05)


def _schema(spark):
    return spark.createDataFrame([], SCHEMA).schema


def test_upsert_stream_is_order_independent_and_restartable(spark):
    batch = _bag(latest_delivery(spark.createDataFrame(ROWS, SCHEMA)).withColumn("record_is_delete", F.lit(0)))
    for order in (["20190301", "20190302", "20190303"], ["20190303", "20190301", "20190302"]):
        root = new_work_dir(spark, "test_stream_upsert")
        table = SnapshotTable(spark, f"{root}/dwd")
        for i, period in enumerate(order):
            _write_period(spark, f"{root}/ods", period)
            stream_upsert(spark, f"{root}/ods", _schema(spark), table, f"{root}/ck", max_files_per_trigger=1)
            if i == 0:
                assert table.labels() == ["000000000000"]
        got = table.read().select("id", "buid", "area_code", "etl_time", "record_is_delete")
        assert _bag(got) == batch
        assert len(table.labels()) == 3  # one snapshot per micro-batch, none replayed


def test_append_stream_adds_each_row_once(spark):
    root = new_work_dir(spark, "test_stream_append")
    _write_period(spark, f"{root}/ods", "20190301")
    stream_append(spark, f"{root}/ods", _schema(spark), f"{root}/dwd", f"{root}/ck")
    for period in ("20190302", "20190303"):
        _write_period(spark, f"{root}/ods", period)
    stream_append(spark, f"{root}/ods", _schema(spark), f"{root}/dwd", f"{root}/ck")
    stream_append(spark, f"{root}/ods", _schema(spark), f"{root}/dwd", f"{root}/ck")
    got = read_appended(spark, f"{root}/dwd", _schema(spark))
    assert _bag(got) == Counter(tuple(r) + (0,) for r in ROWS)


def test_mart_stream_equals_batch_statistics(spark):
    root = new_work_dir(spark, "test_stream_mart")
    mart = Warehouse(spark, root).period_table(
        "mart", daily_order_stats(spark.createDataFrame([], SCHEMA)).schema, "stat_time")
    for period in ("20190301", "20190302"):
        _write_period(spark, f"{root}/ods", period)
    stream_mart(spark, f"{root}/ods", _schema(spark), mart, f"{root}/ck", max_files_per_trigger=1)
    _write_period(spark, f"{root}/ods", "20190303")
    stream_mart(spark, f"{root}/ods", _schema(spark), mart, f"{root}/ck")
    expected = daily_order_stats(spark.createDataFrame(ROWS, SCHEMA))
    assert _bag(mart.read().select(*expected.columns)) == _bag(expected)


def _land(folder, name, data: bytes):
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as fh:
        fh.write(data)
    time.sleep(0.05)


def test_landing_stream_waits_for_check_files(spark):
    root = new_work_dir(spark, "test_stream_landing")
    local = root[len("file:"):] if root.startswith("file:") else root
    landing = f"{local}/landing"
    ods = Warehouse(spark, root).period_table("ods", PARTNER_ODS)
    log = SnapshotTable(spark, f"{root}/log", LANDING_LOG)

    def run():
        stream_landing(spark, landing, ods, f"{root}/ck", log)
        return _bag(ods.read().select("id", "etl_time"))

    # Made-up partner lines: a good one, a short one and one with a bad number.
    _land(landing, "s1/p_20190301.dat", b"1\x01B1\n2\x01B2\x01x\n12a\x01B3\n")
    assert run() == Counter()  # no check file yet
    _land(landing, "s1/p_20190301.chk", b"ok")
    assert run() == Counter({(1, "20190301"): 1, (2, "20190301"): 1, (None, "20190301"): 1})
    _land(landing, "s2/p_20190301.dat", b"7\x01B7\n")
    _land(landing, "s2/p_20190301.chk", b"")  # an empty check file
    _land(landing, "s2/p_20190302.dat", b"8\x01B8\n")
    got = run()
    assert got[(7, "20190301")] == 1 and (8, "20190302") not in got
    assert sum(got.values()) == 4  # the first file was not loaded twice
