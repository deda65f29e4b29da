"""Loads out of order fail or rebuild; warehouses and fields keep apart."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from periodmart.operators.loads import stamp_delta
from periodmart.plans.load_jobs import fail_on_gap
from periodmart.plans.warehouse import Warehouse, keyed_load, replay_keyed
from periodmart.sources.delimited import typed_field


def test_corrected_older_period_reaches_readers(spark, tmp_path):
    def deliveries(first):
        return spark.createDataFrame([(1, first, "20190301"), (2, "b", "20190302")], "id long, v string, etl_time string")

    table = Warehouse(spark, str(tmp_path)).snapshot_table("dwd", "t", stamp_delta(deliveries("wrong")).schema)
    replay_keyed(table, deliveries("wrong"), "20190301", "20190302")
    with pytest.raises(ValueError, match="20190302"):
        keyed_load(table, deliveries("right").where("id = 1"), "20190301")
    with pytest.raises(ValueError, match="20190302"):
        replay_keyed(table, deliveries("right"), "20190301", "20190301", reload=True)
    rows = replay_keyed(table, deliveries("right"), "20190301", "20190302", reload=True)
    assert {r["id"]: r["v"] for r in rows.collect()} == {1: "right", 2: "b"}


def test_skipped_periods_are_named(spark):
    orders = spark.createDataFrame([("20190305",), ("20190306",), ("20190307",), ("20190308",)], "etl_time string")
    with pytest.raises(ValueError, match="20190306, 20190307"):
        fail_on_gap(["20190305"], orders, "20190308")
    fail_on_gap(["20190307"], orders, "20190308")
    fail_on_gap([], orders, "20190308")


def test_warehouses_in_folders_of_one_name_have_their_own_tables(spark, tmp_path):
    roots = [Warehouse(spark, str(tmp_path / place / "wh")) for place in ("live", "trial")]
    assert roots[0].database != roots[1].database


def test_a_closing_line_end_does_not_parse(spark):
    row = spark.createDataFrame([("12\r", "12\n", "12")], "a string, b string, c string")
    assert row.select(*[typed_field(F.col(c), IntegerType()) for c in "abc"]).first()[:] == (None, None, 12)
