"""Column functions on small rows built here, edge cases included."""

from __future__ import annotations

from pyspark.sql import functions as F

from periodmart.functions.periods import month_label, shift_period
from periodmart.functions.scalars import (category_letter, clean_export_field, whole_seconds,
                                          last_activity, package_label, pad_item_code, partner_code,
                                          resolve_price, version_flag)


def _values(df, expr):
    return [r[0] for r in df.select(expr).collect()]


def test_version_flag(spark):
    df = spark.createDataFrame([(0,), (2,), (None,)], "edition int")
    assert _values(df, version_flag("edition")) == [0, 1, 1]


def test_partner_code(spark):
    rows = [(0, "X"), (1, "AbC"), (1, "a" * 20), (1, "a" * 19), (1, None), (2, "ÉCLAIR Média"),
            (None, "Q"), (1, " Pad ")]
    df = spark.createDataFrame(rows, "edition int, cooperator string")
    assert _values(df, partner_code("edition", "cooperator")) == [
        "ht", "abc", "", "a" * 19, None, "éclair média", "q", " pad "]


def test_partner_code_counts_code_points(spark):
    # A decomposed accent is two code points; 19 letters plus one mark reach 20.
    name = "é" + "b" * 18
    df = spark.createDataFrame([(1, name)], "edition int, cooperator string")
    assert _values(df, partner_code("edition", "cooperator")) == [""]


def test_category_letter(spark):
    df = spark.createDataFrame([("A123",), ("a1",), ("9X",), ("",), (None,), ("Ä1",)], "c string")
    assert _values(df, category_letter("c")) == ["A", "Z", "Z", "Z", "Z", "Z"]


def test_price_and_label(spark):
    rows = [(58, 200), (128, None), (77, 5), (77, 1280), (None, None), (30, 999), (518, None)]
    df = spark.createDataFrame(rows, "order_price int, list_price int")
    price = resolve_price("order_price", "list_price")
    assert _values(df, price) == [58, 128, 5, 1280, 30, 30, 518]
    assert _values(df, package_label(price)) == ["058", "128", "05", "1280", "030", "030", "518"]


def test_pad_item_code(spark):
    df = spark.createDataFrame([("X-118",), ("X-044-2",), ("X",), ("X-1-2-3",), (None,), ("-",)], "c string")
    assert _values(df, pad_item_code("c")) == ["X-118-1-1", "X-044-2-1", "X", "X-1-2-3", None, "--1-1"]


def test_last_activity_skips_nulls(spark):
    df = spark.sql("""select timestamp_ntz'2019-01-01 10:00:00.5' a, cast(null as timestamp_ntz) b
                      union all select null, null""")
    out = _values(df, last_activity("a", "b"))
    assert str(out[0]) == "2019-01-01 10:00:00.500000" and out[1] is None


def test_whole_seconds_truncates_and_floors(spark):
    df = spark.sql("""select timestamp_ntz'2019-03-10 02:30:00.9' t union all
                      select timestamp_ntz'2019-03-10 02:30:00.1' union all select null""")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")  # a zone with a DST gap here
    try:
        a, b, c = _values(df, whole_seconds("t"))
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert a == b and str(a) == "2019-03-10 02:30:00" and str(c) == "1970-01-01 00:00:01"


def test_period_arithmetic(spark):
    df = spark.createDataFrame([("20190331",), ("20200228",), ("20191231",)], "p string")
    assert _values(df, shift_period("p", 1)) == ["20190401", "20200229", "20200101"]
    assert _values(df, shift_period("p", -1)) == ["20190330", "20200227", "20191230"]
    assert _values(df, month_label("p")) == ["201903", "202002", "201912"]
    months = spark.createDataFrame([("202012",)], "m string")
    assert _values(months, shift_period("m", 1, "M")) == ["202101"]


def test_clean_export_field(spark):
    # Made-up remarks with the characters the export must drop.
    df = spark.createDataFrame([("a\nb\r\x01c|d\tNULL",), (None,)], "r string")
    assert _values(df, clean_export_field("r")) == ["abc|d\tNULL", None]


def test_no_python_functions_in_plans(spark):
    df = spark.createDataFrame([(1, "X-1", 58, None)], "edition int, c string, p int, l int")
    plan = df.select(pad_item_code("c"), package_label(resolve_price("p", "l")),
                     partner_code("edition", F.col("c")))._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
