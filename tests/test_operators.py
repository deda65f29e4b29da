"""Relational operators, statement runs and the delimited round trip on small
rows built here."""

from __future__ import annotations

from collections import Counter
from datetime import datetime

from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from periodmart.operators.relational import groups_all_match, join_latest, max_per_key, top_k, union_all
from periodmart.plans.warehouse import run_sql
from periodmart.sources.delimited import export_lines, parse_fields


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_join_latest_keeps_unmatched_and_multiplies_ties(spark):
    left = spark.createDataFrame([(1, "a"), (2, "b"), (3, None)], "id int, k string")
    hist = spark.createDataFrame([("a", 1, "old"), ("a", 5, "new"), ("b", 7, "x"), ("b", 7, "y"), (None, 9, "n")],
                                 "k string, t int, v string")
    out = join_latest(left, hist, "k", "k", ["t"], {"value": "v"})
    assert _bag(out) == Counter([(1, "a", "new"), (2, "b", "x"), (2, "b", "y"), (3, None, None)])


def test_groups_all_match(spark):
    parents = spark.createDataFrame([("p1",), ("p2",), ("p3",), ("p4",)], "k string")
    kids = spark.createDataFrame([("p1", 3), ("p1", 3), ("p2", 3), ("p2", None), ("p3", 1), (None, 3)],
                                 "k string, status int")
    out = groups_all_match(parents, kids, "k", F.col("status") == 3)
    assert _bag(out) == Counter([("p1", 2, 2), ("p4", 0, 0)])


def test_top_k_union_and_max(spark):
    df = spark.createDataFrame([(None, 2), (1, 1), (1, 0), (0, 5)], "t int, id int")
    first = top_k(df, [F.col("t").asc_nulls_first(), F.col("id")], 3).collect()
    assert [tuple(r) for r in first] == [(None, 2), (0, 5), (1, 0)]
    a = spark.createDataFrame([(1, "x")], "id int, only_a string")
    b = spark.createDataFrame([(2, "y")], "id int, only_b string")
    assert _bag(union_all(a, b, columns=["id", "only_a", "only_b"])) == Counter([(1, "x", None), (2, None, "y")])
    m = max_per_key(spark.createDataFrame([("k", 1), ("k", None), (None, 4)], "k string, v int"), "k", "v")
    assert _bag(m) == Counter([("k", 1), (None, 4)])


def test_run_sql_binds_the_period(spark):
    deliveries = spark.createDataFrame([("20190301", 1), ("20190302", 2), ("20190302", 3)], "etl_time string, v int")
    steps = [("day_rows", "SELECT * FROM {deliveries} WHERE etl_time = :run_period"),
             (None, "SELECT :run_period AS p, count(*) AS n, sum(v) AS total FROM {day_rows}")]
    out = run_sql(spark, steps, {"run_period": "20190302"}, {"deliveries": deliveries})
    assert [tuple(r) for r in out.collect()] == [("20190302", 2, 5)]
    assert "day_rows" not in [t.name for t in spark.catalog.listTables()]


def test_export_then_parse_returns_cleaned_rows(spark):
    schema = StructType.fromDDL("id bigint, txt string, amount double, at timestamp_ntz, day date")
    # Made-up values with every character the export has to deal with.
    rows = [(1, "a|b\tNULL", 1.5, datetime(2019, 3, 1, 10, 0, 0, 500000), datetime(2019, 3, 1).date()),
            (2, "line\nbreak\r\x01sep", -0.1, datetime(2019, 3, 1, 10, 0, 0), None),
            (3, "", None, None, None), (None, None, 1e-07, None, None), (4, "\\N", 113.264385, None, None)]
    df = spark.createDataFrame(rows, schema)
    lines = export_lines(df)
    text = sorted(r["line"] for r in lines.collect())
    assert "\\N\x01\\N\x011e-07\x01\\N\x01\\N" in text or "\\N\x01\\N\x011.0E-7\x01\\N\x01\\N" in text
    back = parse_fields(lines, "line", schema, fraction=True)
    expected = [(1, "a|b\tNULL", 1.5, datetime(2019, 3, 1, 10, 0, 0, 500000), datetime(2019, 3, 1).date()),
                (2, "linebreaksep", -0.1, datetime(2019, 3, 1, 10, 0, 0), None),
                (3, "", None, None, None), (None, None, 1e-07, None, None), (4, None, 113.264385, None, None)]
    assert _bag(back) == Counter(expected)
