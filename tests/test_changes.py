"""Changes between states of a table, feeds whose fields change, and erasure of contact data.
All rows are made up for the tests."""

from __future__ import annotations

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from periodmart.operators.changes import present_keys, rows_changed
from periodmart.plans.erasure import CONTACT_COLUMNS, erase_contacts
from periodmart.plans.warehouse import Warehouse, load_delivery
from periodmart.sources.schemas import BIZ_ORDER, BIZ_ORDER_DWD
from periodmart.sources.storage import SnapshotTable
from pyspark.sql import functions as F

QUICK = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
STATE = st.lists(st.tuples(st.sampled_from(["a", "b", "c", ""]), st.sampled_from([None, 1, 2])), max_size=8)


def rows(df):
    return Counter(tuple(r) for r in df.collect())


@QUICK
@given(before=STATE, after=STATE)
def test_a_receiver_of_the_changes_holds_the_new_state(spark, before, after):
    old, new = (spark.createDataFrame(x, "key string, value int") for x in (before, after))
    changes = rows_changed(old, new, "key").collect()
    listed = {r["key"] for r in changes}
    assert Counter(r for r in before if r[0] not in listed) + Counter(
        (r["key"], r["value"]) for r in changes if r["change"] != "removed") == Counter(after)
    for key in "a", "b", "c", "":
        was, now = (Counter(r for r in x if r[0] == key) for x in (before, after))
        expected = {"removed"} if was and not now else {"added"} if now and not was else {"changed"} if was != now else set()
        assert {r["change"] for r in changes if r["key"] == key} == expected
    assert max(Counter(r["key"] for r in changes if r["change"] == "removed").values(), default=1) == 1


@QUICK
@given(st.lists(st.tuples(st.sampled_from(["x", None]), st.integers(1, 3), st.integers(1, 6), st.sampled_from([None, 1, 2, 3])), max_size=8))
def test_present_keys_equal_a_count_day_by_day(spark, made):
    spans = [(g, k, str(b), None if n is None else str(b + n)) for g, k, b, n in made]
    df = spark.createDataFrame(spans, "kind string, key int, begin string, end string")
    periods = [str(p) for p in range(1, 8)]
    expected = Counter()
    for p in periods:
        for kind in {s[0] for s in spans}:
            n = len({k for g, k, b, e in spans if g == kind and b <= p and (e is None or p < e)})
            if n:
                expected[(p, kind, n)] = 1
    assert rows(present_keys(df, "kind", {"keys": F.col("key")}, periods)) == expected


def test_a_feed_may_gain_lose_and_reorder_fields(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    first = spark.createDataFrame([(1, "a", "20190301"), (2, "b", "20190301")], "id long, old string, etl_time string")
    second = spark.createDataFrame([("20190302", 9, 2)], "etl_time string, new int, id long")
    raw, keyed = wh.period_table("ods", first.schema), wh.snapshot_table("dwd", "t")
    path = load_delivery(raw, keyed, first, "20190301")
    stored = set((tmp_path / "wh" / "db").rglob("*.parquet"))
    for _ in range(2):  # a repeated load changes nothing
        load_delivery(raw, keyed, second, "20190302")
        found = keyed.read().select("id", "old", "new", "etl_time", "record_is_delete")
        assert rows(found) == Counter([(1, "a", None, "20190301", 0), (2, None, 9, "20190302", 0)])
    assert stored and stored <= set((tmp_path / "wh" / "db").rglob("*.parquet"))
    assert rows(keyed.read_path(path).select("id", "new")) == Counter([(1, None), (2, None)])


def test_erased_contacts_are_in_no_copy(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    made = [(1, "gone", "20190301"), (1, None, "20190302"), (1, "stays", "20190302"), (2, "", "20190302"), (3, "stays", "20190303")]
    orders = spark.createDataFrame([(i, b, "secret name", "remark", e) for i, b, e in made],
                                   "id long, buid string, cust_name string, case_id string, etl_time string")
    orders = spark.createDataFrame([], BIZ_ORDER).unionByName(orders, allowMissingColumns=True)
    raw, copies = wh.period_table("ods", BIZ_ORDER), wh.snapshot_table("dwd", "t", BIZ_ORDER_DWD)
    raw.overwrite_periods(orders)
    for label in "20190302", "20190303":
        copies.write(orders.where(F.col("etl_time") <= label).withColumn("record_is_delete", F.lit(0)), label)
    requests = spark.createDataFrame([("gone",), ("gone",), (None,), ("",)], "buid string")
    untouched = set((tmp_path / "wh" / "db").rglob("etl_time=20190303/*.parquet"))
    expected = Counter((i, b, None if b == "gone" or (i == 1 and b is None) else "secret name", "remark", e) for i, b, e in made)
    columns = ["id", "buid", "cust_name", "case_id", "etl_time"]
    for _ in range(2):
        assert erase_contacts(raw, [copies], requests) == []
        assert rows(raw.read().select(*columns)) == expected
        assert rows(copies.read().select(*columns)) == expected
        assert copies.current_labels() == ["20190302", "20190303"]
        assert len(copies.snapshots()) == 2
    assert untouched and untouched == set((tmp_path / "wh" / "db").rglob("etl_time=20190303/*.parquet"))
    again = SnapshotTable(spark, copies.root, BIZ_ORDER_DWD)  # as a later run sees the table
    left = erase_contacts(raw, [again], requests)
    assert sorted(left) == sorted(path for _, path in copies.snapshots() if path in copies._written)
    assert set(CONTACT_COLUMNS) < set(BIZ_ORDER.names)
