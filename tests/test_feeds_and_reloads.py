"""Feeds loaded from settings, reloads that stop halfway, loads by a caller's condition, and
listings that arrive as a stream. All rows are made up for the tests."""

from __future__ import annotations

from collections import Counter
from datetime import date, datetime

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from periodmart.functions.periods import month_labels
from periodmart.operators.history import collapse_runs, daily_movements
from periodmart.operators.loads import stamp_delta
from periodmart.plans.warehouse import Warehouse, keyed_load, load_feed, replay_keyed, replay_periods
from periodmart.session import new_work_dir
from periodmart.sources.feeds import Feed
from periodmart.sources.landing import split_lines
from periodmart.sources.schemas import LANDED_CONTENT, PARTNER_ODS
from periodmart.sources.storage import SnapshotTable
from periodmart.streaming.loads import stream_listed_files


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_feeds_load_from_settings_alone(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    prices = Feed("ok_${RUNPERIOD}", "prices.${RUNPERIOD}.csv", StructType.fromDDL("code string, price int"), "ods_price", separator=";", null_token="-")
    visits = Feed("v${RUNPERIOD}.done", "v${RUNPERIOD}", StructType.fromDDL("at timestamp_ntz, site string"), "ods_visit")
    landing = tmp_path / "in"
    landing.mkdir()
    for name, content in {
        "prices.20190301.csv": b"A;1\nB;-\n-;x\n;7;extra\n\xff\xfeC;3\nD;4", "ok_20190301": b"",
        "prices.20190302.csv": b"E;5\n",  # no check file
        "ok_20190303": b"", "prices.20190304.csv": b"", "ok_20190304": b"1",
        "v201903": "2019-03-05 01:02:03.5\x01é\n\\N\x01\\N\n".encode(), "v201903.done": b"",
    }.items():
        (landing / name).write_bytes(content)
    periods = [f"2019030{d}" for d in range(1, 5)]
    assert load_feed(wh, str(landing), prices, periods) == ["20190301", "20190304"]
    table = wh.period_table(prices.table, prices.raw_schema())
    expected = Counter({(c, p, "20190301"): 1 for c, p in [("A", 1), ("B", None), (None, None), ("", 7), ("��C", 3), ("D", 4)]})
    assert rows(table.read()) == expected
    (landing / "ok_20190302").write_bytes(b"")
    (landing / "prices.20190301.csv").write_bytes(b"")
    load_feed(wh, str(landing), prices, ["20190302"])
    assert rows(table.read()) == expected + Counter([("E", 5, "20190302")])
    load_feed(wh, str(landing), prices, periods)
    load_feed(wh, str(landing), prices, periods)  # again, which changes nothing
    assert rows(table.read()) == Counter([("E", 5, "20190302")])
    assert load_feed(wh, str(landing), visits, ["201903"]) == ["201903"]
    found = rows(wh.period_table(visits.table, visits.raw_schema()).read())
    assert found == Counter([(datetime(2019, 3, 5, 1, 2, 3, 500000), "é", "201903"), (None, None, "201903")])


def test_a_malformed_byte_spoils_only_its_own_line(spark):
    files = spark.createDataFrame([("f", bytearray(b"one\nt\xffo\nthree\n"))], "path string, content binary")
    assert [r["line"] for r in split_lines(files).orderBy("line_no").collect()] == ["one", "t�o", "three"]


def test_a_reload_that_stops_halfway_resumes(spark, tmp_path):
    def deliveries(first):
        return spark.createDataFrame(
            [(1, first, "20190301"), (2, "b", "20190302"), (3, "c", "20190303"), (3, "d", "20190304")], "id long, v string, etl_time string")

    days = "20190301", "20190304"
    table = SnapshotTable(spark, str(tmp_path / "t"), stamp_delta(deliveries("")).schema)
    replay_keyed(table, deliveries("wrong"), *days)
    keyed_load(table, deliveries("right").where("etl_time = '20190301'"), "20190301", rebuilding=True)  # and then it stops
    assert table.labels() == [f"2019030{d}" for d in range(1, 5)] and table.current_labels() == ["20190301"]
    assert {r["id"]: r["v"] for r in table.read().collect()} == {1: "wrong", 2: "b", 3: "d"}  # as before the reload
    keyed_load(table, deliveries("right").where("etl_time = '20190302'"), "20190302")
    before = len(table.snapshots())
    found = replay_keyed(table, deliveries("right"), *days)
    assert len(table.snapshots()) == before + 2  # only the periods still outdated
    assert {r["id"]: r["v"] for r in found.collect()} == {1: "right", 2: "b", 3: "d"}
    replay_keyed(table, deliveries("right"), *days)
    assert len(table.snapshots()) == before + 2


def test_match_condition_is_the_callers(spark, tmp_path):
    data = [(1, " A", "1"), (2, "a", "2"), (3, "a ", "2"), (4, None, "1"), (5, None, "2"), (6, "", "1"), (7, "  ", "3")]
    deliveries = spark.createDataFrame(data, "id long, name string, etl_time string")
    table = SnapshotTable(spark, str(tmp_path / "t"), stamp_delta(deliveries).schema)
    found = replay_periods(table, deliveries, ["1", "2", "3"], lambda old, new: F.lower(F.trim(old["name"])) == F.lower(F.trim(new["name"])))
    assert sorted(r["id"] for r in found.collect()) == [2, 3, 4, 5, 7]


def test_month_labels_cross_year_ends():
    assert month_labels("201811", "201902") == ["201811", "201812", "201901", "201902"]
    assert month_labels("201903", "201903") == ["201903"]


def test_listed_files_wait_for_their_partner(spark):
    root = new_work_dir(spark, "test_listed_files")
    loaded, pending = SnapshotTable(spark, f"{root}/loaded", PARTNER_ODS), SnapshotTable(spark, f"{root}/pending", LANDED_CONTENT)

    def arrive(*files):
        listing = [(path, datetime(2019, 3, 1), len(content), bytearray(content)) for path, content in files]
        spark.createDataFrame(listing, LANDED_CONTENT).coalesce(1).write.mode("append").parquet(f"{root}/in")
        source = spark.readStream.schema(LANDED_CONTENT).parquet(f"{root}/in")
        stream_listed_files(source, loaded, pending, f"{root}/checkpoint")
        return sorted((r["id"], r["etl_time"]) for r in loaded.read_all().collect())

    assert arrive(("/a/p_20190301.dat", b"1\n2\n"), ("/b/p_20190301.chk", b"")) == []
    assert arrive(("/a/p_20190301.chk", b"")) == [(1, "20190301"), (2, "20190301")]
    assert arrive(("/b/p_20190301.dat", b"3\n"), ("/b/p_20190302.dat", b"4\n")) == [(1, "20190301"), (2, "20190301"), (3, "20190301")]
    assert [r["path"] for r in pending.read().collect()] == ["/b/p_20190302.dat"]


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.integers(1, 3), st.integers(1, 9), st.sampled_from([None, 1, 2])), max_size=25))
def test_versions_have_no_gaps_and_one_stays_open(spark, deliveries):
    daily = {(key, day): value for key, day, value in deliveries}
    table = spark.createDataFrame([(k, date(2019, 3, d), v) for (k, d), v in daily.items()], "id int, day date, v int")
    found = {}
    for r in collapse_runs(table, ["id"], "day", ["v"]).orderBy("id", "dw_beg_date").collect():
        found.setdefault(r["id"], []).append(r)
    for key, versions in found.items():
        assert [v["dw_end_date"] for v in versions] == [v["dw_beg_date"] for v in versions[1:]] + [date(9999, 12, 31)]
        assert all(a["v"] != b["v"] for a, b in zip(versions, versions[1:]))
        for (k, d), value in daily.items():
            if k == key:
                assert [v["v"] for v in versions if v["dw_beg_date"] <= date(2019, 3, d) < v["dw_end_date"]] == [value]
    assert sum(v["deliveries"] for versions in found.values() for v in versions) == len(daily)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.sampled_from("ab"), st.integers(1, 9), st.integers(1, 10), st.sampled_from([None, 30, 58])), max_size=12))
def test_joined_minus_departed_are_those_present(spark, versions):
    history = [(k, date(2019, 3, b), date(9999, 12, 31) if e == 10 else date(2019, 3, e), v) for k, b, e, v in versions]
    table = spark.createDataFrame(history, "buid string, dw_beg_date date, dw_end_date date, price int")
    moves = {r["stat_day"]: r for r in daily_movements(table, "price").collect()}
    present, prices = set(), {}
    for d in range(1, 12):
        day = date(2019, 3, d)
        valid = [(k, v) for k, b, e, v in history if b <= day < e]
        now = {k: max((v for q, v in valid if q == k and v is not None), default=None) for k, _ in valid}
        both = [(prices[k], now[k]) for k in now.keys() & present if None not in (prices[k], now[k])]
        expected = len(now.keys() - present), len(present - now.keys()), sum(a < b for a, b in both), sum(a > b for a, b in both)
        assert (tuple(moves[day])[1:] if day in moves else (0, 0, 0, 0)) == expected
        present, prices = set(now), now
