"""Type-2 history: rewind and apply cases, interval computations against a
brute-force count, and the laws of a day-by-day replay."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import date, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from periodmart.operators.history import daily_open_counts, interval_problems, scd2_apply, scd2_rewind
from periodmart.plans.dimension import business_dimension
from periodmart.plans.dimension_jobs import dimension_inputs
from periodmart.plans.history_jobs import (apply_day, business_history_from_dimension_job,
                                           business_history_replay_job, business_snapshot, history_table,
                                           replay_history)
from periodmart.session import new_work_dir, read_table
from periodmart.sources.schemas import BIZ_DIM_HIST, HISTORY_TRACKED

OPEN = date(9999, 12, 31)
HIST = "buid string, v string, dw_beg_date date, dw_end_date date"
D = date.fromisoformat


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_rewind_cases(spark):
    rows = [("a", "x", D("2019-03-01"), D("2019-03-12")), ("b", "x", D("2019-03-01"), D("2019-03-13")),
            ("c", "x", D("2019-03-01"), D("2019-03-20")), ("d", "x", D("2019-03-13"), OPEN)]
    out = scd2_rewind(spark.createDataFrame(rows, HIST), D("2019-03-13"))
    assert _rows(out) == Counter([("a", "x", D("2019-03-01"), D("2019-03-12")),
                                  ("b", "x", D("2019-03-01"), OPEN), ("c", "x", D("2019-03-01"), OPEN)])


def test_apply_cases(spark):
    p = D("2019-03-13")
    hist = spark.createDataFrame([
        ("same", "1", D("2019-03-01"), OPEN), ("changed", "1", D("2019-03-01"), OPEN),
        ("vanished", "1", D("2019-03-01"), OPEN), ("nullv", None, D("2019-03-01"), OPEN),
        ("old", "0", D("2019-01-01"), D("2019-02-01"))], HIST)
    snap = spark.createDataFrame([("same", "1"), ("changed", "2"), ("nullv", "5"), ("new", None)],
                                 "buid string, v string")
    out = scd2_apply(hist, snap, ["buid"], ["v"], p)
    assert _rows(out) == Counter([
        ("same", "1", D("2019-03-01"), OPEN),
        ("changed", "1", D("2019-03-01"), p), ("changed", "2", p, OPEN),
        ("vanished", "1", D("2019-03-01"), p),
        ("nullv", None, D("2019-03-01"), p), ("nullv", "5", p, OPEN),
        ("new", None, p, OPEN),
        ("old", "0", D("2019-01-01"), D("2019-02-01"))])
    assert _rows(scd2_apply(out, snap, ["buid"], ["v"], p)) == _rows(out)  # rerun gives the same history


def test_rewinding_an_apply_restores_the_history(spark):
    hist = spark.createDataFrame([
        ("a", "1", D("2019-03-01"), OPEN), ("b", "1", D("2019-02-01"), D("2019-03-05")),
        ("c", None, D("2019-03-02"), OPEN), ("c", "0", D("2019-01-01"), D("2019-03-02"))], HIST)
    snap = spark.createDataFrame([("a", "2"), ("d", "1")], "buid string, v string")
    p = D("2019-03-13")
    applied = scd2_apply(hist, snap, ["buid"], ["v"], p)
    assert _rows(scd2_rewind(applied, p)) == _rows(scd2_rewind(hist, p))


def test_apply_rejects_duplicate_or_null_keys(spark):
    hist = spark.createDataFrame([], HIST)
    for rows in ([("k", "1"), ("k", "2")], [(None, "1")]):
        snap = spark.createDataFrame(rows, "buid string, v string")
        with pytest.raises(Exception, match="unique and non-NULL"):
            scd2_apply(hist, snap, ["buid"], ["v"], D("2019-03-13")).collect()


def _brute_overlaps(rows):
    by_key = defaultdict(list)
    for k, b, e in rows:
        by_key[k].append((b, e))
    out = {}
    for k, ivs in by_key.items():
        opens = sum(1 for _, e in ivs if e == OPEN)
        empty = sum(1 for b, e in ivs if e <= b)
        pairs = sum(1 for i in range(len(ivs)) for j in range(i + 1, len(ivs))
                    if max(ivs[i][0], ivs[j][0]) < min(ivs[i][1], ivs[j][1]))
        if opens > 1 or pairs or empty:
            out[k] = (opens, pairs, empty)
    return out


def _brute_daily(rows, first, last):
    out = {}
    d = first
    while d <= last:
        valid = [k for k, b, e in rows if b <= d < e]
        out[d] = (len(valid), len(set(valid)))
        d += timedelta(days=1)
    return out


days = st.integers(min_value=0, max_value=40).map(lambda n: D("2019-01-01") + timedelta(days=n))
interval = st.tuples(st.sampled_from(["a", "b", "c"]), days,
                     st.one_of(days, st.just(OPEN)))


@settings(max_examples=15, deadline=None)
@given(st.lists(interval, max_size=12))
def test_interval_computations_match_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "buid string, dw_beg_date date, dw_end_date date")
    got = {r["buid"]: (r["open_versions"], r["overlaps"], r["empty_versions"])
           for r in interval_problems(df).collect()}
    assert got == _brute_overlaps(rows)
    first, last = D("2019-01-05"), D("2019-02-05")
    daily = {r["stat_day"]: (r["versions"], r["businesses"])
             for r in daily_open_counts(df, first, last).collect()}
    assert daily == _brute_daily(rows, first, last)


@pytest.fixture(scope="module")
def replayed(spark, sf_small):
    return business_history_replay_job(spark, sf_small).cache()


def test_replay_laws(spark, sf_small, replayed):
    start = D("2019-03-01")
    created = replayed.where(F.col("dw_beg_date") >= start)
    pairs = {}
    for r in created.collect():
        pairs.setdefault(r["buid"], []).append((r["dw_beg_date"], r["dw_end_date"]))
    for ivs in pairs.values():
        assert sum(1 for _, e in ivs if e == OPEN) <= 1
        ivs.sort()
        assert all(a[1] <= b[0] for a, b in zip(ivs, ivs[1:]))
    kept = scd2_rewind(read_table(spark, sf_small, "biz_dim_hist"), start)
    # Versions that ended before the replay began are untouched by it.
    assert _rows(kept.where(F.col("dw_end_date") < start)) == _rows(replayed.where(F.col("dw_end_date") < start))


def test_replay_resumes_and_is_repeatable(spark, sf_small):
    hist = read_table(spark, sf_small, "biz_dim_hist")
    orders = read_table(spark, sf_small, "biz_order").select("etl_time", "buid", "order_price")
    his = read_table(spark, sf_small, "biz_order_his").select("etl_time", "buid")
    table = history_table(spark, new_work_dir(spark, "test_replay"))
    replay_history(spark, table, hist, orders, his, "20190301", "20190304")
    part = _rows(replay_history(spark, table, hist, orders, his, "20190301", "20190306"))
    full = history_table(spark, new_work_dir(spark, "test_replay_full"))
    assert _rows(replay_history(spark, full, hist, orders, his, "20190301", "20190306")) == part
    assert len(table.labels()) == 7
    # Replaying a day twice changes nothing: apply day 6 again on its own output.
    again = apply_day(table.read(), orders, his, "20190306")
    assert _rows(again) == part
    assert BIZ_DIM_HIST.fieldNames() == table.read().columns


def test_history_from_dimension(spark, sf_small):
    p = D("2019-03-13")
    out = business_history_from_dimension_job(spark, sf_small, "20190313")
    rewound = scd2_rewind(read_table(spark, sf_small, "biz_dim_hist"), p)
    # Everything that ended before the day is untouched; rewinding the result restores the rewound input.
    assert _rows(scd2_rewind(out, p)) == _rows(rewound)
    opened = out.where(F.col("dw_beg_date") == p)
    assert opened.groupBy("buid").count().where("count > 1").count() == 0
    # The day's snapshot is the dimension as of that day: later deliveries don't change it.
    inputs = dimension_inputs(spark, sf_small, upto="20190313")
    dim_keys = {r["buid"] for r in business_dimension(inputs).select("buid").collect()}
    open_keys = {r["buid"] for r in out.where(F.col("dw_end_date") == OPEN).select("buid").collect()}
    assert dim_keys == open_keys
    # Open versions of businesses missing from the dimension were closed on the day.
    stale = out.where((F.col("dw_end_date") == OPEN) & (F.col("dw_beg_date") < p)).select("buid").collect()
    assert {r["buid"] for r in stale} <= dim_keys


def test_day_step_equals_snapshot_then_apply(spark, odd_tables):
    hist = read_table(spark, odd_tables, "biz_dim_hist")
    orders = read_table(spark, odd_tables, "biz_order").select("etl_time", "buid", "order_price")
    his = read_table(spark, odd_tables, "biz_order_his").select("etl_time", "buid")
    fused, composed = hist, hist
    for label in ("20190301", "20190302", "20190303", "20190313"):
        p = date.fromisoformat(f"{label[:4]}-{label[4:6]}-{label[6:]}")
        fused = spark.createDataFrame(apply_day(fused, orders, his, label).collect(), fused.schema)
        rewound = scd2_rewind(composed, p)
        step = scd2_apply(rewound, business_snapshot(rewound, orders, his, label), ["buid"],
                          list(HISTORY_TRACKED), p)
        composed = spark.createDataFrame(step.collect(), composed.schema)
        assert _rows(fused) == _rows(composed)


def test_open_version_without_business_fails_the_day(spark, sf_small):
    orders, his = read_table(spark, sf_small, "biz_order"), read_table(spark, sf_small, "biz_order_his")
    history = spark.createDataFrame(
        [(None, "c", None, None, None, None, None, date(2019, 1, 1), date(9999, 12, 31))], BIZ_DIM_HIST)
    with pytest.raises(Exception, match="unique and non-NULL"):
        apply_day(history, orders, his, "20190313").collect()
