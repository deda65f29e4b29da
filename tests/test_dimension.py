"""Building blocks of the business dimension on small rows built here: the
tombstone rule, ranking ties and the live/archive tie-breaks."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from periodmart.operators.relational import exclude_tombstoned, latest_per_key
from periodmart.plans.dimension import latest_completed, latest_site, latest_work

T = datetime.fromisoformat
ORDER = "id bigint, buid string, create_time timestamp_ntz, complete_time timestamp_ntz"
HIS = "buid string, delete_time timestamp_ntz"


def _ids(df):
    return sorted(r["id"] for r in df.collect())


def test_tombstones(spark):
    orders = spark.createDataFrame([
        (1, "kept_no_deletion", T("2019-01-10 00:00:00"), None),
        (2, "dropped_later_deletion", T("2019-01-10 00:00:00"), None),
        (3, "kept_earlier_deletion", T("2019-01-10 00:00:00"), None),
        (4, "kept_equal_time", T("2019-01-10 00:00:00"), None),
        (5, "kept_no_activity", None, None),
        (6, None, T("2019-01-10 00:00:00"), None)], ORDER)
    his = spark.createDataFrame([
        ("dropped_later_deletion", T("2019-01-05 00:00:00")), ("dropped_later_deletion", T("2019-01-12 00:00:00")),
        ("kept_earlier_deletion", T("2019-01-05 00:00:00")), ("kept_equal_time", T("2019-01-10 00:00:00")),
        ("kept_no_activity", T("2019-01-12 00:00:00")), (None, T("2019-02-01 00:00:00")),
        ("kept_no_deletion", None)], HIS)
    kept = exclude_tombstoned(orders, his, "buid", ["create_time", "complete_time"], "delete_time")
    assert _ids(kept) == [1, 3, 4, 5, 6]


def test_latest_completed_ties(spark):
    orders = spark.createDataFrame([
        (1, "a", None, T("2019-01-01 10:00:00.900")), (2, "a", None, T("2019-01-01 10:00:00.100")),
        (1, "b", None, T("2019-01-01 00:00:00")), (2, "b", None, None),
        (7, "c", None, None), (7, "c", None, None)], ORDER)
    top = latest_completed(orders)
    got = sorted((r["buid"], r["id"]) for r in top.collect())
    # Seconds tie, so the larger id wins; a real time beats a missing one; repeats both stay.
    assert got == [("a", 2), ("b", 1), ("c", 7), ("c", 7)]


def test_rank_keeps_full_ties_and_sorts_nulls_last(spark):
    df = spark.createDataFrame([("k", 1, 5), ("k", 1, 5), ("k", None, 9), ("j", None, 1)], "key string, t int, id int")
    got = sorted((r["key"], r["t"], r["id"]) for r in latest_per_key(df, "key", ["t", "id"]).collect())
    assert got == [("j", None, 1), ("k", 1, 5), ("k", 1, 5)]


SITE = ("id bigint, buid string, sms_id string, edition int, modify_time timestamp_ntz, site_url string, "
        "create_time timestamp_ntz, audit_time timestamp_ntz, status int, order_type int, case_id string, "
        "second_status int, staff_audit_time timestamp_ntz")


def _site(spark, rows, extra):
    return spark.createDataFrame(rows, SITE + ", " + extra)


def test_live_and_archive_tie_breaks(spark):
    t = T("2019-03-01 00:00:00")
    row = (1, "b", None, 1, t, "live.example", None, None, 1, 1, None, 1, None)
    live_audited = _site(spark, [row + (1, None)], "info_audit_status int, info_audit_time timestamp_ntz")
    live_plain = _site(spark, [row + (None, None)], "info_audit_status int, info_audit_time timestamp_ntz")
    archived = _site(spark, [(1, "b", None, 1, t, "old.example", None, None, 1, 1, None, 1, None, t)],
                     "del_time timestamp_ntz")
    # A live row with an audit status wins; otherwise the archived row with a deletion time wins.
    assert [r["archived"] for r in latest_site(live_audited, archived).collect()] == [False]
    assert [r["archived"] for r in latest_site(live_plain, archived).collect()] == [True]
    work_live = spark.createDataFrame([(1, "b", None, 2, t)], "id bigint, buid string, sms_id string, status int, modify_time timestamp_ntz")
    work_arch = spark.createDataFrame([(1, "b", None, 3, t, t)],
                                      "id bigint, buid string, sms_id string, status int, modify_time timestamp_ntz, del_time timestamp_ntz")
    top = latest_work(work_live, work_arch).collect()
    assert [(r["archived"], r["status"]) for r in top] == [(True, 3)]
    # Trial-edition sites never count.
    trial = live_audited.withColumn("edition", F.lit(0))
    assert latest_site(trial, archived.where(F.lit(False))).count() == 0
