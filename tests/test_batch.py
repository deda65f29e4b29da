"""The whole chain of one period: every step reports its table, and running the
same period again leaves every table as it was."""

from __future__ import annotations

from collections import Counter

from periodmart.plans.load_jobs import run_period
from periodmart.plans.warehouse import Warehouse
from periodmart.session import new_work_dir
from periodmart.sources.schemas import BIZ_DIM_HIST, BIZ_ORDER_HIS_DWD, BUSINESS_DIMENSION, PARTNER_ODS, STAT_MART


def _tables(wh: Warehouse, period: str):
    partner = wh.period_table("ods_partner_order", PARTNER_ODS).read()
    his = wh.period_table("dwd_biz_order_his", BIZ_ORDER_HIS_DWD).read()
    mart = wh.period_table("dm_order_stat", STAT_MART, "stat_time").read()
    orders = wh.snapshot_table("dwd", "biz_order").read()
    dim = wh.snapshot_table("dim", "business_staging", BUSINESS_DIMENSION).read()
    hist = wh.snapshot_table("dim", "business_history", BIZ_DIM_HIST).read()
    return {name: Counter(tuple(r) for r in df.collect())
            for name, df in [("partner", partner), ("his", his), ("mart", mart), ("orders", orders),
                             ("dim", dim), ("hist", hist)]}


def test_period_chain_is_repeatable(spark, sf_small):
    wh = Warehouse(spark, new_work_dir(spark, "test_batch"))
    summary = run_period(spark, wh, sf_small, "20190315").collect()
    assert [r["step"] for r in summary] == ["landing_load", "keyed_load", "keyless_load", "dimension",
                                            "history_apply", "mart_refresh"]
    assert all(r["row_count"] > 0 for r in summary)
    first = _tables(wh, "20190315")
    assert {row[-1] for row in first["mart"]} == {f"201903{d:02d}" for d in range(1, 32)}
    again = run_period(spark, wh, sf_small, "20190315").collect()
    assert [tuple(r) for r in again] == [tuple(r) for r in summary]
    assert _tables(wh, "20190315") == first
