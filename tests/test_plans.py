"""Physical plan shape: pruning, pre-shuffle limits, no pairing joins, no Python."""

from __future__ import annotations

import re

import pytest

from periodmart.plans import dimension_jobs, history_jobs, load_jobs, order_jobs, quality_jobs
from periodmart.plans.dimension import business_dimension
from periodmart.plans.warehouse import Warehouse, backfill_periods
from periodmart.session import new_work_dir, read_table
from periodmart.sources.schemas import BIZ_ORDER

PAIRING = ("CartesianProduct", "BroadcastNestedLoopJoin")
PYTHON = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_rank_one_is_limited_before_the_shuffle(spark, sf_small):
    plan = _plan(order_jobs.latest_completed_order_job(spark, sf_small))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_period_scan_prunes_partitions(spark, sf_small):
    table = Warehouse(spark, new_work_dir(spark, "test_plan_scan")).period_table("ods", BIZ_ORDER)
    backfill_periods(table, read_table(spark, sf_small, "biz_order"), stamp=False)
    plan = _plan(table.scan_period("20190315"))
    assert "PartitionFilters: [isnotnull(etl_time" in plan and "(etl_time#" in plan


def test_dimension_plan(spark, sf_small):
    dim = business_dimension(dimension_jobs.dimension_inputs(spark, sf_small))
    dim.count()
    plan = _plan(dim)
    assert not any(p in plan for p in PAIRING + PYTHON)
    assert "WindowGroupLimit" in plan
    # Only the columns the dimension needs are read from the raw orders.
    assert "ReadSchema: struct<id:bigint,buid:string,sms_id:string" in plan


def test_orders_of_one_business_are_spread(spark, sf_small):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for job in (order_jobs.orders_not_tombstoned_job, order_jobs.business_reactivation_job):
            plan = _plan(job(spark, sf_small))
            assert re.search(r"hashpartitioning\(buid#\d+, __part#\d+", plan), plan
        orders, deletions = read_table(spark, sf_small, "biz_order"), read_table(spark, sf_small, "biz_order_his")
        day = history_jobs.apply_day(read_table(spark, sf_small, "biz_dim_hist"), orders, deletions, "20190313")
        assert "partial_max(__price" in _plan(day)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


@pytest.mark.parametrize("job", [
    quality_jobs.period_delivery_summary_job, quality_jobs.orphan_business_refs_job,
    history_jobs.history_interval_check_job, history_jobs.history_daily_open_count_job,
    order_jobs.work_orders_all_done_job, order_jobs.business_reactivation_job,
    load_jobs.landing_line_check_job, dimension_jobs.dimension_duplicate_keys_job,
])
def test_no_pairing_joins_or_python(spark, sf_small, job):
    plan = _plan(job(spark, sf_small))
    assert not any(p in plan for p in PAIRING + PYTHON), plan
