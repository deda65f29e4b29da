"""Erase the contact data of businesses that ask for it, in the raw orders of all periods and
in every kept copy of the order table."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from periodmart.functions.scalars import ne_value
from periodmart.operators.relational import latest_delivery
from periodmart.plans.warehouse import Warehouse, backfill_periods, bootstrap_keyed, keyed_load
from periodmart.session import new_work_dir, read_table
from periodmart.sources.schemas import BIZ_ORDER, BIZ_ORDER_DWD
from periodmart.sources.storage import PeriodTable, SnapshotTable

CONTACT_COLUMNS = ("product_access_number", "bte_custname", "bte_telephone", "bte_custaddr", "cust_name", "bte_cust_name",
                   "bus_tel", "bill_tel", "company_addr", "cust_addr", "link_tel", "link_name", "remark", "lng", "lat")


def mark_requested(orders: DataFrame, requests: DataFrame, requested_ids: DataFrame) -> DataFrame:
    """``orders`` with ``__erase``: whether the row belongs to a business in ``requests``.

    Rows that name no business belong to one if their id is among ``requested_ids``. Rows that
    name another business never do. Each row takes part in one join only.
    """
    named = F.coalesce(ne_value("buid", ""), F.lit(False))
    by_business = orders.where(named).join(requests.withColumn("__erase", F.lit(True)), "buid", "left")
    by_id = orders.where(~named).join(requested_ids.withColumn("__erase", F.lit(True)), "id", "left")
    return by_business.unionByName(by_id).withColumn("__erase", F.coalesce("__erase", F.lit(False)))


def erased(orders: DataFrame, requests: DataFrame, requested_ids: DataFrame) -> DataFrame:
    """``orders`` without the contact data of the requested businesses."""
    marked = mark_requested(orders, requests, requested_ids)
    return marked.withColumns({c: F.when(~F.col("__erase"), F.col(c)) for c in CONTACT_COLUMNS}).select(*orders.columns)


def erase_contacts(raw: PeriodTable, copies: Sequence[SnapshotTable], requests: DataFrame) -> list[str]:
    """Erase the contact data of the businesses in ``requests`` (column ``buid``) for good.

    Of the raw table, only the periods that still hold such data are rewritten. Every label of
    ``copies`` gets a new snapshot, oldest first, and the one it replaces is deleted if it was
    written by the same object. Returns the paths of replaced snapshots from earlier runs: the
    caller must delete them, or the data stays readable there. Ids and businesses are not
    erased, so an interrupted run can be repeated, and a second one changes nothing.
    """
    requests = requests.where(ne_value("buid", "")).select("buid").distinct()
    orders = raw.read()
    ids = orders.join(requests, "buid", "left_semi").select("id").distinct()
    held = F.coalesce(*[F.col(c).cast("string") for c in CONTACT_COLUMNS]).isNotNull()
    open_periods = mark_requested(orders, requests, ids).where(F.col("__erase") & held).select(raw.period_col).distinct()
    periods = [r[0] for r in open_periods.collect()]
    if periods:
        raw.overwrite_periods(erased(orders.where(F.col(raw.period_col).isin(periods)), requests, ids), grouped=True)
    ids = raw.read().join(requests, "buid", "left_semi").select("id").distinct()
    left = []
    for copy in copies:
        copy.rewrite(lambda rows: erased(rows, requests, ids))
        left += copy.drop_superseded()
    return left


def contact_data_erasure_job(spark: SparkSession, data_dir: str, kept: Sequence[str] = ("20190315", "20190331")) -> DataFrame:
    """Load the orders and keep copies of the keyed order table as of ``kept``; then erase the
    contact data of every business that was disconnected. Returns the raw orders."""
    wh = Warehouse(spark, new_work_dir(spark, "contact_erasure"))
    raw, copies = wh.period_table("ods_biz_order", BIZ_ORDER), wh.snapshot_table("dwd", "biz_order", BIZ_ORDER_DWD)
    backfill_periods(raw, read_table(spark, data_dir, "biz_order"), stamp=False)
    kept = sorted(kept)
    for label in kept[:1]:
        bootstrap_keyed(copies, raw.read(), label)
    for before, label in pairwise(kept):  # later copies are stored as what was delivered since
        since = raw.read().where((F.col("etl_time") > before) & (F.col("etl_time") <= label))
        keyed_load(copies, latest_delivery(since), label)
    erase_contacts(raw, [copies], read_table(spark, data_dir, "biz_order_his"))
    return raw.read()


# Cross-check SQL (DuckDB dialect).
CONTACT_DATA_ERASURE_SQL = f"""
with q as (select distinct buid from biz_order_his where buid <> ''),
i as (select distinct id from biz_order where buid in (select buid from q)),
m as (select *, case when buid <> '' then buid in (select buid from q) else id in (select id from i) end gone from biz_order)
select * exclude (gone) replace ({", ".join(f"case when not gone then {c} end as {c}" for c in CONTACT_COLUMNS)}) from m
"""
