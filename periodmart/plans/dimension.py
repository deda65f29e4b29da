"""The wide business dimension: one row per business's latest undeleted order,
enriched with city, item list price, industry, web site, work-order status and
product line.

Plan shape: the keyed order view (rank per order id), the tombstone anti join and
the per-business ranking are one lazy plan. The three business-keyed side tables
are ranked per business and joined on the same key, so they reuse the hash
partitioning left by the order ranking. The two fixed lookups are small enough
for the planner's size-checked broadcast; the product-line attribute is joined
last on its own key.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from periodmart.functions.scalars import (TIME_COLUMNS, category_letter, ne_value, whole_seconds,
                                          open_end_date, package_label, pad_item_code, partner_code,
                                          resolve_price, typed_null, version_flag, with_default,
                                          DEFAULT_INDUSTRY_NAME, DEFAULT_INDUSTRY_TYPE)
from periodmart.operators.relational import (exclude_tombstoned, latest_delivery, latest_per_key,
                                             live_orders, union_all)
from periodmart.sources.schemas import BUSINESS_DIMENSION

# Attribute key of the product line in the order attribute table.
PRODUCT_LINE_KEY = "PM_HYSAAS"

SITE_COLUMNS = ("id", "buid", "sms_id", "edition", "modify_time", "site_url", "create_time",
                "audit_time", "status", "order_type", "case_id", "second_status",
                "staff_audit_time", "info_audit_status", "info_audit_time", "del_time")
WORK_COLUMNS = ("id", "buid", "sms_id", "status", "modify_time", "del_time")


@dataclass
class DimensionInputs:
    """The ten inputs: raw order deliveries and the deletion log, two fixed
    lookups, and the business side tables."""
    orders: DataFrame
    order_his: DataFrame
    city: DataFrame
    item_price: DataFrame
    industry: DataFrame
    site_live: DataFrame
    site_archive: DataFrame
    work_live: DataFrame
    work_archive: DataFrame
    order_attrs: DataFrame


def current_orders(orders: DataFrame, order_his: DataFrame) -> DataFrame:
    """Live keyed orders of businesses not disconnected after the order's last
    activity."""
    live = live_orders(latest_delivery(orders))
    deletions = order_his.where(ne_value("edition", 0))
    return exclude_tombstoned(live, deletions, "buid", TIME_COLUMNS, "delete_time")


def latest_completed(orders: DataFrame) -> DataFrame:
    """Each business's top orders by completion time in whole seconds (missing
    time = the floor time), then id; ties kept."""
    return latest_per_key(orders, "buid", [whole_seconds("complete_time"), F.col("id")])


def latest_industry(industry: DataFrame) -> DataFrame:
    tags = industry.where(ne_value("industry_id", "") & ne_value("buid", ""))
    return latest_per_key(tags, "buid", ["modify_time", "id"])


def site_rows(site_live: DataFrame, site_archive: DataFrame) -> DataFrame:
    """Live and archived sites as one bag; ``archived`` marks archive rows."""
    live = site_live.withColumn("archived", F.lit(False))
    arch = site_archive.withColumn("archived", F.lit(True))
    return union_all(live, arch, columns=list(SITE_COLUMNS) + ["archived"])


def latest_site(site_live: DataFrame, site_archive: DataFrame) -> DataFrame:
    """Each business's current site across live and archived rows (edition <> 0)."""
    rows = site_rows(site_live, site_archive).where(ne_value("edition", 0))
    return latest_per_key(rows, "buid", ["modify_time", "id", "info_audit_status", "del_time"])


def latest_work(work_live: DataFrame, work_archive: DataFrame) -> DataFrame:
    """Each business's current work order across live and archived rows."""
    live = work_live.withColumn("archived", F.lit(False))
    arch = work_archive.withColumn("archived", F.lit(True))
    rows = union_all(live, arch, columns=list(WORK_COLUMNS) + ["archived"]).where(ne_value("buid", ""))
    return latest_per_key(rows, "buid", ["modify_time", "id", "del_time"])


def latest_product_line(order_attrs: DataFrame, key: str = PRODUCT_LINE_KEY) -> DataFrame:
    """The newest product-line attribute rows per order (ties kept)."""
    return latest_per_key(order_attrs.where(F.col("attr_key") == key), "order_id", ["create_time", "id"])


def business_dimension(inp: DimensionInputs) -> DataFrame:
    """The 53-column business dimension (see the module docstring for the plan)."""
    o = latest_completed(current_orders(inp.orders, inp.order_his)).alias("o")

    ind = latest_industry(inp.industry).select(
        F.col("buid").alias("i_buid"), F.col("industry_id").alias("i_industry_id"),
        F.col("industry_name").alias("i_industry_name"))
    site = latest_site(inp.site_live, inp.site_archive).select(
        F.col("buid").alias("s_buid"), F.col("site_url").alias("s_site_url"),
        F.col("create_time").alias("site_create_time"), F.col("audit_time").alias("site_audit_time"),
        F.col("status").alias("site_status"), F.col("order_type").alias("s_order_type"),
        F.col("case_id").alias("site_case_id"), F.col("second_status").alias("s_second_status"),
        F.col("staff_audit_time").alias("s_staff_audit_time"),
        F.col("info_audit_status").alias("s_info_audit_status"),
        F.col("info_audit_time").alias("s_info_audit_time"), F.col("del_time").alias("s_del_time"))
    work = latest_work(inp.work_live, inp.work_archive).select(
        F.col("buid").alias("h_buid"), F.col("status").alias("typt_hy_status"))
    city = inp.city.select(F.col("area_code").alias("c_area_code"), F.col("name").alias("city_name"))
    price = inp.item_price.select(F.col("sale_item_code").alias("p_code"),
                                  F.col("sale_item_price").alias("list_price"))
    saas = latest_product_line(inp.order_attrs).select(
        F.col("order_id").alias("a_order_id"), F.col("attr_value").alias("saas_product_type"))

    j = (o.join(ind, o["buid"] == ind["i_buid"], "left")
         .join(site, o["buid"] == site["s_buid"], "left")
         .join(work, o["buid"] == work["h_buid"], "left")
         .join(city, o["area_code"] == city["c_area_code"], "left")
         .join(price, pad_item_code(o["sale_item_code"]) == price["p_code"], "left")
         .join(saas, o["sps_orderid"] == saas["a_order_id"], "left"))

    industry_type = with_default("i_industry_id", DEFAULT_INDUSTRY_TYPE)
    resolved = resolve_price(F.col("o.order_price"), F.col("list_price"))
    exprs = {
        "buid": F.col("o.buid"), "sms_id": F.col("o.sms_id"),
        "version_type": version_flag(F.col("o.edition")),
        "area_code": F.col("o.area_code"), "city_name": F.col("city_name"),
        "partner_code": partner_code(F.col("o.edition"), F.col("o.cooperator")),
        "industry_type": industry_type,
        "industry_name": with_default("i_industry_name", DEFAULT_INDUSTRY_NAME),
        "fix_industry_type": category_letter(industry_type),
        "package_type": package_label(resolved), "order_price": resolved,
        "intersect_user": F.lit(0), "saas_product_type": F.col("saas_product_type"),
        "site_url": with_default("s_site_url", ""),
        "delete_time": typed_null("timestamp_ntz"),
        "site_create_time": F.col("site_create_time"), "site_audit_time": F.col("site_audit_time"),
        "site_status": F.col("site_status"), "typt_hy_status": F.col("typt_hy_status"),
        "order_type": F.col("s_order_type"), "site_case_id": F.col("site_case_id"),
        "second_status": F.col("s_second_status"), "staff_audit_time": F.col("s_staff_audit_time"),
        "info_audit_status": F.col("s_info_audit_status"),
        "info_audit_time": F.col("s_info_audit_time"), "del_time": F.col("s_del_time"),
        "dw_end_date": open_end_date(),
    }
    cols = []
    for field in BUSINESS_DIMENSION.fields:
        expr = exprs.get(field.name, F.col(f"o.{field.name}"))
        cols.append(expr.cast(field.dataType).alias(field.name))
    return j.select(*cols)
