"""Declared schemas of the warehouse tables."""

from __future__ import annotations

from pyspark.sql.types import (BinaryType, DateType, DoubleType, IntegerType, LongType,
                               StringType, StructField, StructType, TimestampNTZType)

S, I, L, D, TS, DT = StringType(), IntegerType(), LongType(), DoubleType(), TimestampNTZType(), DateType()


def _schema(*pairs) -> StructType:
    return StructType([StructField(n, t, True) for n, t in pairs])


# Raw order deliveries (ODS), in table column order.
BIZ_ORDER = _schema(
    ("id", L), ("buid", S), ("sms_id", S), ("edition", I), ("area_code", S), ("cooperator", S),
    ("order_price", I), ("sale_item_code", S), ("sps_orderid", S),
    ("create_time", TS), ("update_time", TS), ("recept_time", TS), ("construct_time", TS),
    ("audit_time", TS), ("complete_time", TS), ("complete", I), ("status", I),
    ("product_access_number", S), ("bte_custname", S), ("bte_telephone", S), ("bte_custaddr", S),
    ("cust_name", S), ("bte_cust_name", S), ("bus_tel", S), ("bill_tel", S), ("company_addr", S),
    ("cust_addr", S), ("link_tel", S), ("link_name", S), ("source", S), ("cust_id", S),
    ("crmcustid", S), ("recept_channel", S), ("case_id", S), ("remark", S), ("is_sentive", I),
    ("lng", D), ("lat", D), ("etl_time", S))

BIZ_ORDER_HIS = _schema(("id", L), ("buid", S), ("delete_time", TS), ("edition", I), ("etl_time", S))

# Detail (DWD) tables: the ODS columns followed by the soft-delete flag.
DELETE_FLAG = "record_is_delete"


def detail_schema(ods: StructType) -> StructType:
    return StructType(list(ods.fields) + [StructField(DELETE_FLAG, I, True)])


BIZ_ORDER_DWD = detail_schema(BIZ_ORDER)
BIZ_ORDER_HIS_DWD = detail_schema(BIZ_ORDER_HIS)

# The partner order feed: declared fields of one landed line, in order.
PARTNER_FEED = _schema(
    ("id", L), ("buid", S), ("sms_id", S), ("edition", I), ("area_code", S), ("cooperator", S),
    ("order_price", I), ("sale_item_code", S), ("sps_orderid", S), ("create_time", TS),
    ("update_time", TS), ("complete_time", TS), ("status", I), ("remark", S))
PARTNER_ODS = StructType(list(PARTNER_FEED.fields) + [StructField("etl_time", S, True)])

# Type-2 history of the business dimension.
HISTORY_TRACKED = ("city_name", "industry_type", "package_type", "order_price", "site_url",
                   "typt_hy_status")
BIZ_DIM_HIST = _schema(
    ("buid", S), ("city_name", S), ("industry_type", S), ("package_type", S), ("order_price", I),
    ("site_url", S), ("typt_hy_status", I), ("dw_beg_date", DT), ("dw_end_date", DT))

# Daily order statistics mart.
STAT_MART = _schema(("area_code", S), ("order_rows", L), ("business_count", L), ("stat_time", S))

# The wide business dimension, in output column order.
BUSINESS_DIMENSION = _schema(
    ("buid", S), ("sms_id", S), ("version_type", I), ("area_code", S), ("city_name", S),
    ("partner_code", S), ("industry_type", S), ("industry_name", S), ("fix_industry_type", S),
    ("package_type", S), ("order_price", I), ("intersect_user", I), ("saas_product_type", S),
    ("product_access_number", S), ("bte_custname", S), ("bte_telephone", S), ("bte_custaddr", S),
    ("cust_name", S), ("bte_cust_name", S), ("bus_tel", S), ("bill_tel", S), ("company_addr", S),
    ("cust_addr", S), ("link_tel", S), ("link_name", S), ("site_url", S), ("lng", D), ("lat", D),
    ("source", S), ("is_sentive", I), ("cust_id", S), ("crmcustid", S), ("recept_channel", S),
    ("complete", I), ("complete_time", TS), ("create_time", TS), ("status", I), ("case_id", S),
    ("audit_time", TS), ("delete_time", TS), ("remark", S), ("site_create_time", TS),
    ("site_audit_time", TS), ("site_status", I), ("typt_hy_status", I), ("order_type", I),
    ("site_case_id", S), ("second_status", I), ("staff_audit_time", TS), ("info_audit_status", I),
    ("info_audit_time", TS), ("del_time", TS), ("dw_end_date", DT))

# A file listing as Spark's binaryFile source produces it.
LANDING_FILES = _schema(("path", S), ("modification_time", TS), ("length", L))
LANDED_CONTENT = StructType([*LANDING_FILES.fields, StructField("content", BinaryType(), True)])
