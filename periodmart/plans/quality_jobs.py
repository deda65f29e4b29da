"""Delivery and data-quality reports over the raw tables, and table profiles.
Each job is a function of (spark, data_dir).

Every report aggregates before it joins or ranks (per id and period, per item
code, per business), so a hot key is reduced on the map side and the shuffles
carry one row per group.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from periodmart.functions.periods import period_date
from periodmart.functions.scalars import ne_value, pad_item_code
from periodmart.session import read_table
from periodmart.sources.schemas import BIZ_ORDER
from periodmart.sources.storage import SnapshotTable

SIDE_TABLES = ("industry_extra", "site_info", "site_info_del", "work_job", "work_job_del")
PROFILED_TABLES = ("biz_order", "biz_order_his", "city_code", "item_price", "industry_extra",
                   "site_info", "site_info_del", "work_job", "work_job_del", "order_attr",
                   "landing_files", "biz_dim_hist")


def _orders(spark, data_dir):
    return read_table(spark, data_dir, "biz_order")


def order_duplicate_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw order rows delivered more than once, equal in every column (NULL equal
    to NULL): one row per group with its number of copies."""
    orders = _orders(spark, data_dir)
    groups = orders.groupBy(*orders.columns).agg(F.count(F.lit(1)).alias("copies"))
    return groups.where(F.col("copies") > 1).select("id", "etl_time", "copies")


def late_order_rows_job(spark: SparkSession, data_dir: str, min_days: int = 2) -> DataFrame:
    """Raw rows delivered ``min_days`` or more days after the day of their change."""
    late = F.datediff(period_date("etl_time"), F.to_date("update_time"))
    rows = _orders(spark, data_dir).where(F.col("update_time").isNotNull())
    return (rows.select("id", "etl_time", "update_time", late.cast("int").alias("late_days"))
            .where(F.col("late_days") >= min_days))


def stale_order_deliveries_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose newest delivery carries an older update time than an earlier
    delivery (the keyed load lets the newest delivery win regardless)."""
    per_period = _orders(spark, data_dir).groupBy("id", "etl_time").agg(F.max("update_time").alias("u"))
    w = Window.partitionBy("id")
    marked = per_period.withColumn("last_period", F.max("etl_time").over(w))
    per_id = marked.groupBy("id", "last_period").agg(
        F.max(F.when(F.col("etl_time") == F.col("last_period"), F.col("u"))).alias("last_update"),
        F.max(F.when(F.col("etl_time") < F.col("last_period"), F.col("u"))).alias("prior_update"))
    return per_id.where(F.col("last_update") < F.col("prior_update"))


def null_key_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per period: all rows, rows with a NULL business id and rows with ''."""
    return _orders(spark, data_dir).groupBy("etl_time").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(F.col("buid").isNull()).alias("null_buid"),
        F.count_if(F.col("buid") == "").alias("empty_buid"))


def unmatched_item_codes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item codes that find no list price even after padding to four levels."""
    codes = (_orders(spark, data_dir).where(F.col("sale_item_code").isNotNull())
             .groupBy("sale_item_code").agg(F.count(F.lit(1)).alias("order_rows"))
             .withColumn("padded_code", pad_item_code("sale_item_code")))
    prices = read_table(spark, data_dir, "item_price").select("sale_item_code")
    missing = codes.join(prices, codes["padded_code"] == prices["sale_item_code"], "left_anti")
    return missing.select("sale_item_code", "padded_code", "order_rows")


def orphan_business_refs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Business ids in the side tables that no order carries."""
    known = _orders(spark, data_dir).select("buid").where(F.col("buid").isNotNull()).distinct()
    parts = []
    for name in SIDE_TABLES:
        side = read_table(spark, data_dir, name).where(ne_value("buid", ""))
        counts = side.groupBy("buid").agg(F.count(F.lit(1)).alias("row_count"))
        parts.append(counts.join(known, "buid", "left_anti")
                     .select(F.lit(name).alias("table_name"), "buid", "row_count"))
    return reduce(DataFrame.unionByName, parts)


def period_delivery_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per period: rows, distinct orders, orders new in that period and orders
    delivered before."""
    per_id = _orders(spark, data_dir).groupBy("etl_time", "id").agg(F.count(F.lit(1)).alias("n"))
    first = F.min("etl_time").over(Window.partitionBy("id"))
    marked = per_id.withColumn("is_new", (F.col("etl_time") == first).cast("int"))
    return marked.groupBy("etl_time").agg(
        F.sum("n").cast("bigint").alias("row_count"),
        F.count(F.lit(1)).alias("orders"),
        F.sum("is_new").cast("bigint").alias("new_orders"),
        F.sum(1 - F.col("is_new")).cast("bigint").alias("redelivered_orders"))


def daily_distinct_business_approx_job(spark: SparkSession, data_dir: str,
                                       rsd: float = 0.01) -> DataFrame:
    """Estimated distinct business ids per period (HyperLogLog++, relative
    standard deviation ``rsd``); mergeable partial sketches, no exact distinct."""
    buid = F.when(ne_value("buid", ""), F.col("buid"))
    return _orders(spark, data_dir).groupBy("etl_time").agg(
        F.approx_count_distinct(buid, rsd).cast("double").alias("approx_businesses"))


def order_price_quantiles_approx_job(spark: SparkSession, data_dir: str,
                                     accuracy: int = 1000) -> DataFrame:
    """Estimated median and 90th percentile order price per period (rank error
    at most 1/``accuracy`` of the group), always an actual price."""
    rows = _orders(spark, data_dir).where(F.col("order_price").isNotNull())
    q = F.percentile_approx("order_price", [0.5, 0.9], accuracy)
    return rows.groupBy("etl_time").agg(q.alias("q")).select(
        "etl_time", F.col("q")[0].cast("int").alias("p50"), F.col("q")[1].cast("int").alias("p90"))


def _stored_bytes(spark: SparkSession, path: str) -> int:
    fs, p = SnapshotTable(spark, path)._fs(path)
    return int(fs.getContentSummary(p).getLength())


def table_profile_job(spark: SparkSession, data_dir: str,
                      tables: tuple[str, ...] = PROFILED_TABLES) -> DataFrame:
    """Row count, column count, column names and stored bytes of every table.

    The row counts are one Spark job over all tables; names, columns and byte
    sizes are metadata read on the driver.
    """
    parts = []
    for name in tables:
        df = read_table(spark, data_dir, name)
        path = f"{data_dir.rstrip('/')}/{name}.parquet"
        parts.append(df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count",
            F.lit(len(df.columns)).alias("column_count"),
            F.lit(",".join(df.columns)).alias("column_names"),
            F.lit(_stored_bytes(spark, path)).cast("bigint").alias("byte_size")))
    return reduce(DataFrame.unionByName, parts)


# Cross-check SQL (DuckDB dialect) for the exact reports above.
ORDER_DUPLICATE_ROWS_SQL = (
    "select id, etl_time, count(*) copies from biz_order group by "
    + ", ".join(f.name for f in BIZ_ORDER.fields) + " having count(*) > 1")
LATE_ORDER_ROWS_SQL = """
select id, etl_time, update_time, late_days from (
  select id, etl_time, update_time, date_diff('day', cast(update_time as date), strptime(etl_time, '%Y%m%d')::date)::integer late_days
  from biz_order where update_time is not null) where late_days >= 2
"""
STALE_ORDER_DELIVERIES_SQL = """
with p as (select id, etl_time, max(update_time) u from biz_order group by id, etl_time),
l as (select id, max(etl_time) last_period from p group by id)
select l.id, l.last_period, max(case when p.etl_time = l.last_period then p.u end) last_update,
  max(case when p.etl_time < l.last_period then p.u end) prior_update
from l join p on p.id = l.id group by l.id, l.last_period
having max(case when p.etl_time = l.last_period then p.u end) < max(case when p.etl_time < l.last_period then p.u end)
"""
NULL_KEY_ROWS_SQL = """
select etl_time, count(*) row_count, count(*) filter (where buid is null) null_buid,
  count(*) filter (where buid = '') empty_buid from biz_order group by etl_time
"""
UNMATCHED_ITEM_CODES_SQL = """
select sale_item_code, padded_code, order_rows from (
  select sale_item_code, count(*) order_rows,
    case when length(sale_item_code) - length(replace(sale_item_code, '-', '')) = 1 then sale_item_code || '-1-1'
         when length(sale_item_code) - length(replace(sale_item_code, '-', '')) = 2 then sale_item_code || '-1'
         else sale_item_code end padded_code
  from biz_order where sale_item_code is not null group by sale_item_code) c
where not exists (select 1 from item_price p where p.sale_item_code = c.padded_code)
"""
ORPHAN_BUSINESS_REFS_SQL = " union all ".join(
    f"select '{t}' table_name, buid, count(*) row_count from {t} where buid <> '' "
    f"and buid not in (select buid from biz_order where buid is not null) group by buid"
    for t in SIDE_TABLES)
PERIOD_DELIVERY_SUMMARY_SQL = """
with f as (select id, min(etl_time) first_period from biz_order group by id),
p as (select etl_time, id, count(*) n from biz_order group by etl_time, id)
select p.etl_time, sum(n)::bigint row_count, count(*) orders,
  count(*) filter (where p.etl_time = f.first_period) new_orders,
  count(*) filter (where p.etl_time > f.first_period) redelivered_orders
from p join f on f.id = p.id group by p.etl_time
"""
