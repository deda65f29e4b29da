"""Order-level jobs: the building blocks of the dimension exposed one by one, and
summaries over the keyed order view. Each job is a function of (spark, data_dir).

"Keyed orders" are the raw deliveries at their order id's greatest period
(repeats kept); "live" orders are keyed orders that are not the trial edition and
have a non-empty business id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from periodmart.functions.periods import month_label, shift_period
from periodmart.functions.scalars import (DEFAULT_INDUSTRY_NAME, DEFAULT_INDUSTRY_TYPE,
                                          TIME_COLUMNS, category_letter, last_activity, ne_value,
                                          package_label, pad_item_code, partner_code, resolve_price,
                                          version_flag, with_default)
from periodmart.operators.relational import (groups_all_match, latest_delivery, latest_per_key,
                                             live_orders, live_rows, max_per_key, spread_join, top_k, union_all)
from periodmart.plans.dimension import (SITE_COLUMNS, current_orders, latest_completed, latest_industry,
                                        latest_product_line, latest_site, latest_work)
from periodmart.session import read_table


def _orders(spark, data_dir):
    return read_table(spark, data_dir, "biz_order")


def live_keyed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return live_orders(latest_delivery(_orders(spark, data_dir)))


def live_order_filter_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order rows that count as live: edition <> 0 and a non-empty business id."""
    return live_orders(_orders(spark, data_dir))


def last_deletion_per_business_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each business's last disconnection time and number of disconnections
    (edition <> 0; NULL and '' are groups of their own)."""
    his = live_rows(read_table(spark, data_dir, "biz_order_his"), nonzero=["edition"])
    return his.groupBy("buid").agg(F.max("delete_time").alias("delete_time"),
                                   F.count(F.lit(1)).alias("deletions"))


def orders_not_tombstoned_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live keyed orders whose business was not disconnected after the order's
    last activity."""
    kept = current_orders(_orders(spark, data_dir), read_table(spark, data_dir, "biz_order_his"))
    return kept.select("id", "buid", "etl_time", last_activity(*TIME_COLUMNS).alias("last_activity"))


def latest_completed_order_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each business's most recently completed live order (ties kept)."""
    top = latest_completed(live_keyed_orders(spark, data_dir))
    return top.select("buid", "id", "complete_time", "etl_time")


def latest_industry_per_business_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each business's newest industry tag (ties kept)."""
    top = latest_industry(read_table(spark, data_dir, "industry_extra"))
    return top.select("buid", "id", "industry_id", "industry_name", "modify_time")


def latest_site_across_archive_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each business's current web site over live and archived rows together."""
    top = latest_site(read_table(spark, data_dir, "site_info"), read_table(spark, data_dir, "site_info_del"))
    return top.select("buid", "id", "archived", "site_url", "modify_time", "info_audit_status", "del_time")


def latest_work_status_across_archive_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each business's current work-order status over live and archived rows."""
    top = latest_work(read_table(spark, data_dir, "work_job"), read_table(spark, data_dir, "work_job_del"))
    return top.select("buid", "id", "archived", "status", "modify_time", "del_time")


def latest_saas_attribute_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyed orders with their newest product-line attribute (left join on the
    order's attribute id)."""
    attrs = latest_product_line(read_table(spark, data_dir, "order_attr")).select(
        F.col("order_id").alias("__oid"), F.col("id").alias("attr_id"),
        F.col("attr_value").alias("saas_product_type"), F.col("create_time").alias("attr_create_time"))
    orders = latest_delivery(_orders(spark, data_dir)).select("id", "sps_orderid")
    return (orders.join(attrs, orders["sps_orderid"] == attrs["__oid"], "left")
            .select("id", "sps_orderid", "attr_id", "saas_product_type", "attr_create_time"))


def _with_list_price(spark, data_dir, orders: DataFrame) -> DataFrame:
    prices = read_table(spark, data_dir, "item_price").select(
        F.col("sale_item_code").alias("__code"), F.col("sale_item_price"))
    padded = orders.withColumn("padded_code", pad_item_code("sale_item_code"))
    return padded.join(prices, padded["padded_code"] == prices["__code"], "left").drop("__code")


def item_price_lookup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order row's list price, found by the item code padded to four levels."""
    joined = _with_list_price(spark, data_dir, _orders(spark, data_dir))
    return joined.select("id", "etl_time", "sale_item_code", "padded_code", "sale_item_price")


def city_lookup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order row with the city names of its area code."""
    cities = read_table(spark, data_dir, "city_code").select(
        F.col("area_code").alias("__ac"), F.col("name").alias("city_name"))
    orders = _orders(spark, data_dir)
    return (orders.join(cities, orders["area_code"] == cities["__ac"], "left")
            .select("id", "etl_time", "area_code", "city_name"))


def _priced(spark, data_dir, orders: DataFrame) -> DataFrame:
    joined = _with_list_price(spark, data_dir, orders).withColumnRenamed("sale_item_price", "list_price")
    resolved = resolve_price("order_price", "list_price")
    return joined.withColumn("resolved_price", resolved).withColumn("package_type", package_label(resolved))


def package_pricing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order row's resolved package price and label."""
    priced = _priced(spark, data_dir, _orders(spark, data_dir))
    return priced.select("id", "etl_time", "order_price", "list_price", "resolved_price", "package_type")


def partner_version_codes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order row's edition flag and sales partner code."""
    return _orders(spark, data_dir).select(
        "id", "etl_time", "edition", "cooperator",
        version_flag("edition").alias("version_type"),
        partner_code("edition", "cooperator").alias("partner_code"))


def industry_codes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Industry tags with defaults and the derived category letter."""
    ind = read_table(spark, data_dir, "industry_extra")
    industry_type = with_default("industry_id", DEFAULT_INDUSTRY_TYPE)
    return ind.select("id", "industry_id", industry_type.alias("industry_type"),
                      with_default("industry_name", DEFAULT_INDUSTRY_NAME).alias("industry_name"),
                      category_letter(industry_type).alias("fix_industry_type"))


def last_activity_time_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order row's last activity time over its six time columns."""
    return _orders(spark, data_dir).select("id", "etl_time", last_activity(*TIME_COLUMNS).alias("last_activity"))


def period_label_shift_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar arithmetic on every delivered period label."""
    periods = _orders(spark, data_dir).select("etl_time").distinct()
    month = month_label("etl_time")
    return periods.select("etl_time",
                          shift_period("etl_time", 1).alias("next_day"),
                          shift_period("etl_time", -1).alias("previous_day"),
                          month.alias("month_label"),
                          shift_period(month, 1, "M").alias("next_month"))


def site_union_all_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live and archived site rows as one bag, bound by column name."""
    live, arch = read_table(spark, data_dir, "site_info"), read_table(spark, data_dir, "site_info_del")
    return union_all(live, arch, columns=[c for c in SITE_COLUMNS] + ["etl_time"])


def site_live_archive_overlap_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archived sites still present in the live table (same id and business)."""
    live = read_table(spark, data_dir, "site_info").select(
        "id", "buid", F.col("modify_time").alias("live_modify_time"))
    arch = read_table(spark, data_dir, "site_info_del").select(
        F.col("id").alias("a_id"), F.col("buid").alias("a_buid"),
        F.col("modify_time").alias("archived_modify_time"), "del_time")
    j = live.join(arch, (live["id"] == arch["a_id"]) & (live["buid"] == arch["a_buid"]), "inner")
    return j.select("id", "buid", "live_modify_time", "archived_modify_time", "del_time")


def work_orders_all_done_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Businesses whose work orders are all finished (status 3), counting
    businesses without work orders as finished."""
    businesses = live_rows(_orders(spark, data_dir), nonempty=["buid"]).select("buid").distinct()
    work = read_table(spark, data_dir, "work_job")
    return groups_all_match(businesses, work, "buid", F.col("status") == 3,
                            count_name="work_orders", match_name="finished")


def period_row_count_job(spark: SparkSession, data_dir: str,
                         periods: tuple[str, ...] = ("20190315", "20190401")) -> DataFrame:
    """Live-edition order rows delivered in each requested period (0 when none)."""
    wanted = spark.createDataFrame([(p,) for p in periods], "etl_time string")
    counts = (live_rows(_orders(spark, data_dir), nonzero=["edition"])
              .where(F.col("etl_time").isin(*periods))
              .groupBy("etl_time").agg(F.count(F.lit(1)).alias("row_count")))
    return (wanted.join(counts, "etl_time", "left")
            .select("etl_time", F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count")))


def earliest_orders_top_k_job(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The first ``k`` order rows by creation time (NULL first), id and period."""
    order = [F.col("create_time").asc_nulls_first(), F.col("id").asc_nulls_first(),
             F.col("etl_time").asc_nulls_first()]
    return top_k(_orders(spark, data_dir), order, k).select("id", "buid", "create_time", "etl_time")


def business_reactivation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Businesses disconnected and active again afterwards: live keyed orders whose
    last activity is later than the business's last disconnection."""
    orders = live_keyed_orders(spark, data_dir).select(
        "id", "buid", last_activity(*TIME_COLUMNS).alias("act"))
    his = live_rows(read_table(spark, data_dir, "biz_order_his"), nonzero=["edition"])
    last = max_per_key(his.where(F.col("buid").isNotNull()), "buid", "delete_time", "last_delete_time")
    last = last.where(F.col("last_delete_time").isNotNull())
    back = spread_join(orders, last, "buid", "act", F.col("act") > F.col("last_delete_time"))
    return back.groupBy("buid", "last_delete_time").agg(
        F.count_distinct("id").alias("returned_orders"),
        F.max("act").alias("last_return"))


def city_order_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live keyed orders by city: distinct orders, distinct businesses, price total."""
    cities = read_table(spark, data_dir, "city_code").select(
        F.col("area_code").alias("__ac"), F.col("name").alias("city_name"))
    orders = live_keyed_orders(spark, data_dir)
    j = orders.join(cities, orders["area_code"] == cities["__ac"], "left")
    return j.groupBy("city_name").agg(
        F.count_distinct("id").alias("orders"), F.count_distinct("buid").alias("businesses"),
        F.sum(F.col("order_price").cast("bigint")).alias("price_total"))


def package_distribution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live keyed orders by resolved package label."""
    priced = _priced(spark, data_dir, live_keyed_orders(spark, data_dir))
    return priced.groupBy("package_type").agg(
        F.count(F.lit(1)).alias("row_count"), F.count_distinct("id").alias("orders"))


def daily_deletions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Business disconnections per calendar day."""
    his = live_rows(read_table(spark, data_dir, "biz_order_his"), nonzero=["edition"])
    his = his.where(F.col("delete_time").isNotNull())
    return his.groupBy(F.to_date("delete_time").alias("stat_day")).agg(
        F.count(F.lit(1)).alias("deletions"),
        F.count_distinct(F.when(ne_value("buid", ""), F.col("buid"))).alias("businesses"))


def order_attr_latest_all_keys_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest value of every attribute key of every order (ties kept)."""
    attrs = read_table(spark, data_dir, "order_attr").where(
        F.col("order_id").isNotNull() & F.col("attr_key").isNotNull())
    top = latest_per_key(attrs, ["order_id", "attr_key"], ["create_time", "id"])
    return top.select("order_id", "attr_key", "id", "attr_value", "create_time")


# Cross-check SQL (DuckDB dialect) for the jobs above, over the raw tables as views.
_DWD = "(select * from (select *, rank() over (partition by id order by etl_time desc) __r from biz_order) where __r = 1)"
_LIVE_DWD = f"(select * exclude (__r) from {_DWD} where edition <> 0 and buid <> '')"
_ACT = "list_max([create_time, update_time, recept_time, construct_time, audit_time, complete_time])"
_PAD = ("(case when length(sale_item_code) - length(replace(sale_item_code, '-', '')) = 1 then sale_item_code || '-1-1' "
        "when length(sale_item_code) - length(replace(sale_item_code, '-', '')) = 2 then sale_item_code || '-1' "
        "else sale_item_code end)")
_RESOLVED = "(case when o.order_price in (30, 58, 128, 238, 518) then o.order_price else coalesce(p.sale_item_price, 30) end)"

LIVE_ORDER_FILTER_SQL = "select * from biz_order where edition <> 0 and buid <> ''"
LAST_DELETION_PER_BUSINESS_SQL = ("select buid, max(delete_time) delete_time, count(*) deletions "
                                  "from biz_order_his where edition <> 0 group by buid")
ORDERS_NOT_TOMBSTONED_SQL = f"""
select o.id, o.buid, o.etl_time, {_ACT} last_activity from {_LIVE_DWD} o
where not exists (select 1 from biz_order_his h where h.buid = o.buid and h.edition <> 0 and h.delete_time > {_ACT})
"""
LATEST_COMPLETED_ORDER_SQL = f"""
select buid, id, complete_time, etl_time from (select *, rank() over (partition by buid order by
  coalesce(epoch(date_trunc('second', complete_time)), epoch(timestamp '1970-01-01 00:00:01')) desc, id desc nulls last) r
  from {_LIVE_DWD}) where r = 1
"""
LATEST_INDUSTRY_PER_BUSINESS_SQL = """
select buid, id, industry_id, industry_name, modify_time from (select *, rank() over (partition by buid
  order by modify_time desc nulls last, id desc nulls last) r from industry_extra where industry_id <> '' and buid <> '') where r = 1
"""
LATEST_SITE_ACROSS_ARCHIVE_SQL = """
select buid, id, archived, site_url, modify_time, info_audit_status, del_time from (
  select *, rank() over (partition by buid order by modify_time desc nulls last, id desc nulls last,
    info_audit_status desc nulls last, del_time desc nulls last) r from (
    select id, buid, edition, site_url, modify_time, info_audit_status, null::timestamp del_time, false archived from site_info
    union all select id, buid, edition, site_url, modify_time, null::integer, del_time, true from site_info_del)
  where edition <> 0) where r = 1
"""
LATEST_WORK_STATUS_ACROSS_ARCHIVE_SQL = """
select buid, id, archived, status, modify_time, del_time from (
  select *, rank() over (partition by buid order by modify_time desc nulls last, id desc nulls last, del_time desc nulls last) r
  from (select id, buid, status, modify_time, null::timestamp del_time, false archived from work_job
        union all select id, buid, status, modify_time, del_time, true from work_job_del) where buid <> '') where r = 1
"""
LATEST_SAAS_ATTRIBUTE_SQL = f"""
select o.id, o.sps_orderid, a.id attr_id, a.attr_value saas_product_type, a.create_time attr_create_time
from {_DWD} o left join (select * from (select *, rank() over (partition by order_id order by create_time desc nulls last,
  id desc nulls last) r from order_attr where attr_key = 'PM_HYSAAS') where r = 1) a on a.order_id = o.sps_orderid
"""
ITEM_PRICE_LOOKUP_SQL = f"""
select o.id, o.etl_time, o.sale_item_code, o.padded_code, p.sale_item_price
from (select *, {_PAD} padded_code from biz_order) o left join item_price p on p.sale_item_code = o.padded_code
"""
CITY_LOOKUP_SQL = """
select o.id, o.etl_time, o.area_code, c.name city_name from biz_order o left join city_code c on c.area_code = o.area_code
"""
PACKAGE_PRICING_SQL = f"""
select o.id, o.etl_time, o.order_price, p.sale_item_price list_price, {_RESOLVED} resolved_price,
  case when {_RESOLVED} < 100 then '0' || cast({_RESOLVED} as varchar) else cast({_RESOLVED} as varchar) end package_type
from (select *, {_PAD} padded_code from biz_order) o left join item_price p on p.sale_item_code = o.padded_code
"""
PARTNER_VERSION_CODES_SQL = """
select id, etl_time, edition, cooperator, case when edition = 0 then 0 else 1 end version_type,
  case when edition = 0 then 'ht' when length(cooperator) >= 20 then '' else lower(cooperator) end partner_code
from biz_order
"""
INDUSTRY_CODES_SQL = """
select id, industry_id, coalesce(industry_id, 'Z') industry_type, coalesce(industry_name, '【Z】其他') industry_name,
  case when regexp_matches(coalesce(industry_id, 'Z'), '^[A-Z]') then substr(coalesce(industry_id, 'Z'), 1, 1) else 'Z' end fix_industry_type
from industry_extra
"""
LAST_ACTIVITY_TIME_SQL = f"select id, etl_time, {_ACT} last_activity from biz_order"
PERIOD_LABEL_SHIFT_SQL = """
select etl_time, strftime(d + interval 1 day, '%Y%m%d') next_day, strftime(d - interval 1 day, '%Y%m%d') previous_day,
  strftime(d, '%Y%m') month_label, strftime(date_trunc('month', d) + interval 1 month, '%Y%m') next_month
from (select distinct etl_time, strptime(etl_time, '%Y%m%d')::date d from biz_order)
"""
SITE_UNION_ALL_SQL = """
select id, buid, sms_id, edition, modify_time, site_url, create_time, audit_time, status, order_type, case_id,
  second_status, staff_audit_time, info_audit_status, info_audit_time, null::timestamp del_time, etl_time from site_info
union all
select id, buid, sms_id, edition, modify_time, site_url, create_time, audit_time, status, order_type, case_id,
  second_status, staff_audit_time, null::integer, null::timestamp, del_time, etl_time from site_info_del
"""
SITE_LIVE_ARCHIVE_OVERLAP_SQL = """
select l.id, l.buid, l.modify_time live_modify_time, a.modify_time archived_modify_time, a.del_time
from site_info l join site_info_del a on a.id = l.id and a.buid = l.buid
"""
WORK_ORDERS_ALL_DONE_SQL = """
select b.buid, count(w.id) work_orders, count(case when w.status = 3 then 1 end) finished
from (select distinct buid from biz_order where buid <> '') b left join work_job w on w.buid = b.buid
group by b.buid having count(w.id) = count(case when w.status = 3 then 1 end)
"""
PERIOD_ROW_COUNT_SQL = """
select p.etl_time, count(o.id) row_count from (values ('20190315'), ('20190401')) p(etl_time)
left join biz_order o on o.etl_time = p.etl_time and o.edition <> 0 group by p.etl_time
"""
EARLIEST_ORDERS_TOP_K_SQL = """
select id, buid, create_time, etl_time from biz_order
order by create_time asc nulls first, id asc nulls first, etl_time asc nulls first limit 10
"""
BUSINESS_REACTIVATION_SQL = f"""
with o as (select id, buid, {_ACT} act from {_LIVE_DWD}),
d as (select buid, max(delete_time) last_delete_time from biz_order_his where edition <> 0 and buid is not null
      group by buid having max(delete_time) is not null)
select o.buid, d.last_delete_time, count(distinct o.id) returned_orders, max(o.act) last_return
from o join d on d.buid = o.buid where o.act > d.last_delete_time group by o.buid, d.last_delete_time
"""
CITY_ORDER_SUMMARY_SQL = f"""
select c.name city_name, count(distinct o.id) orders, count(distinct o.buid) businesses, sum(o.order_price)::bigint price_total
from {_LIVE_DWD} o left join city_code c on c.area_code = o.area_code group by c.name
"""
PACKAGE_DISTRIBUTION_SQL = f"""
select package_type, count(*) row_count, count(distinct id) orders from (
  select o.id, case when {_RESOLVED} < 100 then '0' || cast({_RESOLVED} as varchar) else cast({_RESOLVED} as varchar) end package_type
  from (select *, {_PAD} padded_code from {_LIVE_DWD}) o left join item_price p on p.sale_item_code = o.padded_code)
group by package_type
"""
DAILY_DELETIONS_SQL = """
select cast(delete_time as date) stat_day, count(*) deletions, count(distinct case when buid <> '' then buid end) businesses
from biz_order_his where edition <> 0 and delete_time is not null group by 1
"""
ORDER_ATTR_LATEST_ALL_KEYS_SQL = """
select order_id, attr_key, id, attr_value, create_time from (select *, rank() over (partition by order_id, attr_key
  order by create_time desc nulls last, id desc nulls last) r from order_attr where order_id is not null and attr_key is not null) where r = 1
"""
