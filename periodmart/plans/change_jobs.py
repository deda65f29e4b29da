"""Jobs on what changed from day to day, and the statistics cube. Each is a function of
(spark, data_dir)."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from periodmart.functions.periods import previous_day_label
from periodmart.operators.changes import field_changes, present_keys, rows_changed
from periodmart.operators.relational import live_orders
from periodmart.plans.dimension import PRODUCT_LINE_KEY, business_dimension
from periodmart.plans.dimension_jobs import BUSINESS_DIMENSION_SQL, dimension_inputs
from periodmart.session import read_table

CUBE_COLUMNS = ("city_name", "fix_industry_type", "package_type")


def business_dimension_delta_job(spark: SparkSession, data_dir: str, period: str = "20190315") -> DataFrame:
    """What the deliveries of ``period`` changed in the business dimension."""
    before, after = (business_dimension(dimension_inputs(spark, data_dir, upto=day))
                     for day in (previous_day_label(period), period))
    return rows_changed(before, after, "buid")


def order_change_log_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which field of which order changed in which delivery, from what to what."""
    return field_changes(read_table(spark, data_dir, "biz_order"), "id", "etl_time", "update_time")


def product_line_spans(orders: DataFrame, attributes: DataFrame) -> DataFrame:
    """From when to when each live order row stood in which product line:
    ``id, buid, saas_product_type, begin, end`` as period labels, ``end`` NULL while it lasts.

    A row lasts until its order is delivered again. Its line is the newest attribute among
    those delivered by then, so a row is split where a later delivery brings a newer one. The
    attributes of an order are first reduced to one per period.
    """
    deliveries = orders.select("id", "etl_time").distinct()
    following = F.lead("etl_time").over(Window.partitionBy("id").orderBy("etl_time"))
    rows = live_orders(orders).select("id", "etl_time", "buid", "sps_orderid").distinct().join(
        deliveries.withColumn("until", following), ["id", "etl_time"])
    newest = F.max(F.struct("create_time", "id", "attr_value")).alias("newest")
    lines = attributes.where(F.col("attr_key") == PRODUCT_LINE_KEY).groupBy("order_id", "etl_time").agg(newest)
    lines = lines.groupBy("order_id").agg(F.collect_list(F.struct("etl_time", "newest")).alias("lines"))
    rows = rows.join(lines, rows["sps_orderid"] == lines["order_id"], "left")
    within = F.filter("lines", lambda x: (x["etl_time"] > F.col("etl_time")) & (F.col("until").isNull() | (x["etl_time"] < F.col("until"))))
    starts = F.array_sort(F.concat(F.array("etl_time"), F.coalesce(F.transform(within, lambda x: x["etl_time"]), F.array().cast("array<string>"))))
    rows = rows.withColumn("starts", starts).select("*", F.posexplode("starts").alias("nth", "begin"))
    known = F.filter("lines", lambda x: x["etl_time"] <= F.col("begin"))
    return rows.select("id", "buid", F.array_max(F.transform(known, lambda x: x["newest"]))["attr_value"].alias("saas_product_type"),
                       "begin", F.coalesce(F.get("starts", F.col("nth") + 1), "until").alias("end"))


def product_line_by_day_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live orders and businesses in each product line at the end of every delivered day."""
    orders = read_table(spark, data_dir, "biz_order")
    periods = sorted(r[0] for r in orders.select("etl_time").distinct().collect())
    spans = product_line_spans(orders, read_table(spark, data_dir, "order_attr"))
    counts = present_keys(spans, "saas_product_type", {"orders": F.col("id"), "businesses": F.col("buid")}, periods)
    return counts.withColumnRenamed("period", "stat_time")


def business_stat_cube(dimension: DataFrame) -> DataFrame:
    """Businesses and their package revenue for every choice of ``CUBE_COLUMNS``.

    A business counts once in each group, with its greatest price there, however many rows
    it has. Rows are reduced per business and finest group before they are repeated for the
    eight choices.
    """
    columns = list(CUBE_COLUMNS)
    finest = dimension.groupBy("buid", *columns).agg(F.max("order_price").alias("price"))
    choices = [[c for i, c in enumerate(columns) if mask >> i & 1] for mask in range(1 << len(columns))]
    grouped_by = F.concat_ws(",", *[F.when(F.grouping(c) == 0, F.lit(c)) for c in columns])
    per_business = finest.groupingSets([["buid", *chosen] for chosen in choices], "buid", *columns).agg(
        grouped_by.alias("grouped_by"), F.max("price").alias("price"))
    return per_business.groupBy("grouped_by", *columns).agg(
        F.count("buid").alias("businesses"), F.sum("price").alias("price_total"))


def business_stat_cube_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The statistics cube of the current business dimension."""
    return business_stat_cube(business_dimension(dimension_inputs(spark, data_dir)))


# Cross-check SQL (DuckDB dialect).
def _dimension_sql(period: str) -> str:
    """The dimension SQL over what was delivered up to ``period``."""
    delivered = r"\b(biz_order|biz_order_his|industry_extra|site_info|site_info_del|work_job|work_job_del|order_attr)\b"
    return re.sub(delivered, rf"(select * from \1 where etl_time <= '{period}')", BUSINESS_DIMENSION_SQL)


BUSINESS_DIMENSION_DELTA_SQL = f"""
with a as ({_dimension_sql("20190314")}), b as ({_dimension_sql("20190315")}),
differs as (select buid from (select * from a except all select * from b) union select buid from (select * from b except all select * from a))
select case when buid in (select buid from a) then 'changed' else 'added' end change, b.* from b where buid in (select buid from differs)
union all by name select distinct 'removed' change, buid from a where buid not in (select buid from b)
"""
_LOGGED = ("buid sms_id edition area_code cooperator order_price sale_item_code sps_orderid create_time recept_time construct_time "
           "audit_time complete_time complete status product_access_number bte_custname bte_telephone bte_custaddr cust_name "
           "bte_cust_name bus_tel bill_tel company_addr cust_addr link_tel link_name source cust_id crmcustid recept_channel "
           "case_id remark is_sentive lng lat").split()
_TIMES = {"create_time", "recept_time", "construct_time", "audit_time", "complete_time"}


def _as_text(column: str) -> str:
    return f"regexp_replace({column}::varchar, '(\\.[0-9]*?)0+$', '\\1')" if column in _TIMES else f"{column}::varchar"


ORDER_CHANGE_LOG_SQL = f"""
with t as (select * from biz_order qualify rank() over (partition by id, etl_time order by update_time desc nulls last) = 1),
d as (select id, etl_time, {", ".join(f"max({c}) {c}" for c in _LOGGED)} from t group by id, etl_time),
""" + ",\n".join(f"c_{c} as (select id, etl_time, '{c}' column_name, lag({_as_text(c)}) over w old_value, {_as_text(c)} new_value, "
                 f"row_number() over w n from d window w as (partition by id order by etl_time))" for c in _LOGGED) + """
select * exclude (n) from (""" + " union all ".join(f"select * from c_{c}" for c in _LOGGED) + """)
where n > 1 and old_value is distinct from new_value
"""
PRODUCT_LINE_BY_DAY_SQL = """
with days as (select distinct etl_time stat_time from biz_order),
o as (select stat_time, b.* from days join biz_order b on b.etl_time <= stat_time
  qualify rank() over (partition by stat_time, id order by etl_time desc) = 1),
a as (select stat_time, order_id, attr_value from days join order_attr t on t.etl_time <= stat_time where attr_key = 'PM_HYSAAS'
  qualify row_number() over (partition by stat_time, order_id order by create_time desc nulls last, id desc nulls last, attr_value desc nulls last) = 1)
select o.stat_time, attr_value saas_product_type, count(distinct id) orders, count(distinct buid) businesses
from o left join a on a.stat_time = o.stat_time and order_id = sps_orderid where edition <> 0 and buid <> '' group by all
"""
BUSINESS_STAT_CUBE_SQL = f"""
with d as ({BUSINESS_DIMENSION_SQL}),
g as (select concat_ws(',', case when grouping(city_name) = 0 then 'city_name' end,
    case when grouping(fix_industry_type) = 0 then 'fix_industry_type' end, case when grouping(package_type) = 0 then 'package_type' end) grouped_by,
  city_name, fix_industry_type, package_type, buid, max(order_price) price from d group by buid, cube (city_name, fix_industry_type, package_type))
select grouped_by, city_name, fix_industry_type, package_type, count(*) businesses, sum(price)::bigint price_total from g group by all
"""
