"""Jobs over the business dimension, each a function of (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from periodmart.plans.dimension import DimensionInputs, business_dimension
from periodmart.session import new_work_dir, read_table
from periodmart.sources.delimited import export_lines, write_lines
from periodmart.sources.schemas import BUSINESS_DIMENSION
from periodmart.sources.storage import SnapshotTable


def dimension_inputs(spark: SparkSession, data_dir: str, upto: str | None = None) -> DimensionInputs:
    """The dimension's inputs; with ``upto``, only what was delivered up to that period."""
    def t(name):
        table = read_table(spark, data_dir, name)
        return table if upto is None or "etl_time" not in table.columns else table.where(F.col("etl_time") <= upto)

    return DimensionInputs(
        orders=t("biz_order"), order_his=t("biz_order_his"), city=t("city_code"),
        item_price=t("item_price"), industry=t("industry_extra"), site_live=t("site_info"),
        site_archive=t("site_info_del"), work_live=t("work_job"), work_archive=t("work_job_del"),
        order_attrs=t("order_attr"))


def stage_dimension(spark: SparkSession, dimension: DataFrame, staging_root: str, label: str) -> DataFrame:
    """Replace the staging table's content with ``dimension`` (a new snapshot)
    and return the staged table as readers see it."""
    staging = SnapshotTable(spark, staging_root, BUSINESS_DIMENSION)
    path = staging.write(dimension, label)
    return staging.read_path(path)


def business_dimension_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the business dimension from the raw tables and write it to the
    dimension staging table; returns the staged rows."""
    dim = business_dimension(dimension_inputs(spark, data_dir))
    return stage_dimension(spark, dim, new_work_dir(spark, "dimension_staging"), "current")


def business_dimension_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the dimension as headerless \\x01-separated text lines and return
    the lines read back from the written folder."""
    dim = business_dimension(dimension_inputs(spark, data_dir))
    out = new_work_dir(spark, "dimension_export")
    write_lines(export_lines(dim), out)
    return spark.read.text(out, lineSep="\n").withColumnRenamed("value", "line")


def dimension_duplicate_keys_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Businesses with more than one dimension row (ranking ties or repeated
    lookup matches): the keys a type-2 merge must reject."""
    dim = business_dimension(dimension_inputs(spark, data_dir))
    return (dim.groupBy("buid").agg(F.count(F.lit(1)).alias("row_count"))
            .where(F.col("row_count") > 1))


# Cross-check SQL (DuckDB dialect) for the dimension, over the raw tables as views.
BUSINESS_DIMENSION_SQL = r"""
with dwd as (
  select * from (select *, rank() over (partition by id order by etl_time desc) r from biz_order) where r = 1
), live as (
  select *, list_max([create_time, update_time, recept_time, construct_time, audit_time, complete_time]) act
  from dwd where edition <> 0 and buid <> ''
), dele as (
  select buid, max(delete_time) dt from biz_order_his where edition <> 0 and buid is not null group by buid
), kept as (
  select l.* from live l where not exists (select 1 from dele d where d.buid = l.buid and l.act < d.dt)
), o as (
  select * from (
    select *, rank() over (partition by buid order by coalesce(epoch(date_trunc('second', complete_time)),
        epoch(timestamp '1970-01-01 00:00:01')) desc nulls last, id desc nulls last) r2 from kept) where r2 = 1
), ind as (
  select * from (select *, rank() over (partition by buid order by modify_time desc nulls last, id desc nulls last) r
    from industry_extra where industry_id <> '' and buid <> '') where r = 1
), site as (
  select * from (select *, rank() over (partition by buid order by modify_time desc nulls last, id desc nulls last,
      info_audit_status desc nulls last, del_time desc nulls last) r from (
    select id, buid, edition, modify_time, site_url, create_time, audit_time, status, order_type, case_id,
      second_status, staff_audit_time, info_audit_status, info_audit_time, null::timestamp del_time from site_info
    union all
    select id, buid, edition, modify_time, site_url, create_time, audit_time, status, order_type, case_id,
      second_status, staff_audit_time, null::integer, null::timestamp, del_time from site_info_del
  ) where edition <> 0) where r = 1
), work as (
  select * from (select *, rank() over (partition by buid order by modify_time desc nulls last, id desc nulls last,
      del_time desc nulls last) r from (
    select id, buid, status, modify_time, null::timestamp del_time from work_job
    union all select id, buid, status, modify_time, del_time from work_job_del) where buid <> '') where r = 1
), saas as (
  select * from (select *, rank() over (partition by order_id order by create_time desc nulls last, id desc nulls last) r
    from order_attr where attr_key = 'PM_HYSAAS') where r = 1
), j as (
  select o.*, ct.name city_name, p.sale_item_price lp, i.industry_id i_id, i.industry_name i_name,
    s.site_url s_url, s.create_time s_ct, s.audit_time s_at, s.status s_st, s.order_type s_ot, s.case_id s_ci,
    s.second_status s_ss, s.staff_audit_time s_sat, s.info_audit_status s_ias, s.info_audit_time s_iat,
    s.del_time s_dt, h.status h_st, sa.attr_value saas_v,
    case when o.order_price in (30, 58, 128, 238, 518) then o.order_price else coalesce(p.sale_item_price, 30) end rp
  from o
  left join city_code ct on ct.area_code = o.area_code
  left join item_price p on p.sale_item_code = (case
      when length(o.sale_item_code) - length(replace(o.sale_item_code, '-', '')) = 1 then o.sale_item_code || '-1-1'
      when length(o.sale_item_code) - length(replace(o.sale_item_code, '-', '')) = 2 then o.sale_item_code || '-1'
      else o.sale_item_code end)
  left join ind i on i.buid = o.buid
  left join site s on s.buid = o.buid
  left join work h on h.buid = o.buid
  left join saas sa on sa.order_id = o.sps_orderid
)
select buid, sms_id, case when edition = 0 then 0 else 1 end version_type, area_code, city_name,
  case when edition = 0 then 'ht' when length(cooperator) >= 20 then '' else lower(cooperator) end partner_code,
  coalesce(i_id, 'Z') industry_type, coalesce(i_name, '【Z】其他') industry_name,
  case when regexp_matches(coalesce(i_id, 'Z'), '^[A-Z]') then substr(coalesce(i_id, 'Z'), 1, 1) else 'Z' end fix_industry_type,
  case when rp < 100 then '0' || cast(rp as varchar) else cast(rp as varchar) end package_type,
  rp order_price, 0 intersect_user, saas_v saas_product_type,
  product_access_number, bte_custname, bte_telephone, bte_custaddr, cust_name, bte_cust_name, bus_tel, bill_tel,
  company_addr, cust_addr, link_tel, link_name, coalesce(s_url, '') site_url, lng, lat, source, is_sentive,
  cust_id, crmcustid, recept_channel, complete, complete_time, create_time, status, case_id, audit_time,
  null::timestamp delete_time, remark, s_ct site_create_time, s_at site_audit_time, s_st site_status,
  h_st typt_hy_status, s_ot order_type, s_ci site_case_id, s_ss second_status, s_sat staff_audit_time,
  s_ias info_audit_status, s_iat info_audit_time, s_dt del_time, date '9999-12-31' dw_end_date
from j
"""

# Cross-check SQL for the duplicate-key report, built on the dimension SQL.
DIMENSION_DUPLICATE_KEYS_SQL = (
    "select buid, count(*) row_count from (" + BUSINESS_DIMENSION_SQL + ") d group by buid having count(*) > 1")
