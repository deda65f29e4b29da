"""Load jobs: landing files to ODS, ODS to detail tables, period undo, mart
refresh, statement runs and the whole period chain. Each job is a function of
(spark, data_dir) that loads into a fresh warehouse folder under the session's
checkpoint root and returns the resulting table as readers see it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from periodmart.functions.periods import label_to_date, previous_day_label
from periodmart.operators.history import scd2_apply
from periodmart.operators.mart import daily_order_stats, refresh_mart
from periodmart.plans.dimension import business_dimension
from periodmart.plans.dimension_jobs import dimension_inputs
from periodmart.plans.history_jobs import KEY, dimension_snapshot
from periodmart.plans.warehouse import (Warehouse, append_period, backfill_periods, bootstrap_keyed,
                                        keyed_load, load_landing, replay_keyed, replay_periods, run_sql)
from periodmart.session import new_work_dir, read_table
from periodmart.sources.delimited import bad_fields, export_lines, parse_fields, raw_field, split_fields, typed_field, write_lines
from periodmart.sources.landing import (arrival_runs, folder_of, malformed_lines, period_of_file, ready_content,
                                        ready_data_files, split_lines)
from periodmart.sources.schemas import (BIZ_DIM_HIST, BIZ_ORDER, BIZ_ORDER_DWD, BIZ_ORDER_HIS_DWD,
                                        BUSINESS_DIMENSION, HISTORY_TRACKED, PARTNER_FEED, PARTNER_ODS, STAT_MART,
                                        detail_schema)

FIRST_PERIOD, LAST_PERIOD = "20190301", "20190331"


def _warehouse(spark: SparkSession, purpose: str) -> Warehouse:
    return Warehouse(spark, new_work_dir(spark, purpose))


def landing_ready_periods_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed data files that may be loaded because their check file exists."""
    return ready_data_files(read_table(spark, data_dir, "landing_files"))


def landing_line_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Malformed lines of ready data files, each with its reason."""
    listing = read_table(spark, data_dir, "landing_files")
    return malformed_lines(split_lines(ready_content(listing)))


def landing_load_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the partner feed per sender folder and period: ready data files
    and their bytes, their lines, the malformed lines among them, and the lines
    that would load without an order id. Line counts come from one pass of row
    expressions over the lines; ready files without lines count with 0 lines."""
    listing = read_table(spark, data_dir, "landing_files")
    files = ready_data_files(listing).groupBy("folder", "etl_time").agg(
        F.count(F.lit(1)).alias("files"), F.sum("data_length").alias("data_bytes"))
    fields = split_fields("line")
    malformed = (F.size(fields) != len(PARTNER_FEED.fields)) | bad_fields(fields, PARTNER_FEED)
    no_id = typed_field(raw_field(fields, 0), PARTNER_FEED["id"].dataType).isNull()
    lines = split_lines(ready_content(listing)).groupBy(
        folder_of("path").alias("folder"), period_of_file("path").alias("etl_time")).agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(malformed).alias("malformed_lines"),
        F.count_if(no_id).alias("lines_without_id"))
    out = files.join(lines, ["folder", "etl_time"], "left")
    return out.select("folder", "etl_time", "files", "data_bytes",
                      *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                        for c in ("lines", "malformed_lines", "lines_without_id")])


def landing_file_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every ready landed file into the raw partner-order table (one
    partition per ready period) and return the loaded table."""
    wh = _warehouse(spark, "landing_load")
    ods = wh.period_table("ods_partner_order", PARTNER_ODS)
    load_landing(ods, read_table(spark, data_dir, "landing_files"))
    return ods.read()


def order_dwd_upsert_job(spark: SparkSession, data_dir: str, period: str = "20190315") -> DataFrame:
    """Fold one period of raw orders into the keyed order table built from the
    earlier periods; returns the new snapshot."""
    ods = read_table(spark, data_dir, "biz_order")
    dwd = _warehouse(spark, "order_upsert").snapshot_table("dwd", "biz_order", detail_schema(ods.schema))
    bootstrap_keyed(dwd, ods, previous_day_label(period))
    path = keyed_load(dwd, ods.where(F.col("etl_time") == period), period)
    return dwd.read_path(path)


def order_dwd_replay_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the keyed order table by loading every period in order."""
    ods = read_table(spark, data_dir, "biz_order")
    dwd = _warehouse(spark, "order_replay").snapshot_table("dwd", "biz_order", detail_schema(ods.schema))
    return replay_keyed(dwd, ods, FIRST_PERIOD, LAST_PERIOD)


def same_attribute(old: DataFrame, new: DataFrame) -> Column:
    """Rows of the same order and attribute, whatever the key's case and outer spaces."""
    old_key, new_key = (F.lower(F.trim(rows["attr_key"])) for rows in (old, new))
    return (old["order_id"] == new["order_id"]) & (old_key == new_key)


def attribute_load_by_condition_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every period of order attributes in order; a row replaces earlier ones of the
    same order and attribute, as :func:`same_attribute` states it."""
    attributes = read_table(spark, data_dir, "order_attr")
    dwd = _warehouse(spark, "attribute_load").snapshot_table("dwd", "order_attr", detail_schema(attributes.schema))
    return replay_keyed(dwd, attributes, FIRST_PERIOD, LAST_PERIOD, same_attribute)


def partner_detail_by_second_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each landed partner file in the run of the second it was complete, and keep
    every business's rows of its last run."""
    wh = _warehouse(spark, "partner_by_second")
    listing = read_table(spark, data_dir, "landing_files")
    runs = arrival_runs(listing)
    lines = split_lines(ready_content(listing)).join(runs, "path")
    ods = wh.period_table("ods_partner_order", PARTNER_ODS)
    ods.overwrite_periods(parse_fields(lines, "line", PARTNER_FEED, keep=["etl_time"]))
    dwd = wh.snapshot_table("dwd", "partner_order", detail_schema(PARTNER_ODS))
    return replay_periods(dwd, ods.read(), [r[0] for r in runs.select("etl_time").distinct().collect()], ["buid"])


def order_his_dwd_append_job(spark: SparkSession, data_dir: str, reload: str = "20190315") -> DataFrame:
    """Load every period of the deletion log into the keyless detail table, then
    load one period again; returns the table (no period doubled)."""
    his = read_table(spark, data_dir, "biz_order_his")
    table = _warehouse(spark, "his_append").period_table("dwd_biz_order_his", BIZ_ORDER_HIS_DWD)
    backfill_periods(table, his)
    append_period(table, his.where(F.col("etl_time") == reload), reload)
    return table.read()


def period_delete_job(spark: SparkSession, data_dir: str, single: str = "20190310",
                      cutoff: str = "20190325") -> DataFrame:
    """Undo loaded periods of the keyless order table: one period, and every
    period from a cutoff on (whole partitions dropped)."""
    orders = read_table(spark, data_dir, "biz_order")
    table = _warehouse(spark, "period_delete").period_table("dwd_biz_order", BIZ_ORDER_DWD)
    backfill_periods(table, orders)
    table.drop_periods([single])
    table.drop_from(cutoff)
    return table.read()


def ods_period_scan_job(spark: SparkSession, data_dir: str, period: str = "20190315") -> DataFrame:
    """Load one period of the raw orders into the partitioned ODS table and read
    it there. The period filter reaches both scans; other periods are not read."""
    orders = read_table(spark, data_dir, "biz_order").where(F.col("etl_time") == period)
    table = _warehouse(spark, "ods_scan").period_table("ods_biz_order", BIZ_ORDER)
    backfill_periods(table, orders, stamp=False)
    return table.scan_period(period)


def ods_export_delimited_job(spark: SparkSession, data_dir: str, period: str = "20190315") -> DataFrame:
    """Dump one period of raw orders as \\x01-separated text with \\N for NULL;
    returns the written lines."""
    orders = read_table(spark, data_dir, "biz_order").where(F.col("etl_time") == period)
    out = new_work_dir(spark, "ods_export")
    write_lines(export_lines(orders), out)
    return spark.read.option("lineSep", "\n").text(out).withColumnRenamed("value", "line")


def stat_mart_refresh_job(spark: SparkSession, data_dir: str, period: str = "20190320") -> DataFrame:
    """Refresh the daily statistics mart from ``period`` on; earlier days stay as
    stored (built first from the same statistic for the days before)."""
    orders = read_table(spark, data_dir, "biz_order")
    stats = daily_order_stats(orders)
    mart = _warehouse(spark, "stat_mart").period_table("dm_order_stat", STAT_MART, "stat_time")
    mart.append(stats.where(F.col("stat_time") < period))
    refresh_mart(mart, stats, period)
    return mart.read().select("stat_time", "area_code", "order_rows", "business_count")


# Statements of the example statement run: the period's live rows, then their
# statistics per area code. ``:run_period`` is bound by the caller.
PERIOD_STATEMENTS = (
    ("period_orders",
     "SELECT * FROM {biz_order} WHERE etl_time = :run_period AND edition <> 0 AND buid <> ''"),
    (None,
     "SELECT :run_period AS stat_time, area_code, count(*) AS order_rows, "
     "count(DISTINCT buid) AS business_count FROM {period_orders} GROUP BY area_code"),
)


def period_sql_run_job(spark: SparkSession, data_dir: str, period: str = "20190315") -> DataFrame:
    """Run a list of warehouse statements in order with the period bound."""
    return run_sql(spark, PERIOD_STATEMENTS, {"run_period": period},
                   {"biz_order": read_table(spark, data_dir, "biz_order")})


def fail_on_gap(loaded: list[str], deliveries: DataFrame, period: str) -> None:
    """Fail, naming them, if periods were delivered since the newest loaded one before ``period``."""
    newest = max((label for label in loaded if label < period), default=None)
    if newest is not None:
        between = deliveries.where((F.col("etl_time") > newest) & (F.col("etl_time") < period))
        missed = sorted(r[0] for r in between.select("etl_time").distinct().collect())
        if missed:
            raise ValueError(f"load the periods {', '.join(missed)} before {period}")


def run_period(spark: SparkSession, wh: Warehouse, data_dir: str, period: str) -> DataFrame:
    """One period's whole chain, in dependency order:

    1. the period's ready landed partner files -> raw partner table;
    2. raw orders -> keyed order table, and the deletion log period -> keyless
       detail table (on a new warehouse both first take the earlier periods);
    3. the business dimension from the detail tables -> dimension staging;
    4. the dimension -> type-2 history for the period (one row per business:
       when ranking ties give a business several rows, the greatest tracked
       values are taken, so the merge's unique-key rule holds);
    5. daily statistics refreshed from the period on (a new mart also takes the days before).

    Returns one row per step with its target and row count.
    """
    inputs = dimension_inputs(spark, data_dir, upto=period)
    summary = []
    orders_dwd = wh.snapshot_table("dwd", "biz_order", detail_schema(inputs.orders.schema))
    landed = read_table(spark, data_dir, "landing_files")
    delivered = [inputs.orders, inputs.order_his, ready_data_files(landed)]
    fail_on_gap(orders_dwd.labels(), reduce(DataFrame.unionByName, [d.select("etl_time") for d in delivered]), period)

    partner = wh.period_table("ods_partner_order", PARTNER_ODS)
    loaded = load_landing(partner, landed, [period])
    summary.append(("landing_load", "ods_partner_order", partner.read().count()))

    if orders_dwd.latest(before=period) is None:
        bootstrap_keyed(orders_dwd, inputs.orders, previous_day_label(period))
    keyed_path = keyed_load(orders_dwd, inputs.orders.where(F.col("etl_time") == period), period)
    summary.append(("keyed_load", "dwd_biz_order", orders_dwd.read_path(keyed_path).count()))

    his_dwd = wh.period_table("dwd_biz_order_his", BIZ_ORDER_HIS_DWD)
    if not any(p < period for p in his_dwd.periods()):
        backfill_periods(his_dwd, inputs.order_his.where(F.col("etl_time") < period))
    append_period(his_dwd, inputs.order_his.where(F.col("etl_time") == period), period)
    summary.append(("keyless_load", "dwd_biz_order_his", his_dwd.scan_period(period).count()))

    inputs.orders = orders_dwd.read_path(keyed_path)
    inputs.order_his = his_dwd.read().where(F.col("etl_time") <= period)
    staging = wh.snapshot_table("dim", "business_staging", BUSINESS_DIMENSION)
    dim = staging.read_path(staging.write(business_dimension(inputs), period))
    summary.append(("dimension", "business_staging", dim.count()))

    history = wh.snapshot_table("dim", "business_history", BIZ_DIM_HIST)
    if history.latest(before=period) is None:
        history.write(read_table(spark, data_dir, "biz_dim_hist"), previous_day_label(period))
    applied = scd2_apply(history.read(before=period), dimension_snapshot(dim), [KEY], HISTORY_TRACKED,
                         label_to_date(period))
    hist_path = history.write(applied, period)
    summary.append(("history_apply", "business_history", history.read_path(hist_path).count()))
    merged = dim.where(F.col(KEY).isNotNull()).groupBy(KEY).count().where("count > 1").count()

    mart = wh.period_table("dm_order_stat", STAT_MART, "stat_time")
    stats = daily_order_stats(read_table(spark, data_dir, "biz_order"))
    if not mart.periods():
        mart.append(stats.where(F.col("stat_time") < period))
    refresh_mart(mart, stats, period)
    summary.append(("mart_refresh", "dm_order_stat", mart.read().count()))

    details = {"landing_load": ",".join(loaded), "history_apply": f"{merged} businesses had several dimension rows"}
    rows = [(period, step, target, int(n), details.get(step))
            for step, target, n in summary]
    return spark.createDataFrame(
        rows, "period string, step string, target string, row_count bigint, detail string")


def period_batch_run_job(spark: SparkSession, data_dir: str, period: str = "20190315") -> DataFrame:
    """Run one period's whole chain into a fresh warehouse; returns its step summary."""
    return run_period(spark, _warehouse(spark, "period_batch"), data_dir, period)


# Cross-check SQL (DuckDB dialect).
LANDING_READY_PERIODS_SQL = r"""
select regexp_extract(d.path, '^(.*)/[^/]*$', 1) folder,
  substr(regexp_extract(regexp_extract(d.path, '([^/]*)$', 1), '_([^_]*)$', 1), 1, 8) etl_time,
  d.path data_path, d.length data_length, c.length check_length
from landing_files d join landing_files c on c.path = substr(d.path, 1, length(d.path) - 4) || '.chk'
where d.path like '%.dat'
"""
KEYED_ORDERS_SQL = """
select * exclude (r), 0 record_is_delete from (select *, rank() over (partition by id order by etl_time desc) r from biz_order) where r = 1
"""
ORDER_DWD_UPSERT_SQL = """
with t as (select * exclude (r), 0 record_is_delete from (select *, rank() over (partition by id order by etl_time desc) r
  from biz_order where etl_time < '20190315') where r = 1),
d as (select *, 0 record_is_delete from biz_order where etl_time = '20190315')
select * from d union all select * from t where id not in (select id from d)
"""
ORDER_HIS_DWD_APPEND_SQL = "select *, 0 record_is_delete from biz_order_his"
PERIOD_DELETE_SQL = """
select *, 0 record_is_delete from biz_order where not (etl_time = '20190310') and not (etl_time >= '20190325')
"""
ODS_PERIOD_SCAN_SQL = "select * from biz_order where etl_time = '20190315'"
STAT_MART_REFRESH_SQL = """
select etl_time stat_time, area_code, count(*) order_rows, count(distinct case when buid <> '' then buid end) business_count
from biz_order group by etl_time, area_code
"""
LANDING_FILE_LOAD_SQL = r"""
with ready as (
  select d.path, d.content from landing_files d
  join landing_files c on c.path = substr(d.path, 1, length(d.path) - 4) || '.chk' where d.path like '%.dat'),
pieces as (select path, string_split(decode(content), chr(10)) arr from ready),
lines as (select path, unnest(arr) line, generate_subscripts(arr, 1) i, len(arr) n from pieces),
kept as (select path, string_split(line, chr(1)) f from lines where not (i = n and line = '')),
raw as (select path, [case when x = '\N' then null else x end for x in f] f from kept),
typed as (select
  case when regexp_full_match(f[1], '-?[0-9]+') then try_cast(f[1] as bigint) end id, f[2] buid, f[3] sms_id,
  case when regexp_full_match(f[4], '-?[0-9]+') then try_cast(f[4] as integer) end edition, f[5] area_code,
  f[6] cooperator, case when regexp_full_match(f[7], '-?[0-9]+') then try_cast(f[7] as integer) end order_price,
  f[8] sale_item_code, f[9] sps_orderid,
  case when regexp_full_match(f[10], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') then try_strptime(f[10], '%Y-%m-%d %H:%M:%S') end create_time,
  case when regexp_full_match(f[11], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') then try_strptime(f[11], '%Y-%m-%d %H:%M:%S') end update_time,
  case when regexp_full_match(f[12], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') then try_strptime(f[12], '%Y-%m-%d %H:%M:%S') end complete_time,
  case when regexp_full_match(f[13], '-?[0-9]+') then try_cast(f[13] as integer) end status, f[14] remark,
  substr(regexp_extract(regexp_extract(path, '([^/]*)$', 1), '_([^_]*)$', 1), 1, 8) etl_time
  from raw)
select * from typed
"""
ATTRIBUTE_LOAD_BY_CONDITION_SQL = """
select *, 0 record_is_delete from order_attr a where not exists (select 1 from order_attr b where b.etl_time > a.etl_time
  and b.order_id = a.order_id and lower(trim(b.attr_key, ' ')) = lower(trim(a.attr_key, ' ')))
"""
# The same lines, each with its file's run in place of the day in the file's name.
PARTNER_DETAIL_BY_SECOND_SQL = "with loaded as (" + LANDING_FILE_LOAD_SQL.replace(
    "select d.path,", "select strftime(greatest(d.modification_time, c.modification_time), '%Y%m%d%H%M%S') path,").replace(
    "substr(regexp_extract(regexp_extract(path, '([^/]*)$', 1), '_([^_]*)$', 1), 1, 8) etl_time", "path etl_time") + """)
select *, 0 record_is_delete from loaded where buid is null
union all select *, 0 from (select * from loaded where buid is not null qualify rank() over (partition by buid order by etl_time desc) = 1)
"""
LANDING_LOAD_SUMMARY_SQL = r"""
with files as (
  select d.path, d.length, d.content from landing_files d
  join landing_files c on c.path = substr(d.path, 1, length(d.path) - 4) || '.chk' where d.path like '%.dat'),
f as (select regexp_extract(path, '^(.*)/[^/]*$', 1) folder,
    substr(regexp_extract(regexp_extract(path, '([^/]*)$', 1), '_([^_]*)$', 1), 1, 8) etl_time, path, length, content from files),
pieces as (select folder, etl_time, string_split(decode(content), chr(10)) arr from f),
lines as (select folder, etl_time, unnest(arr) line, generate_subscripts(arr, 1) i, len(arr) n from pieces),
kept as (select folder, etl_time, string_split(line, chr(1)) x from lines where not (i = n and line = '')),
flags as (select folder, etl_time,
  len(x) <> 14
  or (x[1] <> '\N' and not regexp_full_match(x[1], '-?[0-9]+')) or (x[4] <> '\N' and not regexp_full_match(x[4], '-?[0-9]+'))
  or (x[7] <> '\N' and not regexp_full_match(x[7], '-?[0-9]+')) or (x[13] <> '\N' and not regexp_full_match(x[13], '-?[0-9]+'))
  or (x[10] <> '\N' and (not regexp_full_match(x[10], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') or try_strptime(x[10], '%Y-%m-%d %H:%M:%S') is null))
  or (x[11] <> '\N' and (not regexp_full_match(x[11], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') or try_strptime(x[11], '%Y-%m-%d %H:%M:%S') is null))
  or (x[12] <> '\N' and (not regexp_full_match(x[12], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') or try_strptime(x[12], '%Y-%m-%d %H:%M:%S') is null))
  as bad,
  x[1] = '\N' or not regexp_full_match(x[1], '-?[0-9]+') or try_cast(x[1] as bigint) is null as no_id
  from kept),
s as (select folder, etl_time, count(*) lines, count(*) filter (where coalesce(bad, false)) malformed_lines,
  count(*) filter (where coalesce(no_id, true)) lines_without_id from flags group by folder, etl_time),
fc as (select folder, etl_time, count(*) files, sum(length)::bigint data_bytes from f group by folder, etl_time)
select fc.folder, fc.etl_time, fc.files, fc.data_bytes, coalesce(s.lines, 0) lines,
  coalesce(s.malformed_lines, 0) malformed_lines, coalesce(s.lines_without_id, 0) lines_without_id
from fc left join s on s.folder = fc.folder and s.etl_time = fc.etl_time
"""
LANDING_LINE_CHECK_SQL = r"""
with files as (
  select d.path, d.content from landing_files d
  join landing_files c on c.path = substr(d.path, 1, length(d.path) - 4) || '.chk' where d.path like '%.dat'),
pieces as (select path, string_split(decode(content), chr(10)) arr from files),
lines as (select path, unnest(arr) line, generate_subscripts(arr, 1) i, len(arr) n from pieces),
kept as (select path, i::bigint line_no, string_split(line, chr(1)) x from lines where not (i = n and line = '')),
flags as (select path, line_no, len(x)::integer field_count,
  case when len(x) <> 14 then 'field_count'
  when (x[1] <> '\N' and not regexp_full_match(x[1], '-?[0-9]+')) or (x[4] <> '\N' and not regexp_full_match(x[4], '-?[0-9]+'))
    or (x[7] <> '\N' and not regexp_full_match(x[7], '-?[0-9]+')) or (x[13] <> '\N' and not regexp_full_match(x[13], '-?[0-9]+'))
    or (x[10] <> '\N' and (not regexp_full_match(x[10], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') or try_strptime(x[10], '%Y-%m-%d %H:%M:%S') is null))
    or (x[11] <> '\N' and (not regexp_full_match(x[11], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') or try_strptime(x[11], '%Y-%m-%d %H:%M:%S') is null))
    or (x[12] <> '\N' and (not regexp_full_match(x[12], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') or try_strptime(x[12], '%Y-%m-%d %H:%M:%S') is null))
    then 'bad_value' end reason
  from kept)
select path, line_no, field_count, reason from flags where reason is not null
"""
