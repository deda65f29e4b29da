"""Type-2 business history jobs. Each job is a function of (spark, data_dir).

The history is a ``SnapshotTable``: every rewind or apply writes a new snapshot
labelled by its day and never overwrites the one it read. A replay writes one
snapshot per day, reads each day's input from the snapshot written the day
before (which also cuts the plan's lineage), and resumes after a stop at the
first day that has no snapshot yet.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from periodmart.functions.periods import day_labels, label_to_date, period_date, previous_day_label
from periodmart.functions.scalars import ne_value, open_end_date
from periodmart.operators.history import (collapse_runs, daily_movements, daily_open_counts, history_as_of, interval_problems,
                                          scd2_apply, scd2_rewind)
from periodmart.plans.dimension import business_dimension
from periodmart.plans.dimension_jobs import dimension_inputs
from periodmart.session import new_work_dir, read_table
from periodmart.sources.schemas import BIZ_DIM_HIST, HISTORY_TRACKED
from periodmart.sources.storage import SnapshotTable

KEY = "buid"


def history_table(spark: SparkSession, root: str) -> SnapshotTable:
    return SnapshotTable(spark, root, BIZ_DIM_HIST)


def business_snapshot(history: DataFrame, orders: DataFrame, deletions: DataFrame, label: str) -> DataFrame:
    """One row per business for the day ``label``: businesses with an open version
    in the (already rewound) history or an order row delivered that day, except
    businesses disconnected that day. Tracked values come from the open version
    with the latest start (ties broken by the values themselves, so the choice is
    repeatable); the order price is the day's largest non-NULL price when there
    is one.

    Open versions and the day's order rows are unioned and aggregated per
    business once: one shuffle, no join between the two.
    """
    versions = F.struct("dw_beg_date", *HISTORY_TRACKED)
    open_ = history.where(F.col("dw_end_date") == open_end_date()).select(
        KEY, versions.alias("__v"), F.lit(None).cast("int").alias("__price"))
    day = orders.where((F.col("etl_time") == label) & ne_value(KEY, "") & F.col(KEY).isNotNull()).select(
        KEY, F.lit(None).cast(open_.schema["__v"].dataType).alias("__v"),
        F.col("order_price").cast("int").alias("__price"))
    per_business = open_.unionByName(day).groupBy(KEY).agg(
        F.max("__v").alias("__v"), F.max("__price").alias("__price"))
    snap = per_business.select(KEY, *[
        (F.coalesce(F.col("__price"), F.col("__v.order_price")) if c == "order_price" else F.col(f"__v.{c}")).alias(c)
        for c in HISTORY_TRACKED])
    gone = deletions.where((F.col("etl_time") == label) & F.col(KEY).isNotNull()).select(KEY)
    return snap.join(gone, KEY, "left_anti")


def dimension_snapshot(dimension: DataFrame) -> DataFrame:
    """One row per business from the business dimension. Ranking ties can give a
    business several dimension rows; the greatest tracked values are taken, so
    the choice is repeatable and the history's unique-key rule holds."""
    return (dimension.where(F.col(KEY).isNotNull())
            .groupBy(KEY).agg(F.max(F.struct(*HISTORY_TRACKED)).alias("__v"))
            .select(KEY, *[F.col(f"__v.{c}").alias(c) for c in HISTORY_TRACKED]))


def apply_day(history: DataFrame, orders: DataFrame, deletions: DataFrame, label: str) -> DataFrame:
    """Rewind the history at the day, build the day's business snapshot (see
    :func:`business_snapshot`) and apply it (see ``scd2_apply``), in one pass.

    The day's order rows and disconnections are first reduced to one row per
    business (partly before their shuffle, so a business with very many orders
    costs little), then unioned with the open versions and windowed by business:
    the window yields the business's snapshot values (latest open version, day's
    largest price, not disconnected), each open version compares itself with
    them, and one row per business opens a new version when no open version is
    equal. Closed versions pass through untouched. An open version without a
    business id fails the job before anything is written.
    """
    p = label_to_date(label)
    day = F.lit(p.isoformat()).cast("date")
    cols = list(BIZ_DIM_HIST.fieldNames())
    rewound = scd2_rewind(history, p)
    is_open = F.coalesce(F.col("dw_end_date") == open_end_date(), F.lit(False))
    closed = rewound.where(~is_open)

    def of_day(df, price, ordered):
        return df.where((F.col("etl_time") == label) & F.col(KEY).isNotNull()).select(
            KEY, price.cast("int").alias("__price"), F.lit(ordered).alias("__ordered"), F.lit(not ordered).alias("__gone"))

    events = of_day(orders.where(ne_value(KEY, "")), F.col("order_price"), True).unionByName(
        of_day(deletions, F.lit(None), False))
    per_business = events.groupBy(KEY).agg(*[F.max(c).alias(c) for c in ("__price", "__ordered", "__gone")])
    versions = rewound.where(is_open).select(*cols, F.lit(True).alias("__version"))

    w = Window.partitionBy(KEY)
    first = Window.partitionBy(KEY).orderBy(F.lit(1))
    u = versions.unionByName(per_business.withColumn("__version", F.lit(False)), allowMissingColumns=True).select(
        *cols, "__version",
        F.max(F.when(F.col("__version"), F.struct("dw_beg_date", *HISTORY_TRACKED))).over(w).alias("__v"),
        F.max("__price").over(w).alias("__p"),
        F.coalesce(F.max("__gone").over(w), F.lit(False)).alias("__gone"),
        F.coalesce(F.max("__ordered").over(w), F.lit(False)).alias("__ordered"),
        F.row_number().over(first).alias("__rn"))
    exists = (F.col("__v").isNotNull() | F.col("__ordered")) & ~F.col("__gone")
    snap = {c: (F.coalesce(F.col("__p"), F.col("__v.order_price")) if c == "order_price" else F.col(f"__v.{c}"))
            for c in HISTORY_TRACKED}
    same = F.col("__version") & exists
    for c in HISTORY_TRACKED:
        same = same & F.col(c).eqNullSafe(snap[c])
    u = u.withColumn("__same", same).withColumn("__any_same", F.max(F.col("__same").cast("int")).over(w))

    ended = (F.when(F.col(KEY).isNull(), F.raise_error(F.lit("snapshot keys must be unique and non-NULL")))
             .when(F.col("__same"), F.col("dw_end_date")).otherwise(day))
    kept = F.when(F.col("__version"), F.struct(
        *[F.col(c) for c in cols if c != "dw_end_date"], ended.alias("dw_end_date")))
    opened = F.when((F.col("__rn") == 1) & exists & (F.col("__any_same") == 0), F.struct(
        F.col(KEY), *[snap[c].alias(c) for c in HISTORY_TRACKED],
        day.alias("dw_beg_date"), open_end_date().alias("dw_end_date")))
    out = (u.select(F.explode(F.array(kept, opened)).alias("__r")).where(F.col("__r").isNotNull())
           .select(*[F.col(f"__r.{c}").alias(c) for c in cols]))
    return closed.select(*cols).unionByName(out)


def replay_history(spark: SparkSession, table: SnapshotTable, initial: DataFrame, orders: DataFrame,
                   deletions: DataFrame, first: str, last: str) -> DataFrame:
    """Rebuild the history day by day from ``first`` to ``last``.

    The starting point is ``initial`` rewound at ``first`` (written once as the
    snapshot of the day before). Days that already have a snapshot are skipped,
    so a restarted replay resumes at the first day not applied.
    """
    base_label = previous_day_label(first)
    done = set(table.labels())
    if base_label not in done:
        table.write(scd2_rewind(initial, label_to_date(first)), base_label)
    for label in day_labels(first, last):
        if label in done:
            continue
        current = table.read(before=label)
        table.write(apply_day(current, orders, deletions, label), label)
    return table.read()


def business_history_rewind_job(spark: SparkSession, data_dir: str, period: date = date(2019, 3, 13)) -> DataFrame:
    """Rewind the stored history to the state before ``period`` and write it as a
    new snapshot; returns the rewound history."""
    hist = read_table(spark, data_dir, "biz_dim_hist")
    table = history_table(spark, new_work_dir(spark, "business_history"))
    path = table.write(scd2_rewind(hist, period), period.strftime("%Y%m%d"))
    return table.read_path(path)


def business_history_apply_job(spark: SparkSession, data_dir: str, label: str = "20190313") -> DataFrame:
    """Apply one day's business snapshot to the stored history (a new snapshot)."""
    hist = read_table(spark, data_dir, "biz_dim_hist")
    orders = read_table(spark, data_dir, "biz_order")
    deletions = read_table(spark, data_dir, "biz_order_his")
    table = history_table(spark, new_work_dir(spark, "business_history"))
    path = table.write(apply_day(hist, orders, deletions, label), label)
    return table.read_path(path)


def business_history_replay_job(spark: SparkSession, data_dir: str, first: str = "20190301",
                                last: str = "20190331") -> DataFrame:
    """Rebuild the history by applying every day's snapshot in order."""
    hist = read_table(spark, data_dir, "biz_dim_hist")
    orders = read_table(spark, data_dir, "biz_order").select("etl_time", "buid", "order_price")
    deletions = read_table(spark, data_dir, "biz_order_his").select("etl_time", "buid")
    table = history_table(spark, new_work_dir(spark, "business_history"))
    return replay_history(spark, table, hist, orders, deletions, first, last)


def business_history_from_dimension_job(spark: SparkSession, data_dir: str, label: str = "20190313") -> DataFrame:
    """Merge the business dimension built from the raw tables into the stored
    history for one day: rewind, close changed or vanished versions, open new
    ones (written as a new snapshot)."""
    hist = read_table(spark, data_dir, "biz_dim_hist")
    snap = dimension_snapshot(business_dimension(dimension_inputs(spark, data_dir, upto=label)))
    table = history_table(spark, new_work_dir(spark, "business_history"))
    path = table.write(scd2_apply(hist, snap, [KEY], HISTORY_TRACKED, label_to_date(label)), label)
    return table.read_path(path)


def history_as_of_job(spark: SparkSession, data_dir: str, day: date = date(2019, 3, 10)) -> DataFrame:
    """The history versions valid on ``day``."""
    return history_as_of(read_table(spark, data_dir, "biz_dim_hist"), day)


def history_daily_open_count_job(spark: SparkSession, data_dir: str, first: date = date(2019, 1, 1),
                                 last: date = date(2019, 3, 31)) -> DataFrame:
    """Versions and businesses valid on each day of a date range."""
    return daily_open_counts(read_table(spark, data_dir, "biz_dim_hist"), first, last)


def history_interval_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Businesses with several open, overlapping or empty versions."""
    return interval_problems(read_table(spark, data_dir, "biz_dim_hist"))


def order_status_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which status each order had from when to when, from its daily deliveries. A day's
    status is that of the order's latest update in the day's delivery."""
    orders = read_table(spark, data_dir, "biz_order")
    daily = orders.groupBy("id", "etl_time").agg(F.max(F.struct("update_time", "status"))["status"].alias("status"))
    daily = daily.withColumn("day", period_date("etl_time"))
    return collapse_runs(daily, ["id"], "day", ["status"])


def business_movement_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Businesses that joined, left, or changed to a dearer or cheaper package, per day."""
    return daily_movements(read_table(spark, data_dir, "biz_dim_hist"), "order_price")


# Cross-check SQL (DuckDB dialect).
ORDER_STATUS_HISTORY_SQL = """
with s as (select id, etl_time, status from biz_order qualify row_number() over (
    partition by id, etl_time order by update_time desc nulls last, status desc nulls last) = 1),
c as (select *, row_number() over w r, lag(status) over w p from s window w as (partition by id order by etl_time)),
v as (select *, sum(case when r = 1 or status is distinct from p then 1 else 0 end) over (partition by id order by etl_time) n from c),
g as (select id, any_value(status) status, strptime(min(etl_time), '%Y%m%d')::date dw_beg_date, count(*) deliveries, n from v group by id, n)
select id, status, dw_beg_date, coalesce(lead(dw_beg_date) over (partition by id order by n), date '9999-12-31') dw_end_date, deliveries from g
"""
BUSINESS_MOVEMENT_REPORT_SQL = """
with last as (select greatest(max(dw_beg_date), max(dw_end_date) filter (where dw_end_date < date '9999-12-31')) d from biz_dim_hist),
days as (select unnest(generate_series((select min(dw_beg_date) from biz_dim_hist), (select d from last), interval 1 day))::date as d),
s as (select buid, d, max(order_price) p from biz_dim_hist join days on dw_beg_date <= d and d < dw_end_date group by buid, d),
m as (select coalesce(a.d, b.d + 1) stat_day, b.buid is null joined, a.buid is null departed, a.p > b.p up, a.p < b.p down
  from s a full outer join s b on a.buid = b.buid and a.d = b.d + 1)
select stat_day, count(*) filter (where joined) joined, count(*) filter (where departed) departed,
  count(*) filter (where up) upgraded, count(*) filter (where down) downgraded
from m where stat_day <= (select d from last) and (joined or departed or up or down) group by stat_day
"""
BUSINESS_HISTORY_REWIND_SQL = """
select buid, city_name, industry_type, package_type, order_price, site_url, typt_hy_status, dw_beg_date,
  case when dw_end_date >= date '2019-03-13' then date '9999-12-31' else dw_end_date end dw_end_date
from biz_dim_hist where dw_beg_date < date '2019-03-13'
"""
BUSINESS_HISTORY_APPLY_SQL = """
with h as (
  select buid, city_name, industry_type, package_type, order_price, site_url, typt_hy_status, dw_beg_date,
    case when dw_end_date >= date '2019-03-13' then date '9999-12-31' else dw_end_date end dw_end_date
  from biz_dim_hist where dw_beg_date < date '2019-03-13'
), o as (select * from h where dw_end_date = date '9999-12-31'),
latest as (select buid, arg_max(struct_pack(city_name, industry_type, package_type, order_price, site_url, typt_hy_status),
    struct_pack(dw_beg_date, city_name, industry_type, package_type, order_price, site_url, typt_hy_status)) v
  from o group by buid),
prices as (select buid, max(order_price) p from biz_order where etl_time = '20190313' and buid <> '' group by buid),
s0 as (select coalesce(l.buid, p.buid) buid, l.v.city_name city_name, l.v.industry_type industry_type,
    l.v.package_type package_type, coalesce(p.p, l.v.order_price) order_price, l.v.site_url site_url,
    l.v.typt_hy_status typt_hy_status
  from latest l full outer join prices p on p.buid = l.buid),
s as (select * from s0 where buid not in (select buid from biz_order_his where etl_time = '20190313' and buid is not null))
select h.buid, h.city_name, h.industry_type, h.package_type, h.order_price, h.site_url, h.typt_hy_status, h.dw_beg_date,
  case when h.dw_end_date = date '9999-12-31' and not exists (select 1 from s where s.buid = h.buid
      and s.city_name is not distinct from h.city_name and s.industry_type is not distinct from h.industry_type
      and s.package_type is not distinct from h.package_type and s.order_price is not distinct from h.order_price
      and s.site_url is not distinct from h.site_url and s.typt_hy_status is not distinct from h.typt_hy_status)
    then date '2019-03-13' else h.dw_end_date end dw_end_date
from h
union all
select buid, city_name, industry_type, package_type, order_price, site_url, typt_hy_status, date '2019-03-13',
  date '9999-12-31'
from s where not exists (select 1 from o where o.buid = s.buid
      and s.city_name is not distinct from o.city_name and s.industry_type is not distinct from o.industry_type
      and s.package_type is not distinct from o.package_type and s.order_price is not distinct from o.order_price
      and s.site_url is not distinct from o.site_url and s.typt_hy_status is not distinct from o.typt_hy_status)
"""
HISTORY_AS_OF_SQL = """
select * from biz_dim_hist where dw_beg_date <= date '2019-03-10' and date '2019-03-10' < dw_end_date
"""
HISTORY_DAILY_OPEN_COUNT_SQL = """
select d::date stat_day, count(h.buid) versions, count(distinct h.buid) businesses
from generate_series(date '2019-01-01', date '2019-03-31', interval 1 day) t(d)
left join biz_dim_hist h on h.dw_beg_date <= d::date and d::date < h.dw_end_date group by d
"""
HISTORY_INTERVAL_CHECK_SQL = """
with r as (select row_number() over () rn, * from biz_dim_hist),
ov as (select a.buid, count(*) n from r a join r b on a.buid = b.buid and a.rn < b.rn
  and greatest(a.dw_beg_date, b.dw_beg_date) < least(a.dw_end_date, b.dw_end_date) group by a.buid),
c as (select buid, count(*) filter (where dw_end_date = date '9999-12-31') open_versions,
  count(*) filter (where dw_end_date <= dw_beg_date) empty_versions from biz_dim_hist group by buid)
select c.buid, c.open_versions, coalesce(ov.n, 0) "overlaps", c.empty_versions from c left join ov on ov.buid = c.buid
where c.open_versions > 1 or coalesce(ov.n, 0) > 0 or c.empty_versions > 0
"""
