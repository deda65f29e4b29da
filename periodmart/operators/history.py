"""Type-2 history (validity interval ``[dw_beg_date, dw_end_date)``, open versions
end on 9999-12-31): rewind, apply a snapshot, read as of a day, and checks.

The interval computations never pair rows: overlaps and daily counts come from
start/end events aggregated per key and date first, so a key with a huge number
of versions collapses to at most one row per distinct date before any window.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from periodmart.functions.scalars import OPEN_END, open_end_date
from periodmart.operators.loads import delete_where, update_where

BEG, END = "dw_beg_date", "dw_end_date"


def _date(d) -> Column:
    return F.lit(d.isoformat() if isinstance(d, date) else str(d)).cast("date")


def scd2_rewind(history: DataFrame, period, beg: str = BEG, end: str = END) -> DataFrame:
    """Undo everything from ``period`` on: drop versions beginning on or after it,
    and reopen versions ending on or after it. One pass over the history."""
    p = _date(period)
    kept = delete_where(history, F.col(beg) >= p)
    return update_where(kept, F.col(end) >= p, {end: open_end_date()})


def scd2_apply(history: DataFrame, snapshot: DataFrame, keys: Sequence[str],
               tracked: Sequence[str], period, beg: str = BEG, end: str = END,
               check: bool = True) -> DataFrame:
    """Apply one period's snapshot to a type-2 history.

    The history is rewound at ``period``; each open version whose key is missing
    from the snapshot, or whose tracked values differ from it (NULL equals NULL),
    ends on ``period``; each snapshot row without an equal open version opens a
    version ``[period, 9999-12-31)``. Other rows are unchanged.

    Plan: the open versions and the snapshot rows are unioned and windowed by key,
    one shuffle. The window hands each open version its key's snapshot values, so
    it knows whether to stay open, and tells the snapshot row whether an equal
    open version exists. Closed versions pass through without a shuffle. With
    ``check``, a NULL or repeated snapshot key fails the job while it runs
    (``raise_error``), before anything is written.
    """
    keys, tracked = list(keys), list(tracked)
    cols = list(history.columns)
    p = _date(period)
    rewound = scd2_rewind(history, period, beg, end)
    is_open = F.coalesce(F.col(end) == open_end_date(), F.lit(False))
    closed = rewound.where(~is_open)
    open_ = rewound.where(is_open).select(*cols, F.lit(False).alias("__snap"))
    snap = (snapshot.select(*keys, *tracked)
            .withColumn(beg, p).withColumn(end, open_end_date())
            .select(*cols, F.lit(True).alias("__snap")))

    w = Window.partitionBy(*keys)
    marked = open_.unionByName(snap).select(
        "*",
        F.sum(F.col("__snap").cast("int")).over(w).alias("__n_snap"),
        F.max(F.when(F.col("__snap"), F.struct(*tracked))).over(w).alias("__sv"))
    same = ~F.col("__snap") & (F.col("__n_snap") == 1)
    for c in tracked:
        same = same & F.col(c).eqNullSafe(F.col("__sv")[c])
    marked = marked.withColumn("__same", same).withColumn(
        "__any_same", F.max(F.col("__same").cast("int")).over(w))

    keep = (~F.col("__snap")) | (F.col("__any_same") == 0)
    if check:
        null_key = F.lit(False)
        for k in keys:
            null_key = null_key | F.col(k).isNull()
        bad = F.col("__snap") & (null_key | (F.col("__n_snap") > 1))
        keep = F.when(bad, F.raise_error(F.lit("snapshot keys must be unique and non-NULL"))).otherwise(keep)
    updated = (marked.where(keep)
               .withColumn(end, F.when(F.col("__snap") | F.col("__same"), F.col(end)).otherwise(p))
               .select(*cols))
    return closed.unionByName(updated)


def history_as_of(history: DataFrame, day, beg: str = BEG, end: str = END) -> DataFrame:
    """Versions valid on ``day``: ``beg <= day < end``."""
    d = _date(day)
    return history.where((F.col(beg) <= d) & (d < F.col(end)))


def _events(history: DataFrame, key: str, beg: str, end: str,
            first: Column | None = None, last_excl: Column | None = None) -> DataFrame:
    """+1 at each non-empty version's start and -1 at its end, summed per key and
    date. With a window, dates before it move to its first day and dates after
    it are dropped, which leaves every count inside the window unchanged."""
    nonempty = history.where(F.col(end) > F.col(beg))
    ev = nonempty.select(key, F.col(beg).alias("d"), F.lit(1).alias("delta")).unionByName(
        nonempty.select(key, F.col(end).alias("d"), F.lit(-1).alias("delta")))
    if first is not None:
        ev = ev.withColumn("d", F.greatest(F.col("d"), first)).where(F.col("d") < last_excl)
    return ev.groupBy(key, "d").agg(F.sum("delta").alias("delta"))


def daily_open_counts(history: DataFrame, first_day: date, last_day: date, key: str = "buid",
                      beg: str = BEG, end: str = END) -> DataFrame:
    """For every day in ``[first_day, last_day]``: ``versions`` valid that day and
    ``businesses``, the distinct keys among them (days without any give 0).

    Per key, a running sum over its distinct event dates gives its coverage; a key
    is counted from the date coverage becomes positive until it drops to zero.
    Both series are then prefix-summed over at most one row per day of the window.
    """
    first, last_excl = _date(first_day), F.date_add(_date(last_day), 1)
    ev = _events(history, key, beg, end, first, last_excl)
    w = Window.partitionBy(key).orderBy("d").rowsBetween(Window.unboundedPreceding, 0)
    cov = ev.withColumn("cov", F.sum("delta").over(w))
    cov = cov.withColumn("prev", F.col("cov") - F.col("delta"))
    key_delta = (F.when((F.col("prev") <= 0) & (F.col("cov") > 0), 1)
                 .when((F.col("prev") > 0) & (F.col("cov") <= 0), -1).otherwise(0))
    per_day = cov.groupBy("d").agg(F.sum("delta").alias("v"), F.sum(key_delta).alias("b"))
    days = (history.sparkSession.range(1)
            .select(F.explode(F.sequence(first, _date(last_day))).alias("d"))
            .withColumn("v", F.lit(0).cast("bigint")).withColumn("b", F.lit(0).cast("bigint")))
    series = days.unionByName(per_day).groupBy("d").agg(F.sum("v").alias("v"), F.sum("b").alias("b"))
    # At most one row per day of the window: a single ordered partition is bounded.
    running = Window.orderBy("d").rowsBetween(Window.unboundedPreceding, 0)
    out = series.select(F.col("d").alias("stat_day"),
                        F.sum("v").over(running).cast("bigint").alias("versions"),
                        F.sum("b").over(running).cast("bigint").alias("businesses"))
    return out


def interval_problems(history: DataFrame, key: str = "buid", beg: str = BEG,
                      end: str = END, open_end: str = OPEN_END) -> DataFrame:
    """Per key: ``open_versions`` (ending on the open date), ``overlaps`` (unordered
    pairs of versions sharing a day) and ``empty_versions`` (end <= begin); keys
    with any problem are returned.

    Overlapping pairs = all pairs of non-empty versions minus the disjoint ones,
    and a pair is disjoint when one ends on or before the other begins: for each
    start date, the number of versions already ended by then. Both come from
    per-date counts, never from pairing rows.
    """
    counts = history.groupBy(key).agg(
        F.count_if(F.col(end) == _date(open_end)).alias("open_versions"),
        F.count_if(F.col(end) <= F.col(beg)).alias("empty_versions"),
        F.count_if(F.col(end) > F.col(beg)).alias("nonempty"))
    nonempty = history.where(F.col(end) > F.col(beg))
    starts = nonempty.groupBy(key, F.col(beg).alias("d")).agg(F.count(F.lit(1)).alias("starts"))
    ends = nonempty.groupBy(key, F.col(end).alias("d")).agg(F.count(F.lit(1)).alias("ends"))
    per_date = (starts.withColumn("ends", F.lit(0).cast("bigint"))
                .unionByName(ends.withColumn("starts", F.lit(0).cast("bigint")))
                .groupBy(key, "d").agg(F.sum("starts").alias("starts"), F.sum("ends").alias("ends")))
    w = Window.partitionBy(key).orderBy("d").rowsBetween(Window.unboundedPreceding, 0)
    disjoint = (per_date.withColumn("ended", F.sum("ends").over(w))
                .groupBy(key).agg(F.sum(F.col("starts") * F.col("ended")).alias("disjoint")))
    out = counts.join(disjoint, key, "left").select(
        key,
        F.col("open_versions").cast("bigint").alias("open_versions"),
        (F.expr("nonempty * (nonempty - 1) div 2")
         - F.coalesce(F.col("disjoint"), F.lit(0))).cast("bigint").alias("overlaps"),
        F.col("empty_versions").cast("bigint").alias("empty_versions"))
    return out.where((F.col("open_versions") > 1) | (F.col("overlaps") > 0) | (F.col("empty_versions") > 0))


def collapse_runs(rows: DataFrame, keys: Sequence[str], day: str, tracked: Sequence[str], beg: str = BEG, end: str = END) -> DataFrame:
    """Versions from one row per key and day: successive days with equal tracked values
    (NULL equals NULL) form one, valid until the next begins; the last stays open.

    Columns: keys, tracked, ``beg``, ``end`` and ``deliveries``, the rows of the version.
    Days without a row neither end nor split a version; a value that returns later opens a
    new one. One shuffle by key.
    """
    in_order = Window.partitionBy(*keys).orderBy(day)
    before = F.lag(F.struct(*tracked)).over(in_order)
    numbered = rows.withColumn("__new", (~before.eqNullSafe(F.struct(*tracked))).cast("int")).withColumn(
        "__version", F.sum("__new").over(in_order))
    versions = numbered.groupBy(*keys, "__version").agg(
        *[F.first(c).alias(c) for c in tracked], F.min(day).alias(beg), F.count(F.lit(1)).alias("deliveries"))
    following = F.lead(beg).over(Window.partitionBy(*keys).orderBy("__version"))
    return versions.withColumn(end, F.coalesce(following, open_end_date())).select(*keys, *tracked, beg, end, "deliveries")


def daily_movements(history: DataFrame, value: str, key: str = "buid", beg: str = BEG, end: str = END) -> DataFrame:
    """Per day on which anything changed: keys that ``joined`` or ``departed``, and present
    keys whose greatest valid ``value`` rose (``upgraded``) or fell (``downgraded``).

    A key's versions are first reduced to one per pair of dates, so what is gathered per
    key is bounded by the calendar, not by its rows. Only days on which one of its versions
    begins or ends are compared with the day before.
    """
    spans = history.where(F.col(beg) < F.col(end)).groupBy(key, beg, end).agg(F.max(value).alias("__value"))
    spans = spans.groupBy(key).agg(F.collect_list(F.struct(F.col(beg).alias("b"), F.col(end).alias("e"), F.col("__value").alias("v"))).alias("__spans"))
    edges = F.array_union(F.transform("__spans", lambda s: s["b"]), F.transform("__spans", lambda s: s["e"]))
    days = spans.select("__spans", F.explode(edges).alias("stat_day")).where(F.col("stat_day") < open_end_date())

    def valid(day: Column) -> Column:
        return F.filter("__spans", lambda s: (s["b"] <= day) & (day < s["e"]))

    both = days.select("stat_day", valid(F.date_sub("stat_day", 1)).alias("was"), valid(F.col("stat_day")).alias("now"))
    was, now = F.size("was") > 0, F.size("now") > 0
    old, new = (F.array_max(F.transform(c, lambda s: s["v"])) for c in ("was", "now"))
    counts = both.groupBy("stat_day").agg(
        F.count_if(now & ~was).alias("joined"), F.count_if(was & ~now).alias("departed"),
        F.count_if(was & now & (new > old)).alias("upgraded"), F.count_if(was & now & (new < old)).alias("downgraded"))
    return counts.where("joined + departed + upgraded + downgraded > 0")
