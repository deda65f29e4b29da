"""The warehouse layout and its load procedures.

A ``Warehouse`` lives under one shared root folder:

- ``<root>/db``: a catalog database holding the period-partitioned tables (raw
  ODS tables, keyless detail tables, the statistics mart);
- ``<root>/dwd/<table>``: keyed detail tables as snapshot tables;
- ``<root>/dim/<table>``: dimension staging and type-2 history snapshots.

Loads are repeatable: a partition load replaces its partition, and a snapshot
load builds on the newest snapshot of an earlier period and writes a new one, so
running the same period again gives the same table and a failed load leaves the
previous snapshot as the readable one.
"""

from __future__ import annotations

import re
import zlib
from bisect import insort
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from periodmart.functions.periods import day_labels
from periodmart.operators.loads import bind_fields, stamp_delta, upsert_by_key
from periodmart.operators.relational import latest_delivery
from periodmart.sources.feeds import Feed, feed_rows
from periodmart.sources.landing import (parse_feed_lines, period_of_file, ready_content,
                                        ready_data_files, split_lines)
from periodmart.sources.schemas import detail_schema
from periodmart.sources.storage import Buckets, PeriodTable, SnapshotTable


class Warehouse:
    """Table handles under one root folder (see the module docstring)."""

    def __init__(self, spark: SparkSession, root: str, database: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        # Named after the whole root: folders of one name may lie in different places.
        folder = re.sub(r"[^0-9a-zA-Z]", "_", self.root.rsplit("/", 1)[-1])
        self.database = database or f"wh_{folder}_{zlib.crc32(self.root.encode()):08x}"

    def period_table(self, name: str, schema: StructType, period_col: str = "etl_time") -> PeriodTable:
        return PeriodTable(self.spark, self.database, name, schema, period_col,
                           location=f"{self.root}/db").create()

    def snapshot_table(self, layer: str, name: str, schema: StructType | None = None,
                       buckets: Buckets | None = None) -> SnapshotTable:
        return SnapshotTable(self.spark, f"{self.root}/{layer}/{name}", schema, buckets)


#: Key columns, or a function of the old and the new rows that says when two match.
Match = Sequence[str] | Callable[[DataFrame, DataFrame], Column]


def keyed_load(table: SnapshotTable, delta: DataFrame, period: str, keys: Match = ("id",),
               rebuilding: bool = False, stored: Sequence[tuple[str, str]] | None = None) -> str:
    """Fold one period's delta into a keyed detail table.

    Builds on the newest snapshot of an earlier period (so a rerun of the same period
    starts from the same table). The period's new snapshot has every stamped delta row
    plus the old rows whose key the delta does not carry. Where the table takes changes,
    only the delta is written and readers leave out the replaced rows; else the whole
    table is. Returns the snapshot path.

    ``keys`` may be a condition over computed values, such as
    ``lambda old, new: F.lower(old.name) == F.lower(new.name)``; where it is NULL, rows
    do not match.

    Fails if later periods are loaded: readers take the newest label, so the reload
    would stay unseen. ``replay_keyed`` with ``reload`` rebuilds those periods too. ``stored`` is what
    ``table.snapshots()`` returned, if the caller has it.
    """
    stored = table.snapshots() if stored is None else stored
    if not rebuilding:
        fail_on_later(table, period, stored)
    if not callable(keys) and table.takes_changes(period, keys, stored):
        return table.write_changes(stamp_delta(delta), period, keys, stored)
    return table.write(folded(table, delta, period, keys), period)


def fail_on_later(table: SnapshotTable, period: str, stored: Sequence[tuple[str, str]]) -> None:
    """Fail if periods after ``period`` are loaded."""
    later = [label for label in table.current_labels(stored) if label > period]
    if later:
        raise ValueError(f"period {period} precedes loaded periods {', '.join(later)}; reload them all in order")


def folded(table: SnapshotTable, delta: DataFrame, period: str, keys: Match = ("id",)) -> DataFrame:
    """The keyed table of earlier periods with one period's delta folded in.

    Where the table is bucketed by ``keys``, the delta's rows move to its buckets and the
    table's rows stay where they are, up to the write of the next snapshot.
    """
    bucketed = table.buckets is not None and not callable(keys) and tuple(keys) == table.buckets.keys
    prior = table.read_dealt(before=period) if bucketed else table.read_or_empty(before=period)
    new = stamp_delta(delta).select(*prior.columns)
    if bucketed:  # joined by bucket also when the delta is small, so that each bucket stays in few files
        new = table.buckets.deal(new).hint("shuffle_hash")
    return upsert_by_key(prior, new, keys(prior, new) if callable(keys) else list(keys))


def bootstrap_keyed(table: SnapshotTable, ods: DataFrame, upto: str, key: str = "id",
                    period_col: str = "etl_time") -> str:
    """Initial keyed table from all deliveries up to ``upto``: each key's rows of
    its greatest period, stamped; written as the snapshot of ``upto``."""
    rows = stamp_delta(latest_delivery(ods.where(F.col(period_col) <= upto), key, period_col))
    return table.write(rows if table.buckets is None else table.buckets.deal(rows), upto)


def replay_keyed(table: SnapshotTable, ods: DataFrame, first: str, last: str,
                 keys: Match = ("id",), period_col: str = "etl_time", reload: bool = False) -> DataFrame:
    """:func:`replay_periods` for every day from ``first`` to ``last``."""
    return replay_periods(table, ods, day_labels(first, last), keys, period_col, reload)


def replay_periods(table: SnapshotTable, ods: DataFrame, labels: Sequence[str], keys: Match = ("id",),
                   period_col: str = "etl_time", reload: bool = False) -> DataFrame:
    """Load the periods ``labels`` (days, months or seconds) in order, one snapshot each.

    Periods whose snapshot is current are skipped, so a restart resumes at the first
    period not loaded. With ``reload`` they are all loaded again, after a correction of
    the first; the last must then reach the newest loaded period. If a reload stops
    halfway, later snapshots count as outdated: the next replay, with or without
    ``reload``, rebuilds them. Until then readers see the newest period as it was.

    Periods stored as changes need no earlier rows, so one job writes all that follow each
    other, with as many tasks as their rows allow. If it fails, none of them is loaded.
    """
    labels = sorted(labels)
    stored = table.snapshots()  # listed once, not for each of what may be thousands of loads
    loaded = sorted({label for label, _ in stored})
    if reload and labels and any(label > labels[-1] for label in loaded):
        raise ValueError(f"a reload must reach the newest loaded period {loaded[-1]}")
    done = set() if reload else set(table.current_labels(stored))
    changes: dict[str, str] = {}  # the paths of periods to be written together
    for label in labels:
        if label in done:
            continue
        if not callable(keys) and table.takes_changes(label, keys, stored):
            if not reload:
                fail_on_later(table, label, stored)
            path = changes[label] = table.changes_path(label, keys, stored)
        else:
            if changes:
                table.write_each(stamp_delta(ods), changes, period_col)
                changes = {}
            path = keyed_load(table, ods.where(F.col(period_col) == label), label, keys, reload, stored)
        insort(stored, (label, path))
    if changes:
        table.write_each(stamp_delta(ods), changes, period_col)
    return table.read_or_empty()


def load_delivery(raw: PeriodTable, keyed: SnapshotTable, delivery: DataFrame, period: str | Sequence[str],
                  keys: Match = ("id",)) -> str:
    """Load one delivery, whose fields may differ from earlier ones, into the raw and the
    keyed table.

    Deliveries that wait to be loaded and have the same fields may come together, with a list
    of their periods. Each gets its own partition and its own snapshot, in order, as if it had
    come alone. Returns the path of the last snapshot.

    Fields bind by name, so their order never matters. Both tables gain the fields that are
    new; those that the delivery lacks are NULL in its rows. Earlier partitions and snapshots
    are not rewritten: they read as NULL in fields added since.
    """
    raw.add_columns(delivery.schema)
    rows = bind_fields(delivery, raw.schema)
    if isinstance(period, str):
        raw.overwrite_period(rows, period)
    else:
        raw.replace_periods(rows, period)
    keyed.schema = detail_schema(StructType([raw.schema[c] for c in raw.columns]))
    if isinstance(period, str):
        return keyed_load(keyed, raw.scan_period(period), period, keys)
    fail_on_later(keyed, min(period), [(label, path) for label, path in keyed.snapshots() if label not in period])
    replay_periods(keyed, raw.read(), period, keys, raw.period_col, reload=True)
    return keyed.latest()


def append_period(table: PeriodTable, delta: DataFrame, period: str) -> None:
    """Load one period into a keyless table: the stamped rows replace that
    period's partition, so loading it again never doubles it."""
    table.overwrite_period(stamp_delta(delta), period)


def backfill_periods(table: PeriodTable, rows: DataFrame, stamp: bool = True) -> None:
    """Load every period present in ``rows`` in one job (each partition replaced)."""
    table.overwrite_periods(stamp_delta(rows) if stamp else rows)


def load_landing(table: PeriodTable, listing: DataFrame, periods: Sequence[str] | None = None) -> list[str]:
    """Load the ready data files of a landing listing into a raw table (all of
    them, or those of ``periods``).

    The partition of each period with a ready file is replaced by the parsed lines
    of all its ready files; periods without a ready file keep their partition.
    Returns the loaded periods (one label per period, read from the listing).
    """
    if periods is not None:
        listing = listing.where(period_of_file("path").isin(*periods))
    ready = ready_data_files(listing)
    by_period = ready.groupBy("etl_time").agg(F.max("data_length").alias("bytes")).collect()
    periods = sorted(r["etl_time"] for r in by_period)
    empty = [r["etl_time"] for r in by_period if not r["bytes"]]
    rows = parse_feed_lines(split_lines(ready_content(listing)))
    table.overwrite_periods(rows, empty_periods=empty)
    return periods


def load_feed(wh: Warehouse, folder: str, feed: Feed, periods: Sequence[str]) -> list[str]:
    """Load the given periods of a landed feed into its raw table and return those loaded.

    A period without its check file or data file leaves its partition as it was; every
    loaded one replaces its own partition, also when its data file is empty.
    """
    table = wh.period_table(feed.table, feed.raw_schema())
    ready, empty = feed.ready(wh.spark, folder, periods)
    rows = feed_rows(wh.spark, folder, feed, ready)
    if rows is not None:
        table.overwrite_periods(rows)
    for period in empty:
        table.overwrite_period(wh.spark.createDataFrame([], table.schema), period)
    return sorted([*ready, *empty])


def run_sql(spark: SparkSession, steps: Sequence[tuple[str | None, str]], args: dict,
            tables: dict[str, DataFrame] | None = None) -> DataFrame:
    """Run warehouse statements in order with bound parameters (for example
    ``:run_period``). Each step is (name or None, statement). Statements refer to
    the given ``tables`` and to earlier named steps as ``{name}``; nothing is
    registered in the session. Returns the last step's result."""
    frames = dict(tables or {})
    result = None
    for name, statement in steps:
        result = spark.sql(statement, args=args, **frames)
        if name:
            frames[name] = result
    return result
