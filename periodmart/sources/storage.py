"""Two table layouts used by the loads.

``PeriodTable``: a catalog table partitioned by a period column (raw ODS tables,
keyless detail tables, the statistics mart). A load replaces whole partitions
with ``INSERT OVERWRITE``; undoing periods drops partitions with ``ALTER TABLE``.
Partitions of other periods are never rewritten.

``SnapshotTable``: a table with a snapshot per load (keyed detail table, type-2
history, dimension staging). Each load writes a new folder ``<root>/<label>.<token>``
and never touches earlier ones, so a failed load leaves the previous snapshot
readable. A snapshot counts once Spark's commit marker ``_SUCCESS`` exists; readers
take the newest complete one. Snapshots may be bucketed by key, so that a load joins
them without moving their rows.

A snapshot holds the whole table or, after a keyed load, only the rows that the load
brought. Its folder name then ends in ``+<token of the snapshot it builds on>+<key>...``,
and reading it leaves out the earlier rows whose key it carries. So a load costs
what it brings, not what the table holds.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from periodmart.session import run_token

_LABEL = re.compile(r"^[0-9A-Za-z_-]+$")

#: So many loads may follow a whole snapshot, or twice as many as it holds if that is more, before
#: the next one is written whole: a read merges them all. As the whole ones grow rarer, writing
#: them costs no more than a share of all that was loaded.
MOST_CHANGES = 64


def _check_label(value: str) -> str:
    if not _LABEL.match(value):
        raise ValueError(f"not a valid period or snapshot label: {value!r}")
    return value


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _token(path: str) -> str:
    """The token in a snapshot's folder name."""
    return re.split("[-+]", path.rsplit("/", 1)[-1].split(".", 1)[1])[0]


def _builds_on(path: str) -> tuple[str | None, tuple[str, ...]]:
    """The token of the snapshot that one of changes builds on, and its keys; None for a whole one."""
    _, *rest = path.rsplit("/", 1)[-1].split("+")
    return (rest[0], tuple(map(unquote, rest[1:]))) if rest else (None, ())


def ddl_columns(schema: StructType) -> str:
    return ", ".join(f"{_quote(f.name)} {f.dataType.simpleString()}" for f in schema.fields)


class PeriodTable:
    """A catalog table partitioned by one period column."""

    def __init__(self, spark: SparkSession, database: str, name: str, schema: StructType,
                 period_col: str = "etl_time", location: str | None = None):
        self.columns = schema.fieldNames()
        if schema.fields[-1].name != period_col:
            fields = [f for f in schema.fields if f.name != period_col] + [schema[period_col]]
            schema = StructType(fields)
        self.spark = spark
        self.database = database
        self.name = name
        self.schema = schema
        self.period_col = period_col
        self.location = location
        self.qualified = f"{_quote(database)}.{_quote(name)}"

    def add_columns(self, fields: StructType) -> None:
        """Add the fields that the table lacks. Stored partitions stay as they are and read
        as NULL there."""
        new = StructType([f for f in fields if f.name not in self.columns])
        if new.fields:
            self.spark.sql(f"ALTER TABLE {self.qualified} ADD COLUMNS ({ddl_columns(new)})")
            self.columns = [*self.columns, *new.names]
            self.schema = StructType([*self.schema.fields[:-1], *new.fields, self.schema.fields[-1]])

    @property
    def data_columns(self) -> list[str]:
        return [f.name for f in self.schema.fields if f.name != self.period_col]

    def create(self) -> "PeriodTable":
        """Create the database (at ``location`` if given) and the table if absent."""
        loc = f" LOCATION '{self.location}'" if self.location else ""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(self.database)}{loc}")
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.qualified} ({ddl_columns(self.schema)}) "
            f"USING parquet OPTIONS (partitionOverwriteMode 'dynamic') PARTITIONED BY ({_quote(self.period_col)})")
        return self

    def read(self) -> DataFrame:
        """The table in its declared column order (the partition column is stored last).

        The cached file listing is refreshed first: loads may have run in another
        session (a stream's micro-batches run in a cloned one)."""
        self.spark.catalog.refreshTable(self.qualified)
        return self.spark.table(self.qualified).select(*self.columns)

    def scan_period(self, period: str) -> DataFrame:
        """One period's rows; the filter prunes every other partition."""
        return self.read().where(F.col(self.period_col) == F.lit(_check_label(period)))

    def _aligned(self, df: DataFrame, with_period: bool) -> DataFrame:
        cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in self.schema.fields
                if with_period or f.name != self.period_col]
        return df.select(*cols)

    def _rebalanced(self, df: DataFrame) -> DataFrame:
        """Group rows by period before a multi-partition write, so each task writes
        few partitions (few files). Adaptive execution splits a period holding a
        large share of the rows into several tasks and merges small ones."""
        return df.hint("rebalance", self.period_col)

    def overwrite_period(self, df: DataFrame, period: str) -> None:
        """Replace one partition with ``df`` (its period column is ignored).

        A static partition clause, so an empty ``df`` empties the partition.
        """
        period = _check_label(period)
        data = self._aligned(df, with_period=False)
        data.sparkSession.sql(
            f"INSERT OVERWRITE TABLE {self.qualified} "
            f"PARTITION ({_quote(self.period_col)} = '{period}') SELECT * FROM {{data}}",
            data=data)

    def _overwrite_only_present(self) -> None:
        """Make sure that the table replaces only partitions present in the data. The table
        carries this itself: a session setting would reach loads that run at the same time."""
        described = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.qualified}").where("col_name = 'Storage Properties'").first()
        if described is None or "partitionoverwritemode=dynamic" not in described["data_type"].lower():
            self.spark.sql(f"ALTER TABLE {self.qualified} SET SERDEPROPERTIES ('partitionOverwriteMode' = 'dynamic')")

    def overwrite_periods(self, df: DataFrame, empty_periods: list[str] = (), grouped: bool = False) -> None:
        """Replace every partition that ``df`` has rows for, in one job.

        Dynamic partition overwrite only touches partitions present in the data,
        so periods known to have no rows are emptied explicitly. Rows that mostly lie together
        by period, such as this table's own, need not move first: say so with ``grouped``.
        """
        data = self._aligned(df, with_period=True)
        data = data if grouped else self._rebalanced(data)
        self._overwrite_only_present()
        data.sparkSession.sql(f"INSERT OVERWRITE TABLE {self.qualified} SELECT * FROM {{data}}", data=data)
        for period in empty_periods:
            self.overwrite_period(data.limit(0), period)

    def replace_periods(self, df: DataFrame, periods: Sequence[str]) -> None:
        """Replace the partitions of ``periods``, and no others, with their rows in ``df``. Those
        without rows are emptied. Rows do not move first, as when each period is written alone."""
        data = df.where(F.col(self.period_col).isin(*periods))
        held = set(periods).intersection(self.periods())
        filled = {r[0] for r in data.select(self.period_col).distinct().collect()} if held else set()
        self.overwrite_periods(data, sorted(held - filled), grouped=True)

    def append(self, df: DataFrame) -> None:
        """Append rows to their partitions (a true append, duplicates kept)."""
        data = self._rebalanced(self._aligned(df, with_period=True))
        data.sparkSession.sql(f"INSERT INTO {self.qualified} SELECT * FROM {{data}}", data=data)

    def periods(self) -> list[str]:
        """Partition values present in the catalog (table metadata, not data)."""
        rows = self.spark.sql(f"SHOW PARTITIONS {self.qualified}").collect()
        prefix = f"{self.period_col}="
        return sorted(r[0][len(prefix):] for r in rows)

    def drop_periods(self, periods: list[str]) -> list[str]:
        """Drop whole partitions; the remaining partitions are not rewritten."""
        present = set(self.periods())
        doomed = [_check_label(p) for p in periods if p in present]
        if doomed:
            specs = ", ".join(f"PARTITION ({_quote(self.period_col)} = '{p}')" for p in doomed)
            self.spark.sql(f"ALTER TABLE {self.qualified} DROP IF EXISTS {specs}")
        return doomed

    def drop_from(self, cutoff: str) -> list[str]:
        """Drop every partition whose label is on or after ``cutoff``."""
        cutoff = _check_label(cutoff)
        return self.drop_periods([p for p in self.periods() if len(p) == len(cutoff) and p >= cutoff])


@dataclass(frozen=True)
class Buckets:
    """Rows are stored in ``count`` buckets by a hash of the columns ``keys``.

    One task joins and writes a bucket, so choose the count for a few hundred megabytes
    each. All rows of one key share a bucket: leave a table unbucketed if a single key may
    hold a large share of it.
    """

    keys: tuple[str, ...]
    count: int

    def deal(self, rows: DataFrame) -> DataFrame:
        """The rows moved to the partition of their bucket."""
        return rows.repartition(self.count, *self.keys)


class SnapshotTable:
    """A table stored as one folder per load, labelled by period.

    With ``buckets``, new snapshots are bucketed. A snapshot's folder name tells how many
    buckets it has, so the number may change from one load to the next; the key columns
    may not.
    """

    def __init__(self, spark: SparkSession, root: str, schema: StructType | None = None,
                 buckets: Buckets | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.buckets = buckets
        self._written: set[str] = set()

    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(conf), p

    def snapshots(self) -> list[tuple[str, str]]:
        """Complete snapshots as (label, path), oldest first: one glob for the
        commit markers, however many snapshots the table has."""
        fs, pattern = self._fs(f"{self.root}/*/_SUCCESS")
        statuses = fs.globStatus(pattern)
        out = []
        for status in statuses or []:
            name = status.getPath().getParent().getName()
            if "." in name and not name.startswith(("_", ".")):
                label, token = name.split(".", 1)
                out.append((label, token, f"{self.root}/{name}"))
        out.sort()
        return [(label, path) for label, _, path in out]

    def labels(self) -> list[str]:
        return sorted({label for label, _ in self.snapshots()})

    def current_labels(self, stored: Sequence[tuple[str, str]] | None = None) -> list[str]:
        """Labels whose snapshot is newer than those of all earlier labels.

        Each snapshot is built on the one before. Once an earlier period is loaded again,
        the later ones are outdated until they are rebuilt. ``stored`` is what :meth:`snapshots`
        returned, if the caller has it.
        """
        newest = {label: _token(path) for label, path in (self.snapshots() if stored is None else stored)}
        current, last = [], ""
        for label in sorted(newest):
            if newest[label] > last:
                current.append(label)
            last = max(last, newest[label])
        return current

    def latest(self, before: str | None = None, stored: Sequence[tuple[str, str]] | None = None) -> str | None:
        """Path of the newest complete snapshot, optionally with a label < ``before``."""
        snaps = [s for s in (self.snapshots() if stored is None else stored) if before is None or s[0] < before]
        return snaps[-1][1] if snaps else None

    def parts(self, path: str, stored: Sequence[tuple[str, str]] | None = None) -> list[str]:
        """The snapshots that a snapshot consists of: a whole one, then changes, oldest first."""
        found, by_token = [path], None
        while (prior := _builds_on(found[-1])[0]) is not None:
            by_token = by_token or {_token(other): other for _, other in (self.snapshots() if stored is None else stored)}
            if prior not in by_token:
                raise FileNotFoundError(f"{found[-1]} builds on snapshot {prior}, which is gone")
            found.append(by_token[prior])
        return found[::-1]

    def read_path(self, path: str) -> DataFrame:
        """A snapshot's rows. Of one stored as changes, a row counts unless a later part has its
        key; rows with a NULL key all count."""
        parts = self.parts(path)
        reader = self.spark.read if self.schema is None else self.spark.read.schema(self.schema)
        if len(parts) == 1:
            return reader.parquet(path)
        schema, keys = self.schema or reader.parquet(path).schema, _builds_on(path)[1]
        loaded = F.substring_index(F.substring_index("_metadata.file_path", "/", -2), ".", 1)  # the part's label
        rows = self.spark.read.schema(schema).parquet(*parts).select("*", loaded.alias("__loaded"))
        changes = self.spark.read.schema(schema).parquet(*parts[1:])
        names = [f"__key{i}" for i in range(len(keys))]
        newest = changes.select(*[F.col(_quote(k)).alias(n) for k, n in zip(keys, names)], loaded.alias("__at"))
        newest = newest.groupBy(*names).agg(F.max("__at").alias("__newest"))
        replaced = reduce(lambda a, b: a & b, [rows[_quote(k)] == newest[n] for k, n in zip(keys, names)])
        return rows.join(newest, replaced & (rows["__loaded"] < newest["__newest"]), "left_anti").drop("__loaded")

    def read_dealt(self, before: str) -> DataFrame:
        """The newest snapshot before ``before`` with its rows in the partitions of their
        buckets. Rows move only if the snapshot is not stored in as many buckets."""
        path = self.latest(before)
        if path is None:
            return self.read_or_empty(before)
        if not path.endswith(f"-{self.buckets.count}"):
            return self.buckets.deal(self.read_path(path))
        # Spark knows buckets only from the catalog. The entry is needed until the read is
        # analysed; dropping it leaves the files alone.
        entry = f"snapshot_{run_token()}"
        keys = ", ".join(map(_quote, self.buckets.keys))
        self.spark.sql(
            f"CREATE TABLE {entry} ({ddl_columns(self.schema or self.read_path(path).schema)}) USING parquet "
            f"CLUSTERED BY ({keys}) INTO {self.buckets.count} BUCKETS LOCATION '{path}'")
        try:
            return self.spark.table(entry)
        finally:
            self.spark.sql(f"DROP TABLE {entry}")

    def read(self, before: str | None = None) -> DataFrame | None:
        """The newest complete snapshot (before ``before``), or None when there is none."""
        path = self.latest(before)
        return None if path is None else self.read_path(path)

    def read_all(self) -> DataFrame:
        """The rows of all labels together, from the newest snapshot of each."""
        paths = dict(self.snapshots())
        if not paths:
            return self.read_or_empty()
        if any(_builds_on(path)[0] for path in paths.values()):
            return reduce(DataFrame.unionByName, map(self.read_path, paths.values()))
        reader = self.spark.read if self.schema is None else self.spark.read.schema(self.schema)
        return reader.parquet(*paths.values())

    def read_or_empty(self, before: str | None = None) -> DataFrame:
        df = self.read(before)
        if df is not None:
            return df
        if self.schema is None:
            raise ValueError(f"no snapshot under {self.root} and no schema to start from")
        return self.spark.createDataFrame([], self.schema)

    def _aligned(self, df: DataFrame, *more: Column) -> DataFrame:
        if self.schema is None:
            return df.select("*", *more)
        return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in self.schema.fields], *more)

    def takes_changes(self, label: str, keys: Sequence[str], stored: Sequence[tuple[str, str]] | None = None) -> bool:
        """Whether a load by ``keys`` can be stored as changes: the earlier snapshot that it builds
        on has few changes since it was whole (see ``MOST_CHANGES``) and those by the same keys, or
        there is none, so that the load brings the whole table. Bucketed tables and those without a
        declared schema are always written whole."""
        if self.schema is None or self.buckets is not None:
            return False
        stored = self.snapshots() if stored is None else stored
        prior = self.latest(label, stored)
        if prior is None:
            return True
        whole, *changes = self.parts(prior, stored)
        held = len({other for other, _ in stored if other <= whole.rsplit("/", 1)[-1].split(".", 1)[0]})
        return _builds_on(prior)[1] in ((), tuple(keys)) and len(changes) < max(MOST_CHANGES, 2 * held)

    def changes_path(self, label: str, keys: Sequence[str], stored: Sequence[tuple[str, str]] | None = None) -> str:
        """A new path for changes by ``keys`` to the newest snapshot before ``label``."""
        prior, path = self.latest(label, stored), f"{self.root}/{_check_label(label)}.{run_token()}"
        return path if prior is None else "+".join([path, _token(prior), *[quote(k, safe="").replace(".", "%2E") for k in keys]])

    def write_changes(self, df: DataFrame, label: str, keys: Sequence[str],
                      stored: Sequence[tuple[str, str]] | None = None) -> str:
        """Write a new snapshot in which ``df`` replaces all rows of equal ``keys`` in the newest
        snapshot before ``label``, and return its path. Only ``df`` is stored."""
        path = self.changes_path(label, keys, stored)
        self._aligned(df).write.mode("errorifexists").parquet(path)
        self._written.add(path)
        return path

    def write_each(self, df: DataFrame, paths: dict[str, str], label_col: str) -> None:
        """Write the changes of many labels in one job: to the path of each label go the rows that
        have it in ``label_col``. Get the paths from :meth:`changes_path`.

        The rows are first written where no reader looks. Then the snapshots appear one by one,
        oldest first, so that none is ever seen before the one it builds on.
        """
        staged, label = f"{self.root}/_{run_token()}", F.col(label_col).cast("string")
        fs, folder = self._fs(staged)
        try:
            rows = self._aligned(df.where(label.isin(*paths)), label.alias("__label"))
            rows.write.partitionBy("__label").parquet(staged)
            for name, path in sorted(paths.items()):
                written, target = (self._fs(p)[1] for p in (f"{staged}/__label={name}", path))
                if not fs.exists(written):  # no rows
                    self._aligned(df.limit(0)).write.parquet(path)
                elif fs.rename(written, target):
                    fs.create(self._fs(f"{path}/_SUCCESS")[1]).close()
                else:
                    raise OSError(f"cannot move {written} to {target}")
                self._written.add(path)
        finally:
            fs.delete(folder, True)

    def rewrite(self, change: Callable[[DataFrame], DataFrame]) -> None:
        """Write a new snapshot of every label, oldest first, with its rows put through ``change``,
        which must keep their number and keys. One stored as changes to the label before it
        stays so: only its own rows are read and written."""
        before = None
        for label, path in sorted(dict(self.snapshots()).items()):
            prior, keys = _builds_on(path)
            if prior is not None and before is not None and prior == _token(before):
                reader = self.spark.read if self.schema is None else self.spark.read.schema(self.schema)
                self.write_changes(change(reader.parquet(path)), label, keys)
            else:
                self.write(change(self.read_path(path)), label)
            before = path

    def write(self, df: DataFrame, label: str) -> str:
        """Write ``df`` as a new snapshot and return its path.

        The folder is new for every call, so nothing being read is overwritten.
        """
        path = f"{self.root}/{_check_label(label)}.{run_token()}"
        writer = self._aligned(df).write.mode("errorifexists")
        if self.buckets is None:
            writer.parquet(path)
        else:
            path, entry = f"{path}-{self.buckets.count}", f"snapshot_{run_token()}"
            writer.option("path", path).bucketBy(self.buckets.count, *self.buckets.keys).saveAsTable(entry, format="parquet")
            self.spark.sql(f"DROP TABLE {entry}")  # only the catalog entry: the files are the snapshot
        self._written.add(path)
        return path

    def drop_superseded(self) -> list[str]:
        """Delete snapshots whose label has a newer one, if this object wrote them. Returns
        the paths of those that earlier runs wrote: they are left for the caller to delete.
        Snapshots that a label's newest one builds on stay."""
        needed = {part for path in dict(self.snapshots()).values() for part in self.parts(path)}
        superseded = [path for _, path in self.snapshots() if path not in needed]
        for path in self._written.intersection(superseded):
            fs, folder = self._fs(path)
            fs.delete(folder, True)
            self._written.remove(path)
            superseded.remove(path)
        return superseded
