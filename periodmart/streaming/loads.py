"""Incremental loads with Structured Streaming.

Each stream reads newly arrived files (the raw ODS table folder, or the landing
folder), keeps its progress in a checkpoint, and is run with
``trigger(availableNow=True)`` by default: it processes what has arrived and
stops, so a scheduler can start it per period, and a restart with the same
checkpoint continues where it stopped. A continuous trigger can be passed
instead.

The keyed table, the mart and the landing log are written from ``foreachBatch``
so that a replayed micro-batch gives the same result: batch *n* reads the newest
snapshot written before *n* and writes its own, and mart or raw partitions are
recomputed whole and replaced.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType, StructField, StructType

from periodmart.operators.loads import keyed_fold, stamp_delta
from periodmart.operators.mart import daily_order_stats
from periodmart.sources.landing import (CHECK_SUFFIX, DATA_SUFFIX, parse_feed_lines, period_of_file,
                                        read_landing_text, ready_content, ready_data_files, split_lines)
from periodmart.sources.schemas import DELETE_FLAG, LANDING_FILES, detail_schema
from periodmart.sources.storage import PeriodTable, SnapshotTable


def _source(spark: SparkSession, source_dir: str, schema: StructType,
            max_files_per_trigger: int | None, max_bytes_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    return reader.parquet(source_dir)


def _run(writer, checkpoint: str, trigger: dict | None, wait: bool) -> StreamingQuery:
    query = writer.option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start()
    if wait:
        query.awaitTermination()
    return query


def stream_append(spark: SparkSession, source_dir: str, schema: StructType, dest_dir: str,
                  checkpoint: str, period_col: str = "etl_time", max_files_per_trigger: int | None = None,
                  trigger: dict | None = None, wait: bool = True) -> StreamingQuery:
    """Append each newly arrived raw row once to a keyless detail table, stamped
    as live and partitioned by period. The file sink commits each micro-batch
    exactly once through its own log."""
    rows = stamp_delta(_source(spark, source_dir, schema, max_files_per_trigger))
    writer = rows.writeStream.format("parquet").option("path", dest_dir).partitionBy(period_col)
    return _run(writer, checkpoint, trigger, wait)


def read_appended(spark: SparkSession, dest_dir: str, schema: StructType) -> DataFrame:
    """The keyless table written by :func:`stream_append`, in declared column order
    and types (a period folder name is never re-inferred as a number)."""
    df = spark.read.schema(detail_schema(schema)).parquet(dest_dir)
    return df.select(*schema.fieldNames(), DELETE_FLAG)


def _batch_label(batch_id: int) -> str:
    return f"{batch_id:012d}"


def stream_upsert(spark: SparkSession, source_dir: str, schema: StructType, table: SnapshotTable,
                  checkpoint: str, keys: Sequence[str] = ("id",), period_col: str = "etl_time",
                  max_files_per_trigger: int | None = None, trigger: dict | None = None,
                  wait: bool = True, max_bytes_per_trigger: int | None = None) -> StreamingQuery:
    """Fold arriving periods into a keyed table: each key keeps the rows of its
    greatest period (ties kept), so the result does not depend on micro-batch
    boundaries or arrival order. Every micro-batch writes a complete snapshot, so
    size them by bytes: many small files then cost no more
    rewrites than a few large ones. Without a limit a run takes all that has arrived."""

    def fold(batch: DataFrame, batch_id: int) -> None:
        label = _batch_label(batch_id)
        arriving = stamp_delta(batch)
        current = table.read(before=label)
        if current is None:
            current = arriving.limit(0)
        table.write(keyed_fold(current, arriving, list(keys), period_col), label)

    source = _source(spark, source_dir, schema, max_files_per_trigger, max_bytes_per_trigger)
    writer = source.writeStream.foreachBatch(fold)
    return _run(writer, checkpoint, trigger, wait)


def stream_mart(spark: SparkSession, source_dir: str, schema: StructType, mart: PeriodTable,
                checkpoint: str, period_col: str = "etl_time", max_files_per_trigger: int | None = None,
                trigger: dict | None = None, wait: bool = True) -> StreamingQuery:
    """Keep the daily statistics mart current: each micro-batch recomputes the
    statistics of the periods it touched from the whole raw table (only those
    partitions are read) and replaces those mart partitions, so a period split
    over several micro-batches, or a replayed one, is counted once."""

    def refresh(batch: DataFrame, batch_id: int) -> None:
        touched = batch.select(period_col).distinct()
        raw = batch.sparkSession.read.schema(schema).parquet(source_dir)
        affected = raw.join(F.broadcast(touched), period_col, "left_semi")
        mart.overwrite_periods(daily_order_stats(affected, period_col))

    writer = _source(spark, source_dir, schema, max_files_per_trigger).writeStream.foreachBatch(refresh)
    return _run(writer, checkpoint, trigger, wait)


def stream_listed_files(listing: DataFrame, loaded: SnapshotTable, pending: SnapshotTable, checkpoint: str,
                        trigger: dict | None = None, wait: bool = True) -> StreamingQuery:
    """Load landed files from a stream of listings (path, modification_time, length, content).

    Files that wait for their partner, data or check file, are kept in ``pending`` (one
    snapshot per micro-batch). Each micro-batch joins them with the arrivals and writes the
    lines of complete pairs to ``loaded``, which :meth:`SnapshotTable.read_all` reads. A
    replayed micro-batch starts from the same files and takes the place of its first run.
    """

    def arrive(batch: DataFrame, batch_id: int) -> None:
        label = _batch_label(batch_id)
        seen = batch.select(*pending.schema.fieldNames())
        waiting = pending.read(before=label)
        if waiting is not None:
            seen = waiting.unionByName(seen)
        loaded.write(parse_feed_lines(split_lines(ready_content(seen))), label)
        stem = F.regexp_replace("path", r"\.[^./]*$", "")
        paired = ready_data_files(seen).select(F.regexp_replace("data_path", r"\.[^./]*$", "").alias("__stem"))
        pending.write(seen.join(paired, stem == F.col("__stem"), "left_anti"), label)

    return _run(listing.writeStream.foreachBatch(arrive), checkpoint, trigger, wait)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))


# The landing log: every data file seen, and whether it has been loaded.
LANDING_LOG = StructType(list(LANDING_FILES.fields) + [StructField("loaded", BooleanType(), True)])


def stream_landing(spark: SparkSession, landing_dir: str, ods: PeriodTable, checkpoint: str,
                   log: SnapshotTable, max_files_per_trigger: int | None = None,
                   trigger: dict | None = None, wait: bool = True) -> StreamingQuery:
    """Load landed data files once their check file exists.

    The landing log (a snapshot per micro-batch) holds every data file seen and
    whether it was loaded. Each micro-batch adds the arrivals, then tests the
    pending data files for their check file by path (an empty check file is
    invisible to a file scan, so arrival alone cannot be relied on), and
    replaces the raw partitions of the periods that gained a ready file with the
    lines of all their loaded files. A data file therefore loads once, also
    when its check file lands later.
    """

    def arrive(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        label = _batch_label(batch_id)
        prior = log.read(before=label)
        if prior is None:
            prior = session.createDataFrame([], LANDING_LOG)
        arrived = (batch.where(F.col("path").endswith(DATA_SUFFIX))
                   .select("path", "modification_time", "length", F.lit(False).alias("loaded"))
                   .join(prior.select("path"), "path", "left_anti"))
        seen = prior.unionByName(arrived)
        pending = [r["path"] for r in seen.where(~F.col("loaded")).select("path").collect()]
        ready = [p for p in pending if _exists(session, p[: -len(DATA_SUFFIX)] + CHECK_SUFFIX)]
        if ready:
            ready_df = session.createDataFrame([(p,) for p in ready], "path string")
            seen = (seen.join(ready_df.withColumn("now_ready", F.lit(True)), "path", "left")
                    .withColumn("loaded", F.col("loaded") | F.coalesce("now_ready", F.lit(False)))
                    .drop("now_ready"))
            periods = ready_df.select(period_of_file("path").alias("etl_time")).distinct()
            files = (seen.where(F.col("loaded"))
                     .withColumn("etl_time", period_of_file("path"))
                     .join(periods, "etl_time", "left_semi"))
            by_period = files.groupBy("etl_time").agg(F.max("length").alias("bytes"),
                                                       F.collect_list("path").alias("paths")).collect()
            paths = [p for r in by_period for p in r["paths"] if r["bytes"]]
            empty = [r["etl_time"] for r in by_period if not r["bytes"]]
            rows = parse_feed_lines(read_landing_text(session, paths)) if paths else None
            if rows is not None:
                ods.overwrite_periods(rows, empty_periods=empty)
            else:
                for period in empty:
                    ods.overwrite_period(session.createDataFrame([], ods.schema), period)
        log.write(seen.select(*LANDING_LOG.fieldNames()), label)

    listing = (spark.readStream.format("binaryFile")
               .schema("path string, modificationTime timestamp, length bigint, content binary")
               .option("recursiveFileLookup", "true"))
    if max_files_per_trigger:
        listing = listing.option("maxFilesPerTrigger", max_files_per_trigger)
    files = listing.load(landing_dir).select(
        "path", F.col("modificationTime").cast("timestamp_ntz").alias("modification_time"), "length")
    return _run(files.writeStream.foreachBatch(arrive), checkpoint, trigger, wait)
