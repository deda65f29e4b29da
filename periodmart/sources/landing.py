"""The landing area of a file feed: per period a data file ``<name>_<yyyyMMdd>.dat``
and a check file of the same name ending ``.chk``. A data file may be loaded once
its check file exists, whatever the check file holds (it may be empty).

Input is a file listing with Spark's ``binaryFile`` columns (path,
modification_time, length, content). Readiness is a join of data and check paths
on the listing's metadata only; content is read just for ready data files, and
each file is split into lines inside its own task.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from periodmart.functions.periods import period_of
from periodmart.sources.delimited import NULL_TOKEN, FIELD_SEP, bad_fields, parse_fields, split_fields
from periodmart.sources.schemas import PARTNER_FEED

DATA_SUFFIX, CHECK_SUFFIX = ".dat", ".chk"


def list_landing_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Every file under ``folder`` (path, modification_time, length), empty files
    included, from the file system's listing (metadata only, one row per file)."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(folder)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    rows = []
    if fs.exists(root):
        files = fs.listFiles(root, True)
        while files.hasNext():
            st = files.next()
            rows.append((st.getPath().toString(), datetime.fromtimestamp(st.getModificationTime() / 1000,
                                                                           timezone.utc).replace(tzinfo=None),
                         int(st.getLen())))
    return spark.createDataFrame(rows, "path string, modification_time timestamp_ntz, length bigint")


def read_landing_folder(spark: SparkSession, folder: str) -> DataFrame:
    """The landing listing with content. The binaryFile source reads every
    non-empty file; the zero-byte files it skips (empty check files count for
    readiness) are added from the file system's listing with empty content. A
    union, so no file content is joined or shuffled."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
             .select("path", F.col("modificationTime").cast("timestamp_ntz").alias("modification_time"),
                     "length", "content"))
    empty = (list_landing_folder(spark, folder).where(F.col("length") == 0)
             .withColumn("content", F.lit(b"").cast("binary")))
    return files.unionByName(empty)


def folder_of(path) -> F.Column:
    return F.regexp_extract(path, r"^(.*)/[^/]*$", 1)


def file_name_of(path) -> F.Column:
    return F.regexp_extract(path, r"([^/]*)$", 1)


def period_of_file(path) -> F.Column:
    """The 8 characters after the last '_' of the file name."""
    after = F.regexp_extract(file_name_of(path), r"_([^_]*)$", 1)
    return F.substring(after, 1, 8)


def ready_data_files(listing: DataFrame) -> DataFrame:
    """Data files whose check file is also listed (any length, 0 included).

    Columns: folder, etl_time, data_path, data_length, check_length.
    """
    meta = listing.select("path", "length")
    data = meta.where(F.col("path").endswith(DATA_SUFFIX)).select(
        F.col("path").alias("data_path"), F.col("length").alias("data_length"))
    checks = meta.where(F.col("path").endswith(CHECK_SUFFIX)).select(
        F.col("path").alias("check_path"), F.col("length").alias("check_length"))
    expected = F.concat(F.expr(f"substring(data_path, 1, length(data_path) - {len(DATA_SUFFIX)})"),
                        F.lit(CHECK_SUFFIX))
    ready = data.join(checks, expected == F.col("check_path"), "inner")
    return ready.select(folder_of("data_path").alias("folder"), period_of_file("data_path").alias("etl_time"),
                        "data_path", "data_length", "check_length")


def ready_content(listing: DataFrame) -> DataFrame:
    """(path, content) of the ready data files."""
    ready = ready_data_files(listing).select(F.col("data_path").alias("path"))
    return listing.select("path", "content").join(ready, "path", "left_semi")


def arrival_runs(listing: DataFrame) -> DataFrame:
    """``path, etl_time`` of the ready data files: a file belongs to the run labelled with
    the second (``yyyyMMddHHmmss``) in which the later of it and its check file arrived."""
    ready = ready_data_files(listing).select("data_path")
    stem = F.regexp_replace("path", r"\.[^.]*$", "")
    pair = F.col("path").endswith(DATA_SUFFIX) | F.col("path").endswith(CHECK_SUFFIX)
    arrived = listing.where(pair).groupBy(F.concat(stem, F.lit(DATA_SUFFIX)).alias("path")).agg(F.max("modification_time").alias("at"))
    return arrived.join(ready, F.col("path") == F.col("data_path"), "left_semi").select("path", period_of("at", "S").alias("etl_time"))


def split_lines(files: DataFrame) -> DataFrame:
    """One row per line of each file: pieces ended by '\\n', numbered from 1; a
    final '\\n' does not start an extra empty line. Bytes are read as UTF-8; malformed
    ones become replacement characters in their own line."""
    text = F.make_valid_utf8(F.col("content").cast("string"))
    pieces = files.select("path", F.split(text, "\n", -1).alias("__p"))
    exploded = pieces.select("path", F.size("__p").alias("__n"), F.posexplode("__p").alias("__i", "line"))
    last_empty = (F.col("__i") == F.col("__n") - 1) & (F.col("line") == "")
    return exploded.where(~last_empty).select(
        "path", (F.col("__i") + 1).cast("bigint").alias("line_no"), "line")


def read_landing_text(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Lines of the given data files with the text source (large files are split
    across tasks); columns path and line."""
    df = spark.read.option("lineSep", "\n").text(paths)
    return df.select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("line"))


def parse_feed_lines(lines: DataFrame, schema: StructType = PARTNER_FEED) -> DataFrame:
    """Typed feed rows from (path, line): fields bound by position, the period taken
    from the file name."""
    with_period = lines.withColumn("etl_time", period_of_file("path"))
    return parse_fields(with_period, "line", schema, keep=["etl_time"], sep=FIELD_SEP, null_token=NULL_TOKEN)


def malformed_lines(lines: DataFrame, schema: StructType = PARTNER_FEED) -> DataFrame:
    """Lines (path, line_no) with the wrong number of fields (reason
    'field_count') or else an unparsable integer or timestamp (reason 'bad_value')."""
    fields = split_fields("line", FIELD_SEP)
    checked = lines.select("path", "line_no", fields.alias("__f"))
    count = F.size("__f")
    reason = (F.when(count != len(schema.fields), F.lit("field_count"))
              .when(bad_fields(F.col("__f"), schema, NULL_TOKEN), F.lit("bad_value")))
    out = checked.select("path", "line_no", count.cast("int").alias("field_count"), reason.alias("reason"))
    return out.where(F.col("reason").isNotNull())
