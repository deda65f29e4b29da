"""Landed file feeds described by settings alone: file names, fields and target table."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from periodmart.sources.delimited import FIELD_SEP, NULL_TOKEN, parse_fields

#: Stands for the period in file-name templates.
PERIOD_MARK = "${RUNPERIOD}"


@dataclass(frozen=True)
class Feed:
    """One feed: ``check_file`` and ``data_file`` are name templates within the landing
    folder, ``fields`` the declared fields in order, ``table`` the raw table to load.

    The data file may be a folder of part files, as Spark writes it.
    """

    check_file: str
    data_file: str
    fields: StructType
    table: str
    separator: str = FIELD_SEP
    null_token: str = NULL_TOKEN
    period_col: str = "etl_time"

    def raw_schema(self) -> StructType:
        return StructType([*self.fields.fields, StructField(self.period_col, StringType(), True)])

    def path(self, folder: str, template: str, period: str) -> str:
        return f"{folder.rstrip('/')}/{template.replace(PERIOD_MARK, period)}"

    def ready(self, spark: SparkSession, folder: str, periods: Sequence[str]) -> tuple[list[str], list[str]]:
        """The periods that have both files, apart by whether the data file holds anything
        (file-system metadata only)."""
        jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
        filled, empty = [], []
        for period in periods:
            check, data = (jvm.org.apache.hadoop.fs.Path(self.path(folder, t, period)) for t in (self.check_file, self.data_file))
            fs = data.getFileSystem(conf)
            if fs.exists(check) and fs.exists(data):
                (filled if fs.getContentSummary(data).getLength() else empty).append(period)
        return filled, empty


def feed_rows(spark: SparkSession, folder: str, feed: Feed, periods: Sequence[str]) -> DataFrame | None:
    """Typed rows of the periods' data files with their period, or None without periods.

    Files are split over tasks. A line that does not fit gives NULL fields, and a malformed
    byte becomes a replacement character in its own field.
    """
    parts = [
        spark.read.option("lineSep", "\n").text(feed.path(folder, feed.data_file, period)).select(
            F.make_valid_utf8("value").alias("line"), F.lit(period).alias(feed.period_col))
        for period in periods
    ]
    if not parts:
        return None
    return parse_fields(reduce(DataFrame.unionByName, parts), "line", feed.fields, keep=[feed.period_col],
                        sep=feed.separator, null_token=feed.null_token, fraction=True)
