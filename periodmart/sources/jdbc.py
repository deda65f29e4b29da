"""Relational sources and sinks through Spark's JDBC data source.

Reads are split into ranges of a numeric column so each task reads one range in
parallel; the bounds only shape the ranges, every row is read once. The target
types are declared (``customSchema``), so text, '' and NULL and microsecond
timestamps arrive as they are stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def id_bounds(spark: SparkSession, url: str, table: str, column: str, properties: dict) -> tuple[int, int]:
    """Smallest and greatest value of ``column``, computed by the database."""
    query = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, query, properties=properties).first()
    return int(row["lo"] or 0), int(row["hi"] or 0)


def read_jdbc(spark: SparkSession, url: str, table: str, schema: StructType, partition_column: str,
              num_partitions: int, properties: dict | None = None,
              bounds: tuple[int, int] | None = None) -> DataFrame:
    """Read a table (or a parenthesised query with an alias) in ``num_partitions``
    parallel ranges of ``partition_column``, with the declared column types."""
    props = dict(properties or {})
    lo, hi = bounds or id_bounds(spark, url, table, partition_column, props)
    custom = ", ".join(f"{f.name} {f.dataType.simpleString().upper()}" for f in schema.fields)
    props.setdefault("customSchema", custom)
    df = spark.read.jdbc(url, table, column=partition_column, lowerBound=lo, upperBound=hi + 1,
                         numPartitions=num_partitions, properties=props)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None,
               mode: str = "append", batch_size: int = 10000) -> None:
    """Insert the rows of ``df`` into a relational table (generated keys are not
    returned). Each task writes its own partition in batches."""
    props = dict(properties or {})
    props.setdefault("batchsize", str(batch_size))
    df.write.jdbc(url, table, mode=mode, properties=props)
