"""Helpers shared by the operators: text normalisation, folds, written tables."""

from __future__ import annotations

import string
from collections.abc import Iterator
from typing import TypeVar

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from periodmart.session import new_work_dir


Rows = TypeVar("Rows", pd.DataFrame, pd.Series)


def in_slices(batches: Iterator[Rows], rows: int = 500) -> Iterator[Rows]:
    """The batches in slices, so that what is built from the texts of one stays small."""
    for batch in batches:
        for at in range(0, len(batch), rows):
            yield batch.iloc[at : at + rows]


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and leave every other character alone.

    Pure ASCII text takes Spark's byte-wise ``lower``; other text is translated
    letter by letter, because ``lower`` would also change letters such as É.
    """
    return F.when(F.char_length(text) == F.octet_length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def fold(row_id: Column, folds: int) -> Column:
    """The row's fold: crc32 of its id as text, modulo ``folds``; -1 for a null id."""
    return F.coalesce(F.crc32(row_id.cast("string")) % folds, F.lit(-1))


def written(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet to the session's shared folder and read it back.

    Cuts the lineage: a lost executor costs the tasks it was running, not the
    steps before the table. Later plans also know the table's true size.
    """
    spark: SparkSession = df.sparkSession
    path = new_work_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, or a longer one if ``df`` has such a column."""
    while name.lower() in {c.lower() for c in df.columns}:
        name += "_"
    return name


def keyed_rows(df: DataFrame, purpose: str) -> tuple[DataFrame, str]:
    """``df`` with a unique number per row that stays the same in every read, and its name.

    Rows of files are numbered by file and place in it. Rows from elsewhere are written first.
    """
    key, path, index = free_name(df, "_row"), free_name(df, "_path"), free_name(df, "_index")
    try:
        placed = df.select("*", F.col("_metadata.file_path").alias(path), F.col("_metadata.row_index").alias(index))
        apart = placed.groupBy(path, index).count().where("count > 1").isEmpty()  # no join or explode has repeated rows
    except AnalysisException:
        apart = False
    if not apart:
        return written(df.withColumn(key, F.monotonically_increasing_id()), purpose), key
    number = F.row_number().over(Window.orderBy(path)).cast("long")
    files = written(placed.select(path).distinct().select(F.col(path).alias("file"), number.alias("number")), "files")
    rows = placed.join(files, F.col(path) == F.col("file"))
    return rows.select(*df.columns, F.shiftleft("number", 33).bitwiseOR(F.col(index)).alias(key)), key


def row_marks(rows: DataFrame, key: str) -> DataFrame:
    """The rows' keys as bits, 32,768 rows to a table row, which is small enough to reach
    all tasks long after a list of keys no longer is. Read by :func:`is_marked`."""
    bit = F.expr(f"shiftleft(1L, cast(`{key}` & 63 as int))")
    words = rows.groupBy(F.shiftright(key, 15).alias("block"), F.shiftright(key, 6).bitwiseAND(F.lit(511)).alias("word"))
    blocks = words.agg(F.bit_or(bit).alias("bits")).groupBy("block").agg(F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("words"))
    dense = F.transform(F.sequence(F.lit(0), F.lit(511)), lambda i: F.coalesce(F.try_element_at("words", i.cast("long")), F.lit(0).cast("long")))
    return written(blocks.select("block", dense.alias("marks")), "marks")


def with_marks(rows: DataFrame, key: str, marks: DataFrame, name: str) -> DataFrame:
    """``rows`` with a boolean column ``name``: whether ``marks`` holds the row's key."""
    block, bits = free_name(rows, "_block"), free_name(rows, "_marks")
    joined = rows.join(marks.toDF(block, bits), F.shiftright(key, 15) == F.col(block), "left")
    word = F.get(bits, F.shiftright(key, 6).bitwiseAND(F.lit(511)).cast("int"))
    found = F.getbit(F.coalesce(word, F.lit(0).cast("long")), F.col(key).bitwiseAND(F.lit(63)).cast("int")) == 1
    return joined.withColumn(name, found).drop(block, bits)


def hashed_sample(df: DataFrame, row_id: str, rows: int) -> DataFrame:
    """At most ``rows`` rows, chosen by a hash of the id, so reruns agree."""
    return df.orderBy(F.xxhash64(row_id), row_id).limit(rows)
