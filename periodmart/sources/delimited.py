"""Delimited text in and out: ``\\x01`` between fields, ``\\N`` for NULL, no header.

Parsing splits each line with built-in string functions (no CSV reader), so ''
and NULL stay apart, short lines give NULL fields, extra fields are ignored, and
integers or timestamps that do not parse exactly give NULL. Export turns every
column into text with the same conventions.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (DateType, DoubleType, FloatType, IntegerType, LongType, ShortType,
                               StringType, StructType, TimestampNTZType, TimestampType)

from periodmart.functions.scalars import clean_export_field

FIELD_SEP = "\x01"
NULL_TOKEN = "\\N"
# \z, because $ also matches before a closing line end.
_INT_PATTERN = r"^-?[0-9]+\z"
_TS_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
_TS_FRACTION_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"
_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def split_fields(line, sep: str = FIELD_SEP) -> Column:
    """All fields of a line (``split`` takes a pattern, so the separator is escaped)."""
    line = F.col(line) if isinstance(line, str) else line
    return F.split(line, re.escape(sep), -1)


def raw_field(fields: Column, i: int, null_token: str = NULL_TOKEN) -> Column:
    """Field ``i`` (0-based) as text; a missing field or the NULL token gives NULL."""
    v = F.get(fields, i)
    return F.when(v == F.lit(null_token), F.lit(None).cast("string")).otherwise(v)


def typed_field(text: Column, dtype, fraction: bool = False) -> Column:
    """Convert one text field exactly; anything that does not parse gives NULL.

    Timestamps are ``yyyy-MM-dd HH:mm:ss`` and must be real dates; with
    ``fraction`` up to six fractional digits may follow (as the export writes).
    """
    if isinstance(dtype, StringType):
        return text
    if isinstance(dtype, (LongType, IntegerType, ShortType)):
        return F.when(text.rlike(_INT_PATTERN), text.try_cast(dtype))
    if isinstance(dtype, (TimestampNTZType, TimestampType)):
        # The pattern fixes the layout; the cast rejects impossible dates and times
        # and, for timestamps without time zone, never consults the session zone.
        return F.when(text.rlike(_TS_FRACTION_PATTERN if fraction else _TS_PATTERN), text.try_cast(dtype))
    if isinstance(dtype, DateType):
        return F.when(text.rlike(_DATE_PATTERN), F.to_date(F.try_to_timestamp(text, F.lit("yyyy-MM-dd"))))
    return text.try_cast(dtype)


def parse_fields(df: DataFrame, line_col: str, schema: StructType, keep: list[str] = (),
                 sep: str = FIELD_SEP, null_token: str = NULL_TOKEN, fraction: bool = False) -> DataFrame:
    """Typed columns from a column of delimited lines, bound by position."""
    fields = split_fields(line_col, sep)
    tmp = df.withColumn("__fields", fields)
    cols = [typed_field(raw_field(F.col("__fields"), i, null_token), f.dataType, fraction).alias(f.name)
            for i, f in enumerate(schema.fields)]
    return tmp.select(*cols, *keep)


def bad_fields(fields: Column, schema: StructType, null_token: str = NULL_TOKEN) -> Column:
    """True when a present, non-NULL-token typed field does not parse."""
    bad = F.lit(False)
    for i, f in enumerate(schema.fields):
        if isinstance(f.dataType, StringType):
            continue
        text = F.get(fields, i)
        parsed = typed_field(text, f.dataType)
        bad = bad | (text.isNotNull() & (text != F.lit(null_token)) & parsed.isNull())
    return bad


def export_text(c: Column, dtype) -> Column:
    """One value as export text: NULL becomes the NULL token; text loses line
    breaks and separators; numbers, dates and timestamps use Spark's canonical
    text (shortest round-trip doubles; timestamps with a trimmed fraction)."""
    if isinstance(dtype, StringType):
        text = clean_export_field(c)
    elif isinstance(dtype, (DoubleType, FloatType)):
        text = c.cast("string")
    else:
        text = clean_export_field(c.cast("string"))
    return F.coalesce(text, F.lit(NULL_TOKEN))


def export_lines(df: DataFrame, sep: str = FIELD_SEP, keep: Sequence[str] = ()) -> DataFrame:
    """One ``line`` per row: every column in order, joined by the separator. The columns
    ``keep`` stay beside the line instead."""
    cols = [export_text(F.col(f.name), f.dataType) for f in df.schema.fields if f.name not in keep]
    return df.select(F.concat_ws(sep, *cols).alias("line"), *keep)


def write_lines(lines: DataFrame, path: str) -> None:
    """Write a one-column DataFrame of lines as text files in a new folder."""
    lines.write.mode("errorifexists").option("lineSep", "\n").text(path)
