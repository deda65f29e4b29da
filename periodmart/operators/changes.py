"""What changed between two states of a table, between deliveries of a row, and how many
keys were present on each day."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rows_changed(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """What a receiver of ``before`` needs to hold ``after``, per value of ``key``.

    Keys that only ``after`` has are 'added', keys whose rows differ are 'changed': all
    their new rows are returned, repeats kept. A key that only ``before`` has is 'removed'
    and gives one row with the key alone. NULL equals NULL. Both states are compared in one
    shuffle by key; a key is expected to hold few rows, as in a dimension.
    """
    columns = after.columns
    both = before.select(*columns, F.lit(1).alias("__old"), F.lit(0).alias("__new")).unionByName(
        after.select(*columns, F.lit(0).alias("__old"), F.lit(1).alias("__new")))
    rows = both.repartition(key).groupBy(*columns).agg(F.sum("__old").alias("__old"), F.sum("__new").alias("__new"))
    per_key = Window.partitionBy(key)
    rows = rows.select("*", F.max("__old").over(per_key).alias("__was"), F.max("__new").over(per_key).alias("__is"),
                       F.max(F.col("__old") != F.col("__new")).over(per_key).alias("__differs"),
                       F.row_number().over(per_key.orderBy(F.lit(1))).alias("__nth"))
    change = F.when(F.col("__was") == 0, "added").when(F.col("__is") == 0, "removed").otherwise("changed")
    removed = F.col("change") == "removed"
    copies = F.when(removed, (F.col("__nth") == 1).cast("int")).otherwise(F.col("__new").cast("int"))
    rows = rows.where("__differs").withColumn("change", change)
    rows = rows.withColumn("__copy", F.explode(F.array_repeat(F.lit(1), copies)))
    return rows.select("change", *[F.col(c) if c == key else F.when(~removed, F.col(c)).alias(c) for c in columns])


def field_changes(deliveries: DataFrame, key: str, period: str, updated: str) -> DataFrame:
    """One row per key, period and column whose value differs from the key's previous
    delivery: ``column_name, old_value, new_value``, both as text.

    A delivery's value is that of its latest ``updated`` rows; if those differ, the greatest.
    Rows of a delivery are reduced before the shuffle, so what meets per key is one row for
    each of its periods.
    """
    columns = [c for c in deliveries.columns if c not in (key, period, updated)]
    daily = deliveries.groupBy(key, period).agg(
        *[F.max(F.struct(F.col(updated).alias("at"), F.col(c).alias("value")))["value"].alias(c) for c in columns])
    previous = F.lag(F.struct(*columns)).over(Window.partitionBy(key).orderBy(period))
    daily = daily.withColumn("__previous", previous).where(F.col("__previous").isNotNull())
    changes = [F.when(~F.col(c).eqNullSafe(F.col("__previous")[c]), F.struct(
        F.lit(c).alias("column_name"), F.col("__previous")[c].cast("string").alias("old_value"),
        F.col(c).cast("string").alias("new_value"))) for c in columns]
    return daily.select(key, period, F.inline(F.array_compact(F.array(*changes))))


def present_keys(spans: DataFrame, group: str, keys: dict[str, Column], periods: Sequence[str]) -> DataFrame:
    """For each of ``periods`` and value of ``group``, how many distinct keys have a span
    ``[begin, end)`` that holds the period (``end`` NULL: open).

    ``keys`` names the counts and says what each counts. Spans are turned into steps, summed
    per key and day, so neither spans nor keys are repeated for the days they last. Returns
    ``period``, ``group`` and the counts, where any is above zero.
    """
    counted = F.array(*[F.struct(F.lit(name).alias("count"), key.cast("string").alias("key")) for name, key in keys.items()])
    edges = F.array(F.struct(F.col("begin").alias("day"), F.lit(1).alias("step")),
                    F.struct(F.col("end").alias("day"), F.lit(-1).alias("step")))
    steps = spans.select(group, "begin", "end", F.inline(counted)).select(group, "count", "key", F.inline(edges))
    steps = steps.where(F.col("day").isNotNull()).groupBy(group, "count", "key", "day").agg(F.sum("step").alias("step"))
    depth = F.sum("step").over(Window.partitionBy(group, "count", "key").orderBy("day"))
    steps = steps.withColumn("depth", depth)
    came_or_went = (F.col("depth") > 0).cast("int") - (F.col("depth") > F.col("step")).cast("int")
    days = steps.groupBy(group, "day").agg(
        *[F.sum(F.when(F.col("count") == name, came_or_went).otherwise(0)).alias(name) for name in keys])
    # At most one row per group and day from here on.
    in_order = Window.partitionBy(group).orderBy("day")
    days = days.select(group, "day", F.lead("day").over(in_order).alias("next"),
                       *[F.sum(name).over(in_order).alias(name) for name in keys])
    lasting = F.filter(F.array(*[F.lit(p) for p in periods]).cast("array<string>"), lambda p: (p >= F.col("day")) & (
        F.col("next").isNull() | (p < F.col("next"))))
    return days.where(" or ".join(f"`{name}` > 0" for name in keys)).select(F.explode(lasting).alias("period"), group, *keys)
