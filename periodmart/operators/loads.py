"""Warehouse load operators: stamping, keyed upsert, conditional delete and update."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from periodmart.sources.schemas import DELETE_FLAG


def stamp_delta(df: DataFrame, flag: str = DELETE_FLAG) -> DataFrame:
    """Keep every column (the period column included) and mark the rows as live."""
    return df.withColumn(flag, F.lit(0).cast("int"))


def bind_fields(rows: DataFrame, schema: StructType) -> DataFrame:
    """The rows with the fields of ``schema``, found by name; a field they lack is NULL."""
    return rows.select(*[(F.col(f.name) if f.name in rows.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                         for f in schema])


def upsert_by_key(target: DataFrame, delta: DataFrame, on) -> DataFrame:
    """All delta rows plus the target rows that match no delta row.

    ``on`` is a list of key columns (plain equality: NULL keys never match, so
    NULL-key rows on both sides survive) or a join condition over ``target``
    and ``delta``. Replacement is whole-row and by load order only; duplicate
    delta keys all survive and every old row with a matched key goes. The anti
    join is the only shuffle; adaptive execution splits a hot key.
    """
    if isinstance(on, (list, tuple)):
        cond = [target[k] == delta[k] for k in on]
        survivors = target.join(delta.select(*on), cond, "left_anti")
    elif isinstance(on, str):
        survivors = target.join(delta.select(on), target[on] == delta[on], "left_anti")
    else:
        survivors = target.join(delta, on, "left_anti")
    return delta.unionByName(survivors.select(*delta.columns))


def delete_where(df: DataFrame, cond: Column) -> DataFrame:
    """Remove rows where ``cond`` is true; rows where it is NULL stay."""
    return df.where(~F.coalesce(cond, F.lit(False)))


def update_where(df: DataFrame, cond: Column, assignments: dict[str, Column]) -> DataFrame:
    """Set columns on rows where ``cond`` is true; every right-hand side sees the old row."""
    hit = F.coalesce(cond, F.lit(False))
    return df.withColumns({c: F.when(hit, v).otherwise(F.col(c)) for c, v in assignments.items()})


def keyed_fold(current: DataFrame, arriving: DataFrame, keys: Sequence[str],
               order_col: str = "etl_time") -> DataFrame:
    """Fold arriving rows into a keyed table so each key keeps only the rows of
    its greatest ``order_col`` (ties kept). Unlike :func:`upsert_by_key`, an
    older period arriving late never replaces newer rows, so the result does not
    depend on how the input was split into loads. NULL keys bypass the ranking.
    """
    from periodmart.operators.relational import latest_per_key

    both = current.unionByName(arriving.select(*current.columns))
    null_key = F.lit(False)
    for k in keys:
        null_key = null_key | F.col(k).isNull()
    ranked = latest_per_key(both.where(~null_key), list(keys), order_col)
    return ranked.unionByName(both.where(null_key))
