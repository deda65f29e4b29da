"""Relational building blocks shared by the detail, dimension and quality jobs.

All ranking is ``rank() == 1`` over a key, which Spark plans as a partial
``WindowGroupLimit`` before the shuffle and a final one after it: a hot key is cut
down to its tied top rows on the map side, so the shuffle carries little more
than the output. Aggregations run partially before their shuffle as usual.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from periodmart.functions.scalars import last_activity, ne_value

_RANK = "__rank"
#: Parts that the rows of one key are spread over in ``spread_join``.
SPREAD = 8


def _cols(cols) -> list:
    if isinstance(cols, (str, Column)):
        return [cols]
    return list(cols)


def _desc(c) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return c.desc_nulls_last()


def latest_per_key(df: DataFrame, keys, order_by, ties: bool = True) -> DataFrame:
    """Each key's top rows in descending order of ``order_by`` (NULLs last).

    With ``ties`` the rows tied on every ordering column all stay (``rank``);
    otherwise one arbitrary row is kept (``row_number``).
    """
    fn = F.rank() if ties else F.row_number()
    w = Window.partitionBy(*_cols(keys)).orderBy(*[_desc(c) for c in _cols(order_by)])
    return df.withColumn(_RANK, fn.over(w)).where(F.col(_RANK) == 1).drop(_RANK)


def latest_delivery(df: DataFrame, key: str = "id", period: str = "etl_time") -> DataFrame:
    """Rows at their key's greatest period, repeats kept: the keyed detail view of
    a table of period deliveries."""
    return latest_per_key(df, key, period)


def live_rows(df: DataFrame, nonempty: Sequence[str] = (), nonzero: Sequence[str] = (),
              not_deleted: str | None = None) -> DataFrame:
    """Rows with non-empty text keys, non-zero flags and (optionally) no soft
    delete mark. NULL fails each test."""
    conds = [ne_value(c, "") for c in nonempty] + [ne_value(c, 0) for c in nonzero]
    if not_deleted:
        conds.append(F.col(not_deleted) == 0)
    if not conds:
        return df
    return df.where(reduce(lambda a, b: a & b, conds))


def live_orders(orders: DataFrame) -> DataFrame:
    """Orders that count as live: not the trial edition, non-empty business id."""
    return live_rows(orders, nonempty=["buid"], nonzero=["edition"])


def union_all(*dfs: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Bag union bound by column name; columns missing on one side are NULL."""
    out = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)
    return out.select(*columns) if columns else out


def max_per_key(df: DataFrame, keys, col: str, alias: str | None = None) -> DataFrame:
    """Grouped maximum (partial aggregation before the shuffle)."""
    return df.groupBy(*_cols(keys)).agg(F.max(col).alias(alias or col))


def exclude_tombstoned(df: DataFrame, tombstones: DataFrame, key: str = "buid",
                       activity_cols: Sequence[str] | None = None,
                       deleted_at: str = "delete_time") -> DataFrame:
    """Drop a row when its key was deleted strictly after the row's last activity.

    The deletion log is reduced to one latest time per key first, so the anti
    join compares each row with a single value; a NULL activity or deletion time
    never drops a row.
    """
    last = max_per_key(tombstones.where(F.col(key).isNotNull()), key, deleted_at, "__deleted_at")
    probe = df.withColumn("__activity", last_activity(*(activity_cols or ())))
    deleted_after = F.col("__activity") < F.col("__deleted_at")
    return spread_join(probe, last, key, "__activity", deleted_after, "left_anti").drop("__activity")


def spread_join(rows: DataFrame, per_key: DataFrame, key: str, spread_by: str, condition: Column,
                how: str = "inner") -> DataFrame:
    """Join ``rows`` with ``per_key``, which holds one row per key, on the key and
    ``condition``.

    A key's rows are spread over ``SPREAD`` parts by a hash of ``spread_by``, and its
    one row is repeated for each part, so a key with a large share of all rows is
    never a single task's work.
    """
    parts = F.sequence(F.lit(0).cast("bigint"), F.lit(SPREAD - 1).cast("bigint"))
    spread = rows.withColumn("__part", F.pmod(F.xxhash64(spread_by), F.lit(SPREAD)))
    repeated = per_key.withColumnRenamed(key, "__key").withColumn("__each", F.explode(parts))
    on = (F.col(key) == F.col("__key")) & (F.col("__part") == F.col("__each")) & condition
    return spread.join(repeated, on, how).drop("__part", "__key", "__each")


def join_latest(df: DataFrame, history: DataFrame, left_key: str, right_key: str,
                order_by, columns: dict[str, str]) -> DataFrame:
    """Attach columns of the newest ``history`` rows per key with a left join.

    ``columns`` maps output names to history columns. Ties in the history
    multiply the joined rows, as a left join does.
    """
    top = latest_per_key(history, right_key, order_by)
    renamed = top.select(F.col(right_key).alias("__jk"),
                         *[F.col(src).alias(dst) for dst, src in columns.items()])
    return df.join(renamed, df[left_key] == renamed["__jk"], "left").drop("__jk")


def groups_all_match(parents: DataFrame, children: DataFrame, key: str, cond: Column,
                     count_name: str = "children", match_name: str = "matching") -> DataFrame:
    """Parents whose children all satisfy ``cond``; parents with none pass.

    Children are aggregated per key before the join, so a key with many children
    costs one row in the join.
    """
    agg = children.groupBy(key).agg(
        F.count(F.lit(1)).alias(count_name),
        F.count_if(F.coalesce(cond, F.lit(False))).alias(match_name))
    joined = parents.join(agg, key, "left")
    joined = joined.select(
        key,
        F.coalesce(F.col(count_name), F.lit(0)).cast("bigint").alias(count_name),
        F.coalesce(F.col(match_name), F.lit(0)).cast("bigint").alias(match_name))
    return joined.where(F.col(count_name) == F.col(match_name))


def top_k(df: DataFrame, order_by: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows in the given order (planned as a take-ordered)."""
    return df.orderBy(*order_by).limit(k)
