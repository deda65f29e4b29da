"""The daily order statistics mart and its refresh."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from periodmart.functions.scalars import ne_value
from periodmart.sources.storage import PeriodTable


def daily_order_stats(orders: DataFrame, period_col: str = "etl_time") -> DataFrame:
    """Per period and area code (NULL and '' are groups of their own): order rows,
    repeats included, and distinct business ids other than NULL and ''.

    Two aggregations: rows per (period, area, business) first, partially on the
    map side, then per (period, area). A busy area costs one row per business in
    the second shuffle, and no row is duplicated for the distinct count.
    """
    buid = F.when(ne_value("buid", ""), F.col("buid")).alias("__buid")
    per_business = (orders.groupBy(F.col(period_col).alias("stat_time"), "area_code", buid)
                    .agg(F.count(F.lit(1)).alias("__rows")))
    return (per_business.groupBy("stat_time", "area_code")
            .agg(F.sum("__rows").cast("bigint").alias("order_rows"),
                 F.count("__buid").alias("business_count"))
            .select("stat_time", "area_code", "order_rows", "business_count"))


def refresh_mart(mart: PeriodTable, fresh: DataFrame, period: str) -> None:
    """Delete the mart's periods from ``period`` on and insert the recomputed ones.

    Earlier partitions are not touched; later periods without fresh rows are gone,
    including periods beyond the newest data.
    """
    mart.drop_from(period)
    mart.append(fresh.where(F.col(mart.period_col) >= F.lit(period)))
