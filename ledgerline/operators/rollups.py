"""Hourly, daily and monthly rollups of collection market snapshots.

Groups are (bucket, collection_slug, floor_price_currency); a NULL currency is a
group of its own. Every figure is the plain mean of the non-NULL values in the
group, and ``event_timestamp`` is the group's first snapshot time. Each grain reads
the snapshots themselves, so a daily mean is not a mean of hourly means.

Buckets are computed from epoch arithmetic and calendar dates, so they are UTC
regardless of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.tables import read_table

GRAINS = ("hour", "day", "month")
MEASURES = ["sales", "volume", "floor_price", "average_price", "uaw", "total_wallets"]
ROLLUP_COLUMNS = ["bucket", "collection_slug", "floor_price_currency", "event_timestamp", *MEASURES]


def utc_bucket(ts: Column, grain: str) -> Column:
    """Start of the UTC hour, day or calendar month that holds ``ts``."""
    if grain == "hour":
        step = 3_600_000_000
    elif grain == "day":
        step = 86_400_000_000
    elif grain == "month":
        day = F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))
        return F.timestamp_seconds(F.unix_date(F.trunc(day, "month")).cast("long") * F.lit(86_400))
    else:
        raise ValueError(f"unknown grain {grain!r}")
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(step)))


def distinct_snapshots(snapshots: DataFrame, columns: list[str]) -> DataFrame:
    """One row per (collection_slug, event_timestamp): repeated snapshots are full copies."""
    return snapshots.select(*columns).dropDuplicates(["collection_slug", "event_timestamp"])


def rollup(snapshots: DataFrame, grain: str, uaw_column: str = "daily_uaw") -> DataFrame:
    base = distinct_snapshots(snapshots, [
        "collection_slug", "event_timestamp", "floor_price_currency", "sales", "volume",
        "floor_price", "average_price", uaw_column, "total_wallets"])
    return (base.groupBy(utc_bucket(F.col("event_timestamp"), grain).alias("bucket"),
                         "collection_slug", "floor_price_currency")
            .agg(F.min("event_timestamp").alias("event_timestamp"),
                 F.avg("sales").alias("sales"),
                 F.avg("volume").alias("volume"),
                 F.avg("floor_price").alias("floor_price"),
                 F.avg("average_price").alias("average_price"),
                 F.avg(F.col(uaw_column).cast("double")).alias("uaw"),
                 F.avg(F.col("total_wallets").cast("double")).alias("total_wallets"))
            .select(*ROLLUP_COLUMNS))


def _rollup_sql(unit: str) -> str:
    return f"""
WITH d AS (SELECT DISTINCT * FROM collection_dynamic)
SELECT date_trunc('{unit}', event_timestamp AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS bucket,
       collection_slug, floor_price_currency, min(event_timestamp) AS event_timestamp,
       avg(sales) AS sales, avg(volume) AS volume, avg(floor_price) AS floor_price,
       avg(average_price) AS average_price, avg(daily_uaw) AS uaw,
       avg(total_wallets) AS total_wallets
FROM d GROUP BY ALL
"""


# Reference SQL (DuckDB) over a view named collection_dynamic.
ROLLUP_HOURLY_SQL = _rollup_sql("hour")
ROLLUP_DAILY_SQL = _rollup_sql("day")
ROLLUP_MONTHLY_SQL = _rollup_sql("month")


def rollup_hourly_job(spark: SparkSession, root: str) -> DataFrame:
    return rollup(read_table(spark, root, "collection_dynamic"), "hour")


def rollup_daily_job(spark: SparkSession, root: str) -> DataFrame:
    return rollup(read_table(spark, root, "collection_dynamic"), "day")


def rollup_monthly_job(spark: SparkSession, root: str) -> DataFrame:
    return rollup(read_table(spark, root, "collection_dynamic"), "month")
