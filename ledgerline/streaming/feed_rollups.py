"""Hourly, daily and monthly rollups of a snapshot feed with a lateness limit.

The limit bounds what the stream has to remember. A snapshot received more than ``LIMIT``
after its own time goes to a table of late rows and counts nowhere. All others arrive while
the watermark still lies behind them, so the keys that tell repeats and the sums of open
hours can be dropped once the watermark has passed.

Hours are summed by the stream. Days are put together from stored hours and months from
stored days, as sums and counts, so each is the plain mean of its snapshots. The hour table
is split by day, the day table by month and the month table by year. A micro-batch rewrites
only the shards that its snapshots fall into.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerline.operators.rollups import MEASURES, ROLLUP_COLUMNS, utc_bucket
from ledgerline.session import cut_lineage
from ledgerline.sinks.store import ShardedTable
from ledgerline.streaming.jobs import arriving_files, null_safe_anti, run_until_caught_up

LIMIT_HOURS = 48
KEY = ["bucket", "collection_slug", "floor_price_currency"]
SUMS_DDL = ("bucket timestamp, collection_slug string, floor_price_currency string, event_timestamp timestamp, "
            + ", ".join(f"{m} struct<total: double, count: bigint>" for m in MEASURES))


def on_time(hours: int = LIMIT_HOURS) -> Column:
    """Whether a snapshot was received within the limit; one without a time never is."""
    return F.coalesce(F.col("received_at") <= F.col("event_timestamp") + F.make_dt_interval(hours=F.lit(hours)), F.lit(False))


def hour_sums(feed: DataFrame, hours: int = LIMIT_HOURS) -> DataFrame:
    """Sums and counts per hour, collection and currency of the distinct snapshots received in time.

    The feed must come in order of ``received_at``. Then no snapshot in time is older than the
    watermark, which stays a second further back as a snapshot right at the limit counts too.
    """
    kept = feed.where(on_time(hours)).withWatermark("event_timestamp", f"{hours * 3600 + 1} seconds")
    distinct = kept.dropDuplicates([c for c in feed.columns if c != "received_at"])
    value = lambda m: F.col("daily_uaw" if m == "uaw" else m).cast("double")
    return distinct.groupBy(F.window("event_timestamp", "1 hour").alias("hour"), "collection_slug", "floor_price_currency").agg(
        F.min("event_timestamp").alias("event_timestamp"),
        *[F.struct(F.sum(value(m)).alias("total"), F.count(value(m)).alias("count")).alias(m) for m in MEASURES],
    ).select(F.col("hour.start").alias("bucket"), *[c for c in ["collection_slug", "floor_price_currency", "event_timestamp", *MEASURES]])


def coarser(sums: DataFrame, grain: str) -> DataFrame:
    """The sums of finer buckets put together by day or month."""
    return sums.groupBy(utc_bucket(F.col("bucket"), grain).alias("bucket"), "collection_slug", "floor_price_currency").agg(
        F.min("event_timestamp").alias("event_timestamp"),
        *[F.struct(F.sum(f"{m}.total").alias("total"), F.sum(f"{m}.count").alias("count")).alias(m) for m in MEASURES])


def _shard(grain: str) -> Column:
    """The day of an hour, the month of a day, the year of a month."""
    if grain == "hour":
        return F.floor(F.unix_micros("bucket") / F.lit(86_400_000_000)).cast("int")
    day = F.date_from_unix_date(F.floor(F.unix_micros("bucket") / F.lit(86_400_000_000)).cast("int"))
    return F.year(day) * 12 + F.month(day) if grain == "day" else F.year(day)


@dataclass
class FeedRollups:
    """The stored rollup tables, one per grain, and the folder of late rows."""

    tables: dict[str, ShardedTable]
    late: str

    def read(self) -> DataFrame:
        """All three tables with their means, told apart by ``grain``."""
        parts = [table.read().select(F.lit(grain).alias("grain"), *[
            (F.col(f"{c}.total") / F.nullif(F.col(f"{c}.count"), F.lit(0))).alias(c) if c in MEASURES else F.col(c) for c in ROLLUP_COLUMNS])
            for grain, table in self.tables.items()]
        return parts[0].unionByName(parts[1]).unionByName(parts[2])


def feed_rollup_tables(spark: SparkSession, root: str) -> FeedRollups:
    schema = StructType.fromDDL(SUMS_DDL)
    return FeedRollups({g: ShardedTable(spark, f"{root}/rollup_{g}", schema) for g in ("hour", "day", "month")}, f"{root}/late_snapshots")


def _upsert(table: ShardedTable, rows: DataFrame, grain: str) -> DataFrame:
    """Stores the rows and returns all rows of the shards that they fall into."""
    rows = cut_lineage(rows.withColumn("shard", _shard(grain)))
    touched = [r.shard for r in rows.select("shard").distinct().collect()]  # days, months or years
    kept = null_safe_anti(table.read(touched), rows, KEY)
    table.replace(kept.unionByName(rows.select(*kept.columns)), _shard(grain), touched)
    return table.read(touched)


def update_feed_rollups(updated: DataFrame, rollups: FeedRollups) -> None:
    """Stores changed hours, then the days and months that hold them. A replay changes nothing."""
    if updated.isEmpty():
        return
    hours = _upsert(rollups.tables["hour"], updated, "hour")
    days = _upsert(rollups.tables["day"], coarser(hours, "day"), "day")
    _upsert(rollups.tables["month"], coarser(days, "month"), "month")


def maintain_feed_rollups(spark: SparkSession, landing: str, schema: StructType, rollups: FeedRollups, checkpoint: str,
                          hours: int = LIMIT_HOURS) -> dict | None:
    """Takes in what has landed since the last run; returns the last progress report, if there was anything."""
    late = (arriving_files(spark, landing, schema).where(~on_time(hours)).writeStream.format("parquet")
            .option("path", rollups.late).option("checkpointLocation", f"{checkpoint}/late").trigger(availableNow=True).start())
    late.awaitTermination()
    return run_until_caught_up(hour_sums(arriving_files(spark, landing, schema), hours), f"{checkpoint}/rollups",
                               lambda batch, _id: update_feed_rollups(batch, rollups), output_mode="update")


# Reference SQL (DuckDB) over a view named snapshot_feed.
FEED_ROLLUPS_SQL = "\nUNION ALL\n".join(f"""
SELECT '{unit}' AS grain, date_trunc('{unit}', event_timestamp AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS bucket,
       collection_slug, floor_price_currency, min(event_timestamp) AS event_timestamp, avg(sales) AS sales, avg(volume) AS volume,
       avg(floor_price) AS floor_price, avg(average_price) AS average_price, avg(daily_uaw) AS uaw, avg(total_wallets) AS total_wallets
FROM (SELECT DISTINCT * EXCLUDE (received_at) FROM snapshot_feed WHERE received_at <= event_timestamp + INTERVAL 48 HOURS)
GROUP BY ALL""" for unit in ("hour", "day", "month"))
