"""Daily market statistics of each collection, worked out from its own stored events.

Sales, volume and floor come from priced events, reduced to one row per collection, day and
currency; running totals go over those. The number of owners at a day's end is counted from
holding periods: each wallet's opened and closed holdings are added up per day, and a wallet
enters or leaves the count when its open holdings rise from or fall to none. So neither a
large collection nor a busy wallet has more rows in one place than there are days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.operators.activity import utc_day
from ledgerline.operators.ownership import ledger_from_movements, union_movements
from ledgerline.session import saved
from ledgerline.sources.landed import Parsed
from ledgerline.tables import read_table

#: Decimals beyond this number are taken for damage.
MOST_DECIMALS = 77
DIGITS = r"^[0-9]+\z"


def price() -> Column:
    """An event's price in whole units of its currency; NULL if it states none that can be read."""
    decimals = F.when(F.col("price_decimals").rlike(DIGITS), F.col("price_decimals").cast("double"))
    value = F.when(F.col("price_val").rlike(DIGITS), F.col("price_val").cast("double"))
    return F.when(F.col("price_currency").isNotNull() & (decimals <= MOST_DECIMALS), value / F.pow(F.lit(10.0), decimals))


def owners_by_day(events: DataFrame) -> DataFrame:
    """Changes in the number of owners of each collection: ``change`` per ``collection_slug`` and ``day``."""
    ledger = ledger_from_movements(union_movements(events, keep_slug=True), ["collection_slug"]).where("buyer is not null")
    moves = F.explode(F.array(F.struct(utc_day("buy_time").alias("day"), F.lit(1).alias("n")), F.struct(utc_day("sell_time").alias("day"), F.lit(-1).alias("n"))))
    net = (ledger.select("collection_slug", "buyer", moves.alias("m")).where("m.day is not null")
           .groupBy("collection_slug", "buyer", "m.day").agg(F.sum("m.n").alias("net")))
    held = F.sum("net").over(Window.partitionBy("collection_slug", "buyer").orderBy("day"))
    change = F.when((held > 0) & (held == F.col("net")), 1).when((held == 0) & (F.col("net") < 0), -1).otherwise(0)
    return net.select("collection_slug", "day", change.alias("change")).groupBy("collection_slug", "day").agg(F.sum("change").alias("change"))


def market_stats(events: DataFrame) -> Parsed:
    """Statistics per collection, day and currency; sales and listings without a readable price are rejects.

    Events repeated in full count once. A day has a row if it has a priced sale or listing.
    """
    traded = saved(events.where(F.col("event_type").isin("sale", "listing")).distinct().withColumn("price", price()), "priced-events")
    day = utc_day("event_timestamp").alias("day")
    of = lambda kind: F.when(F.col("event_type") == kind, F.col("price"))
    daily = traded.where("price is not null").groupBy("collection_slug", day, "price_currency").agg(
        F.count(of("sale")).alias("sales"), F.coalesce(F.sum(of("sale")), F.lit(0.0)).alias("volume"),
        F.avg(of("sale")).alias("average_price"), F.min(of("listing")).alias("floor_price"))
    so_far = Window.partitionBy("collection_slug", "price_currency").orderBy("day")  # one row per day
    daily = saved(daily.select("*", F.sum("sales").over(so_far).alias("total_sales"), F.sum("volume").over(so_far).alias("total_volume")), "daily-trades")
    changes = owners_by_day(events).unionByName(daily.select("collection_slug", "day", F.lit(0).cast("long").alias("change")).distinct())
    owners = changes.groupBy("collection_slug", "day").agg(F.sum("change").alias("change")).select(
        "collection_slug", "day", F.sum("change").over(Window.partitionBy("collection_slug").orderBy("day")).alias("total_num_owners"))
    rows = daily.join(owners, ["collection_slug", "day"]).select("collection_slug", "day", "price_currency", "sales", "volume", "average_price", "floor_price",
                                                                 "total_sales", "total_volume", "total_num_owners")
    reason = F.when(F.col("price_currency").isNull(), "no currency").otherwise("price or decimals are no plain number")
    return Parsed(rows, traded.where("price is null").select(*events.columns, reason.alias("reason")))


def build_market_stats_job(spark: SparkSession, root: str) -> DataFrame:
    """The statistics; how many events of each collection had no price is kept in the work folder."""
    found = market_stats(read_table(spark, root, "nft_events"))
    saved(found.rejects.groupBy("collection_slug", "event_type", "reason").count(), "unpriced-events")
    return found.rows


# Reference SQL (DuckDB) over a view named nft_events.
MARKET_STATS_SQL = """
WITH e AS (SELECT DISTINCT * FROM nft_events),
p AS (SELECT *, CAST(event_timestamp AT TIME ZONE 'UTC' AS DATE) AS day, CAST(price_val AS DOUBLE) / pow(10, CAST(price_decimals AS INTEGER)) AS price FROM e
      WHERE event_type IN ('sale', 'listing') AND price_currency IS NOT NULL AND regexp_full_match(price_val, '[0-9]+') AND regexp_full_match(price_decimals, '[0-9]{1,2}')
        AND CAST(price_decimals AS INTEGER) <= 77),
d AS (SELECT collection_slug, day, price_currency, count(*) FILTER (event_type = 'sale') AS sales, coalesce(sum(price) FILTER (event_type = 'sale'), 0) AS volume,
             avg(price) FILTER (event_type = 'sale') AS average_price, min(price) FILTER (event_type = 'listing') AS floor_price FROM p GROUP BY ALL),
m AS (SELECT DISTINCT collection_slug, token_id, contract_address, seller, buyer, event_timestamp FROM e WHERE event_type IN ('sale', 'transfer')),
l AS (SELECT a.collection_slug, a.buyer, a.event_timestamp AS buy_time, min(b.event_timestamp) AS sell_time
      FROM m a LEFT JOIN m b ON b.collection_slug = a.collection_slug AND b.token_id = a.token_id AND b.contract_address = a.contract_address
        AND b.seller = a.buyer AND b.event_timestamp > a.event_timestamp
      WHERE a.buyer IS NOT NULL GROUP BY a.collection_slug, a.buyer, a.event_timestamp, a.token_id, a.contract_address, a.seller),
o AS (SELECT s.collection_slug, s.day, count(DISTINCT l.buyer) AS total_num_owners
      FROM (SELECT DISTINCT collection_slug, day FROM d) s LEFT JOIN l ON l.collection_slug = s.collection_slug
        AND l.buy_time < CAST(s.day + 1 AS TIMESTAMP) AT TIME ZONE 'UTC' AND (l.sell_time IS NULL OR l.sell_time >= CAST(s.day + 1 AS TIMESTAMP) AT TIME ZONE 'UTC')
      GROUP BY 1, 2)
SELECT d.*, sum(sales) OVER w AS total_sales, sum(volume) OVER w AS total_volume, total_num_owners
FROM d JOIN o ON o.collection_slug = d.collection_slug AND o.day = d.day WINDOW w AS (PARTITION BY d.collection_slug, price_currency ORDER BY d.day)
"""
