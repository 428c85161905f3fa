"""What wallets hold and earn: units of each token, and profit from tokens bought and sold again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.activity import ZERO_ADDRESS, is_wallet
from ledgerline.operators.market import price
from ledgerline.operators.ownership import MOVEMENT_TYPES, ownership_ledger
from ledgerline.session import saved
from ledgerline.tables import read_table

TOKEN = ["contract_address", "token_id"]


def token_balances(events: DataFrame) -> DataFrame:
    """Units of each token that a wallet received, sent and has left.

    A sale and its transfer are one movement. Its quantity is the largest that its transfers
    state, else its sales, else 1. A balance below 0 shows that events are missing.
    """
    stated = lambda kind: F.max(F.when(F.col("event_type") == kind, F.col("quantity")))
    moved = (events.where(F.col("event_type").isin(*MOVEMENT_TYPES)).groupBy("transaction_hash", *TOKEN, "seller", "buyer", "event_timestamp")
             .agg(F.coalesce(stated("transfer"), stated("sale"), F.lit(1)).cast("long").alias("units")))
    none = F.lit(0).cast("long")
    sides = F.array(F.struct(F.col("buyer").alias("wallet"), F.col("units").alias("received"), none.alias("sent")),
                    F.struct(F.col("seller").alias("wallet"), none.alias("received"), F.col("units").alias("sent")))
    return (moved.select(*TOKEN, "event_timestamp", F.inline(sides)).where(is_wallet(F.col("wallet"))).groupBy("wallet", *TOKEN)
            .agg(F.sum("received").alias("received"), F.sum("sent").alias("sent"), (F.sum("received") - F.sum("sent")).alias("balance"),
                 F.max("event_timestamp").alias("last_moved")))


def wallet_profit(events: DataFrame) -> DataFrame:
    """Per wallet and currency: trades, and what was paid and received in them.

    A trade is a holding that began and ended with a priced sale in one currency. If several
    sales did so at one time, the dearest counts; if several holdings of a token ended at one
    time, the last to begin.
    """
    ended = ownership_ledger(events).where(F.col("sell_time").isNotNull() & is_wallet(F.col("buyer")))
    held = ended.groupBy(*TOKEN, F.col("buyer").alias("wallet"), "sell_time").agg(F.max("buy_time").alias("buy_time"))
    priced = saved(events.where("event_type = 'sale'").withColumn("price", price()).where("price is not null")
                   .select(*TOKEN, "seller", "buyer", "event_timestamp", "price_currency", "price"), "priced-sales")
    side = lambda who, time, value: priced.groupBy(*TOKEN, F.col(who).alias("wallet"), F.col("event_timestamp").alias(time), "price_currency").agg(F.max("price").alias(value))
    trades = held.join(side("buyer", "buy_time", "paid"), [*TOKEN, "wallet", "buy_time"]).join(side("seller", "sell_time", "got"), [*TOKEN, "wallet", "sell_time", "price_currency"])
    return trades.groupBy("wallet", "price_currency").agg(
        F.count("*").alias("trades"), F.count_if(F.col("got") > F.col("paid")).alias("wins"), F.sum("paid").alias("cost"), F.sum("got").alias("proceeds"),
        (F.sum("got") - F.sum("paid")).alias("profit"))


def token_balances_job(spark: SparkSession, root: str) -> DataFrame:
    return token_balances(read_table(spark, root, "nft_events"))


def wallet_profit_job(spark: SparkSession, root: str) -> DataFrame:
    return wallet_profit(read_table(spark, root, "nft_events"))


# Reference SQL (DuckDB) over a view named nft_events.
TOKEN_BALANCES_SQL = f"""
WITH m AS (SELECT contract_address, token_id, seller, buyer, event_timestamp,
                  coalesce(max(quantity) FILTER (event_type = 'transfer'), max(quantity) FILTER (event_type = 'sale'), 1) AS units
           FROM nft_events WHERE event_type IN ('sale', 'transfer') GROUP BY transaction_hash, contract_address, token_id, seller, buyer, event_timestamp),
s AS (SELECT buyer AS wallet, contract_address, token_id, units AS received, 0 AS sent, event_timestamp FROM m
      UNION ALL SELECT seller, contract_address, token_id, 0, units, event_timestamp FROM m)
SELECT wallet, contract_address, token_id, sum(received) AS received, sum(sent) AS sent, sum(received) - sum(sent) AS balance, max(event_timestamp) AS last_moved
FROM s WHERE wallet <> '{ZERO_ADDRESS}' GROUP BY ALL
"""

WALLET_PROFIT_SQL = f"""
WITH m AS (SELECT DISTINCT token_id, contract_address, seller, buyer, event_timestamp AS t FROM nft_events WHERE event_type IN ('sale', 'transfer')),
l AS (SELECT a.contract_address, a.token_id, a.buyer AS wallet, a.t AS buy_time, min(b.t) AS sell_time
      FROM m a JOIN m b ON b.token_id = a.token_id AND b.contract_address = a.contract_address AND b.seller = a.buyer AND b.t > a.t
      WHERE a.buyer <> '{ZERO_ADDRESS}' GROUP BY ALL),
h AS (SELECT contract_address, token_id, wallet, sell_time, max(buy_time) AS buy_time FROM l GROUP BY ALL),
p AS (SELECT *, CAST(price_val AS DOUBLE) / pow(10, CAST(price_decimals AS INTEGER)) AS price FROM nft_events
      WHERE event_type = 'sale' AND price_currency IS NOT NULL AND regexp_full_match(price_val, '[0-9]+') AND regexp_full_match(price_decimals, '[0-9]{{1,2}}')
        AND CAST(price_decimals AS INTEGER) <= 77),
t AS (SELECT h.wallet, b.price_currency, h.contract_address, h.token_id, h.sell_time, max(b.price) AS paid, max(s.price) AS got
      FROM h JOIN p b ON b.contract_address = h.contract_address AND b.token_id = h.token_id AND b.buyer = h.wallet AND b.event_timestamp = h.buy_time
             JOIN p s ON s.contract_address = h.contract_address AND s.token_id = h.token_id AND s.seller = h.wallet AND s.event_timestamp = h.sell_time
                     AND s.price_currency = b.price_currency
      GROUP BY ALL)
SELECT wallet, price_currency, count(*) AS trades, count(*) FILTER (got > paid) AS wins, sum(paid) AS cost, sum(got) AS proceeds, sum(got) - sum(paid) AS profit
FROM t GROUP BY ALL
"""
