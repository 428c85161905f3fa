"""One keyed token-event table from landed sales and both kinds of transfer.

Sales are timed through the block table; single-token and batch transfers carry
their own time. The stored event key is (contract_address, token_id,
event_timestamp), which cannot hold a sale next to its matching transfer, so
each key keeps one row: a sale before a transfer, then the earliest in arrival
order (fetched_at, page_no, position, batch item). Rows that lose a key clash are
reported with the winner's key and a reason, and rows that could not be keyed or
timed are rejects; nothing is dropped silently.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.operators.quality import dedupe_first
from ledgerline.sources.chain import quantity_rejects, src_erc721_transfers, src_erc1155_transfers, src_sales
from ledgerline.sources.landed import REJECT_COLUMNS, page_rejects
from ledgerline.tables import PRIMARY_KEYS, conform, read_table

EVENT_KEY = PRIMARY_KEYS["nft_events"]
SALE, TRANSFER = 0, 1
ARRIVAL_ORDER = ["source", "fetched_at", "page_no", "pos", "item"]


@dataclass
class EventLog:
    """The keyed events, the rows that lost a key clash, and the rejects."""

    rows: DataFrame
    losers: DataFrame
    rejects: DataFrame


def _with_arrival(df: DataFrame, source: int) -> DataFrame:
    item = F.col("item") if "item" in df.columns else F.lit(0)
    arrival = df.select("*", F.lit(source).alias("source"), item.cast("int").alias("arrival_item"))
    return conform(arrival, "nft_events", keep=["source", "fetched_at", "page_no", "pos", "arrival_item"]
                   ).withColumnRenamed("arrival_item", "item")


def candidate_events(pages: DataFrame, blocks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Every sale and transfer as an event row with its source and arrival order, and the rejects."""
    sales = src_sales(pages, blocks)
    parts = [_with_arrival(sales.rows, SALE),
             _with_arrival(src_erc721_transfers(pages), TRANSFER),
             _with_arrival(src_erc1155_transfers(pages), TRANSFER)]
    rejects = sales.rejects.unionByName(page_rejects(pages, "transfers")).unionByName(quantity_rejects(pages))
    return reduce(DataFrame.unionByName, parts), rejects


def union_event_log(pages: DataFrame, blocks: DataFrame) -> EventLog:
    candidates, rejects = candidate_events(pages, blocks)
    has_key = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in EVENT_KEY])
    keyed = candidates.where(has_key)
    winners = dedupe_first(keyed, EVENT_KEY, ARRIVAL_ORDER)
    won = winners.select(*EVENT_KEY, F.struct(*ARRIVAL_ORDER).alias("winner"),
                         F.col("event_type").alias("winner_type"))
    matched = keyed.join(won, EVENT_KEY)
    beaten = (matched.where(F.struct(*ARRIVAL_ORDER) != F.col("winner"))
              .withColumn("reason", F.when(F.col("winner_type") == "sale", F.lit("key held by a sale"))
                          .otherwise(F.lit("key held by an earlier transfer"))))
    # A record landed twice in one response ties with the winner; all copies but one lose.
    ties = matched.where(F.struct(*ARRIVAL_ORDER) == F.col("winner"))
    copy_no = F.row_number().over(Window.partitionBy(*EVENT_KEY).orderBy(F.lit(0)))
    repeats = (ties.withColumn("copy", copy_no).where(F.col("copy") > 1).drop("copy")
               .withColumn("reason", F.lit("repeated record")))
    losers = beaten.unionByName(repeats).drop("winner", "winner_type")
    unkeyed = candidates.where(~has_key).select(
        F.lit("events").alias("endpoint"), "fetched_at", "page_no", "pos",
        F.lit("missing key part").alias("reason"),
        F.to_json(F.struct(*[F.col(c) for c in candidates.columns])).alias("record"))
    return EventLog(winners, losers, rejects.select(*REJECT_COLUMNS).unionByName(unkeyed))


def union_event_log_job(spark: SparkSession, root: str) -> DataFrame:
    log = union_event_log(read_table(spark, root, "landed_pages"), read_table(spark, root, "chain_blocks"))
    return log.rows.select(*EVENT_KEY, "event_type", "transaction_hash", "seller", "buyer", "quantity", "price_val")
