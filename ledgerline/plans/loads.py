"""Incremental loads and the two end-to-end pipelines.

* ``sync_forward``: events at or after each collection's stored high-water mark
  whose key is not yet stored. Collections with no stored event are left to
  the backfill; older late events are not loaded by this step.
* ``sync_backfill``: events between a collection's creation and its oldest
  stored event (no upper bound when it has none).
* ``onboard``: every landed collection with its fees, contracts, tokens,
  listings, sales, transfers and ERC-20 transfers into empty stored tables,
  parent first, with every reject kept with its reason.
* ``refresh``: merge landed collections, load the first pages of each token
  feed, then sync events forward.

Marks are DataFrames joined to the landed rows, so one job serves every
collection; nothing is looped over or collected on the driver. Every load is
insert-if-new by key, so a rerun changes nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerline.operators.eventlog import ARRIVAL_ORDER, EVENT_KEY, union_event_log
from ledgerline.operators.quality import earliest_event, latest_event
from ledgerline.session import fresh_dir
from ledgerline.sinks.store import StoredTable
from ledgerline.sinks.writers import collection_batch, insert_ignore, stored, upsert
from ledgerline.sources.chain import src_erc20_transfers
from ledgerline.sources.feeds import TOKEN_PAGE_BUDGET, limit_pages
from ledgerline.sources.landed import ARRIVAL, REJECT_COLUMNS, REJECT_DDL
from ledgerline.sources.marketplace import (src_collections, src_contracts, src_fees, src_listings, src_nfts,
                                            token_fields)
from ledgerline.tables import PRIMARY_KEYS, read_table, table_path

SYNC_COLUMNS = ["collection_slug", "contract_address", "token_id", "event_timestamp", "event_type", "seller",
                "buyer"]
ONBOARD_TABLES = ["collection", "fee", "contract", "nft", "nft_listings", "nft_events", "erc20_transfers"]


def sync_forward(events: StoredTable, new: DataFrame) -> DataFrame:
    """Inserts new events at or after their collection's mark; returns the inserted rows."""
    marks = latest_event(events.read()).withColumnRenamed("event_timestamp", "mark")
    due = new.join(marks, "collection_slug").where(F.col("event_timestamp") >= F.col("mark")).drop("mark")
    return insert_ignore(events, due, EVENT_KEY, ARRIVAL_ORDER, time_key="event_timestamp")


def sync_backfill(events: StoredTable, collections: DataFrame, new: DataFrame) -> DataFrame:
    """Inserts new events from each collection's creation up to its oldest stored event."""
    bounds = earliest_event(collections, events.read()).withColumnRenamed("opensea_slug", "collection_slug")
    due = (new.join(bounds, "collection_slug")
           .where((F.col("event_timestamp") >= F.col("created_date"))
                  & (F.col("earliest").isNull() | (F.col("event_timestamp") <= F.col("earliest"))))
           .drop("created_date", "earliest"))
    return insert_ignore(events, due, EVENT_KEY, ARRIVAL_ORDER, time_key="event_timestamp")


def table_counts(tables: dict[str, StoredTable]) -> DataFrame:
    parts = [t.read().agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
             for name, t in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def onboard(tables: dict[str, StoredTable], rejects: StoredTable, pages: DataFrame, blocks: DataFrame,
            games: DataFrame) -> None:
    """Loads every landed collection and its children, parent first; rejects keep their reason."""
    collections = src_collections(pages, games)
    insert_ignore(tables["collection"], collections.rows.withColumn("updated_at", F.col("fetched_at")),
                  ["opensea_slug"], ["fetched_at", "page_no"])
    insert_ignore(tables["fee"], src_fees(pages), PRIMARY_KEYS["fee"], ARRIVAL)
    insert_ignore(tables["contract"], src_contracts(pages), PRIMARY_KEYS["contract"], ARRIVAL)
    tokens = src_nfts(pages)
    insert_ignore(tables["nft"], tokens.rows, PRIMARY_KEYS["nft"], ARRIVAL)
    listings = src_listings(pages)
    insert_ignore(tables["nft_listings"], listings.rows, PRIMARY_KEYS["nft_listings"], ARRIVAL)
    log = union_event_log(pages, blocks)
    insert_ignore(tables["nft_events"], log.rows, EVENT_KEY, ARRIVAL_ORDER, time_key="event_timestamp")
    erc20 = src_erc20_transfers(pages)
    insert_ignore(tables["erc20_transfers"], erc20.rows, PRIMARY_KEYS["erc20_transfers"], ARRIVAL)
    found = [collections.rejects, tokens.rejects, listings.rejects, log.rejects, erc20.rejects]
    losers = log.losers.select(F.lit("events").alias("endpoint"), "fetched_at", "page_no", "pos", "reason",
                               F.to_json(F.struct(*EVENT_KEY, "event_type", "transaction_hash")).alias("record"))
    rejects.replace(reduce(DataFrame.unionByName, [r.select(*REJECT_COLUMNS) for r in found] + [losers]))


def refresh(collections: StoredTable, tokens: StoredTable, events: StoredTable, pages: DataFrame,
            blocks: DataFrame, games: DataFrame, num_pages: int = TOKEN_PAGE_BUDGET) -> None:
    """Merge collections, load the first ``num_pages`` token pages of each feed, sync events forward."""
    upsert(collections, collection_batch(pages, games), ["opensea_slug"], ["fetched_at", "page_no"])
    first_pages = (limit_pages(pages, num_pages).select(*token_fields(), "page", "pos")
                   .where(F.col("collection_slug").isNotNull()))
    insert_ignore(tokens, first_pages, PRIMARY_KEYS["nft"], ["page", "pos"])
    sync_forward(events, union_event_log(pages, blocks).rows)


# ---------------------------------------------------------------------------------
# Jobs: stored tables start from the given folder (or empty) in a new work folder.


def _inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (read_table(spark, root, "landed_pages"), read_table(spark, root, "chain_blocks"),
            read_table(spark, root, "games"))


def sync_forward_job(spark: SparkSession, root: str) -> DataFrame:
    events = stored(spark, "nft_events", base=table_path(root, "nft_events"))
    pages, blocks, _ = _inputs(spark, root)
    inserted = sync_forward(events, union_event_log(pages, blocks).rows)
    return inserted.select(*SYNC_COLUMNS)


def sync_backfill_job(spark: SparkSession, root: str) -> DataFrame:
    events = stored(spark, "nft_events", base=table_path(root, "nft_events"))
    pages, blocks, _ = _inputs(spark, root)
    inserted = sync_backfill(events, read_table(spark, root, "collection"), union_event_log(pages, blocks).rows)
    return inserted.select(*SYNC_COLUMNS)


def onboard_games_job(spark: SparkSession, root: str) -> DataFrame:
    tables = {name: stored(spark, name) for name in ONBOARD_TABLES}
    rejects = StoredTable(spark, fresh_dir(spark, "rejects"), StructType.fromDDL(REJECT_DDL))
    onboard(tables, rejects, *_inputs(spark, root))
    return table_counts(tables)


def refresh_collections_job(spark: SparkSession, root: str) -> DataFrame:
    tables = {name: stored(spark, name, base=table_path(root, name)) for name in ("collection", "nft", "nft_events")}
    refresh(tables["collection"], tables["nft"], tables["nft_events"], *_inputs(spark, root))
    return table_counts(tables)
