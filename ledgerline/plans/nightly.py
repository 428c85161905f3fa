"""The nightly run over all stored tables, and the loads that it is made of.

Everything follows what it depends on: collections before payment tokens and tokens, events
before ownership, snapshots before ranks, boards and rollups. Every step can be repeated. Rows
are added only if their key is new, and what is worked out from stored tables is written anew
only if something was added.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerline.operators.eventlog import ARRIVAL_ORDER, EVENT_KEY, union_event_log
from ledgerline.operators.leaderboards import PLATFORMS, build_collection_snapshots, leaderboard_latest, stamp_ranks
from ledgerline.operators.ownership import current_holdings, movement_details, ownership_table, wallet_holdings
from ledgerline.operators.quality import earliest_event, latest_event
from ledgerline.operators.rollups import GRAINS, MEASURES, ROLLUP_COLUMNS, rollup
from ledgerline.session import fresh_dir, saved
from ledgerline.sinks.store import StoredTable
from ledgerline.sinks.writers import insert_ignore, merge_collections, stored
from ledgerline.sources.landed import ARRIVAL, REJECT_COLUMNS, REJECT_DDL
from ledgerline.sources.marketplace import src_nfts, src_payment_tokens
from ledgerline.tables import PRIMARY_KEYS, conform, read_table, table_path

SNAPSHOT_KEY = PRIMARY_KEYS["collection_dynamic"]
RANKS = [f"{name}_rank" for name, _ in PLATFORMS]
BOARDS = {f"{name}_leaderboard": column for name, column in PLATFORMS}
ROLLUP_DDL = "bucket timestamp, collection_slug string, floor_price_currency string, event_timestamp timestamp, " + ", ".join(f"{m} double" for m in MEASURES)
GIVEN = ["collection", "nft", "nft_events", "collection_dynamic"]


def reject_table(spark: SparkSession) -> StoredTable:
    return StoredTable(spark, fresh_dir(spark, "rejects"), StructType.fromDDL(REJECT_DDL))


def load_payment_tokens(tokens: StoredTable, collections: StoredTable, pages: DataFrame) -> DataFrame:
    """Stores the landed currencies of known collections; returns the rejects with their reason.

    The first row to arrive wins for each collection and contract; stored rows stay as they are.
    """
    known = collections.read().select(F.col("opensea_slug").alias("known")).distinct()
    batch = src_payment_tokens(pages)
    needed = ["collection_slug", "contract_address", "decimals", "chain"]
    reason = F.coalesce(*[F.when(F.col(c).isNull(), f"{c} is missing") for c in needed], F.when(F.col("known").isNull(), "collection is not stored"))
    judged = batch.join(known, batch["collection_slug"] == known["known"], "left").withColumn("reason", reason)
    insert_ignore(tokens, judged.where("reason is null").select(*batch.columns), PRIMARY_KEYS["payment_tokens"], ARRIVAL)
    return judged.where("reason is not null").select(F.lit("collection").alias("endpoint"), *ARRIVAL, "reason",
                                                     F.to_json(F.struct(*needed, "symbol")).alias("record"))


def load_snapshots(snapshots: StoredTable, boards: dict[str, StoredTable], built: DataFrame) -> None:
    """Stores snapshots whose key is new, ranks all stored ones anew, and brings the three boards up to date.

    Repeated stored rows become one. Without new, repeated or unranked rows nothing is written.
    """
    held = snapshots.read()
    new = saved(conform(built.join(held.select(*SNAPSHOT_KEY).distinct(), SNAPSHOT_KEY, "left_anti"), "collection_dynamic"), "new-snapshots")
    unranked = held.where(reduce(lambda a, b: a | b, [F.col(c).isNull() for c in RANKS]))
    if new.isEmpty() and unranked.isEmpty() and held.groupBy(*SNAPSHOT_KEY).count().where("count > 1").isEmpty():
        return
    snapshots.replace(stamp_ranks(saved(held.unionByName(new).dropDuplicates(SNAPSHOT_KEY), "snapshots")))
    latest = saved(leaderboard_latest(snapshots.read()), "latest-counts")
    for name, board in boards.items():
        board.replace(latest.select("collection_slug", BOARDS[name], "event_timestamp"))


def due_events(log: DataFrame, events: DataFrame, collections: DataFrame) -> DataFrame:
    """Landed events that a forward sync or a backfill would load, both judged by the stored ``events``.

    Forward: from the collection's latest event on. Backfill: from its creation, if known, up to its earliest event, if any.
    """
    marks = latest_event(events).withColumnRenamed("event_timestamp", "mark")
    bounds = earliest_event(collections, events).select(F.col("opensea_slug").alias("collection_slug"), "created_date", "earliest", F.lit(True).alias("known"))
    time = F.col("event_timestamp")
    before = F.col("known") & F.coalesce(time >= F.col("created_date"), F.lit(True)) & F.coalesce(time <= F.col("earliest"), F.lit(True))
    return log.join(marks, "collection_slug", "left").join(bounds, "collection_slug", "left").where((time >= F.col("mark")) | before).select(*log.columns)


def warehouse(spark: SparkSession, root: str) -> dict[str, StoredTable]:
    """All tables of the nightly run in new folders; those that ``root`` holds start from there."""
    names = [*GIVEN, "fee", "contract", "payment_tokens", "nft_ownership", *BOARDS]
    rollups = {f"rollup_{g}": StoredTable(spark, fresh_dir(spark, f"rollup_{g}"), StructType.fromDDL(ROLLUP_DDL)) for g in GRAINS}
    return {n: stored(spark, n, base=table_path(root, n) if n in GIVEN else None) for n in names} | rollups | {"rejects": reject_table(spark)}


def nightly_update(tables: dict[str, StoredTable], pages: DataFrame, blocks: DataFrame, games: DataFrame, stats: DataFrame, social: DataFrame) -> None:
    """Brings every stored table up to date from what has landed."""
    merge_collections(tables["collection"], tables["fee"], tables["contract"], pages, games)
    rejected = [load_payment_tokens(tables["payment_tokens"], tables["collection"], pages)]
    tokens = src_nfts(pages)
    insert_ignore(tables["nft"], tokens.rows, PRIMARY_KEYS["nft"])
    log = union_event_log(pages, blocks)
    due = due_events(log.rows, tables["nft_events"].read(), tables["collection"].read())
    added = insert_ignore(tables["nft_events"], due, EVENT_KEY, ARRIVAL_ORDER, time_key="event_timestamp")
    tables["rejects"].replace(reduce(DataFrame.unionByName, [r.select(*REJECT_COLUMNS) for r in (*rejected, tokens.rejects, log.rejects)]))

    load_snapshots(tables["collection_dynamic"], {n: tables[n] for n in BOARDS}, build_collection_snapshots(stats, social, pages))
    if not added.isEmpty() or not tables["nft_ownership"].snapshots():
        tables["nft_ownership"].replace(ownership_table(saved(movement_details(tables["nft_events"].read()), "movements")))
    for grain in GRAINS:
        tables[f"rollup_{grain}"].replace(rollup(tables["collection_dynamic"].read(), grain))


def collection_summary(tables: dict[str, StoredTable]) -> DataFrame:
    """One row per stored collection: what is stored for it, and its latest ranks."""
    events, snapshots = tables["nft_events"].read(), tables["collection_dynamic"].read()
    holders = wallet_holdings(current_holdings(tables["nft_ownership"].read()), events)
    latest = F.max_by(F.struct(*RANKS), "event_timestamp").alias("latest")
    facts = [
        tables["nft"].read().groupBy("collection_slug").agg(F.count("*").alias("tokens")),
        events.groupBy("collection_slug").agg(F.count("*").alias("events"), F.max("event_timestamp").alias("last_event")),
        holders.groupBy("collection_slug").agg(F.count("*").alias("holders")),
        snapshots.groupBy("collection_slug").agg(F.count("*").alias("snapshots"), latest).select("collection_slug", "snapshots", "latest.*"),
    ]
    slugs = tables["collection"].read().select(F.col("opensea_slug").alias("collection_slug"))
    joined = reduce(lambda a, b: a.join(b, "collection_slug", "left"), facts, slugs)
    count = lambda c: F.coalesce(c, F.lit(0)).alias(c)
    return joined.select(F.col("collection_slug").alias("opensea_slug"), count("tokens"), count("events"), "last_event", count("holders"), count("snapshots"), *RANKS)


# ---------------------------------------------------------------------------------
# Jobs


SNAPSHOT_COLUMNS = ["collection_slug", "event_timestamp", "game_id", "sales", "volume", "floor_price", "floor_price_currency", "daily_uaw", "monthly_uaw",
                    "total_wallets", *BOARDS.values(), *RANKS]


def load_payment_tokens_job(spark: SparkSession, root: str) -> DataFrame:
    tokens, rejects = stored(spark, "payment_tokens"), reject_table(spark)
    collections = stored(spark, "collection", base=table_path(root, "collection"))
    rejects.replace(load_payment_tokens(tokens, collections, read_table(spark, root, "landed_pages")))
    return tokens.read()


def load_snapshots_job(spark: SparkSession, root: str) -> DataFrame:
    snapshots = stored(spark, "collection_dynamic", base=table_path(root, "collection_dynamic"))
    built = build_collection_snapshots(*[read_table(spark, root, t) for t in ("collection_stats", "social_counts", "landed_pages")])
    load_snapshots(snapshots, {n: stored(spark, n) for n in BOARDS}, built)
    return snapshots.read().select(*SNAPSHOT_COLUMNS)


def nightly_update_job(spark: SparkSession, root: str) -> DataFrame:
    tables = warehouse(spark, root)
    nightly_update(tables, *[read_table(spark, root, t) for t in ("landed_pages", "chain_blocks", "games", "collection_stats", "social_counts")])
    return collection_summary(tables)
