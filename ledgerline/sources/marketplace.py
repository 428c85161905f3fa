"""Marketplace responses: collections with fees, contracts and payment tokens; tokens;
listings; market events; plus the contract list file and the game list.

Every loader reads all landed pages of its endpoint at once (all collections in
one job), keeps the arrival order and returns rejects with a reason.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.amounts import basis_points_to_fraction
from ledgerline.functions.timeconv import epoch_to_timestamp, iso_to_timestamp, whole_seconds
from ledgerline.operators.joins import join_game_tag
from ledgerline.sources.landed import (Parsed, has_key, json_text, ok_pages, page_rejects, record_rejects,
                                       records, req, vget)
from ledgerline.tables import read_table

# ---------------------------------------------------------------------------------
# Collections


def collection_pages(pages: DataFrame) -> DataFrame:
    """Parsable 200 collection responses with their slug from the body."""
    return ok_pages(pages, "collection").withColumn("opensea_slug", vget("v", "$.collection"))


def src_collections(pages: DataFrame, games: DataFrame) -> Parsed:
    """Typed collection rows, game tagged; empty-slug and failed pages are rejects."""
    rows = collection_pages(pages)
    good = rows.where(F.coalesce(F.col("opensea_slug"), F.lit("")) != "")
    typed = good.select(
        "opensea_slug",
        vget("v", "$.name").alias("name"),
        vget("v", "$.description").alias("description"),
        vget("v", "$.owner").alias("owner"),
        vget("v", "$.category").alias("category"),
        vget("v", "$.is_nsfw", "boolean").alias("is_nsfw"),
        vget("v", "$.opensea_url").alias("opensea_url"),
        vget("v", "$.project_url").alias("project_url"),
        vget("v", "$.wiki_url").alias("wiki_url"),
        vget("v", "$.discord_url").alias("discord_url"),
        vget("v", "$.telegram_url").alias("telegram_url"),
        # The API gives user names; they go unchanged into the *_url columns.
        vget("v", "$.twitter_username").alias("twitter_url"),
        vget("v", "$.instagram_username").alias("instagram_url"),
        iso_to_timestamp(vget("v", "$.created_date")).alias("created_date"),
        "fetched_at", "page_no",
    )
    tags = join_game_tag(typed.select(F.col("opensea_slug").alias("collection_slug")), games)
    tagged = typed.join(tags.withColumnRenamed("collection_slug", "opensea_slug"), "opensea_slug", "left")
    empty = rows.where(F.coalesce(F.col("opensea_slug"), F.lit("")) == "").select(
        "endpoint", "fetched_at", "page_no", F.lit(None).cast("int").alias("pos"),
        F.lit("empty collection slug").alias("reason"), F.col("body").alias("record"))
    return Parsed(tagged, page_rejects(pages, "collection").unionByName(empty))


def src_fees(pages: DataFrame) -> DataFrame:
    """One row per fee of each collection response; basis points become a fraction."""
    rows = records(pages, "collection", "$.fees")
    return rows.select(
        req("collection_slug").alias("collection_slug"),
        basis_points_to_fraction(vget("e", "$.fee", "double")).alias("fee"),
        vget("e", "$.recipient").alias("recipient"),
        "fetched_at", "page_no", "pos")


def src_contracts(pages: DataFrame) -> DataFrame:
    rows = records(pages, "collection", "$.contracts")
    return rows.select(
        req("collection_slug").alias("collection_slug"),
        vget("e", "$.address").alias("contract_address"),
        vget("e", "$.chain").alias("chain"),
        "fetched_at", "page_no", "pos")


def src_payment_tokens(pages: DataFrame) -> DataFrame:
    rows = records(pages, "collection", "$.payment_tokens")
    return rows.select(
        req("collection_slug").alias("collection_slug"),
        vget("e", "$.contract_address").alias("contract_address"),
        vget("e", "$.symbol").alias("symbol"),
        vget("e", "$.decimals", "int").alias("decimals"),
        vget("e", "$.chain").alias("chain"),
        "fetched_at", "page_no", "pos")


# ---------------------------------------------------------------------------------
# Tokens

NFT_COLUMNS = ["collection_slug", "game_id", "token_id", "contract_address", "token_standard", "name",
               "description", "image_url", "metadata_url", "opensea_url", "updated_at", "is_nsfw",
               "is_disabled", "traits"]


def _flag(path: str) -> Column:
    # Absent flag: false. Present with JSON null: NULL.
    return F.when(has_key("e", path), vget("e", path, "boolean")).otherwise(F.lit(False))


def token_records(pages: DataFrame, now: dt.datetime | None = None) -> DataFrame:
    """Every token element of the 200 token pages, projected onto the stored token schema.

    Absent keys take the table defaults (flags false; ``updated_at`` = ``now`` when
    given); a key present with JSON null stays NULL. ``traits`` is
    JSON text, NULL for a JSON null.
    """
    return records(pages, "nfts").select(
        *token_fields(now), "endpoint", "fetched_at", "page_no", "pos", "e", "request")


def token_fields(now: dt.datetime | None = None) -> list[Column]:
    """The stored token columns of a token element ``e`` and its ``request``."""
    updated = iso_to_timestamp(vget("e", "$.updated_at"))
    if now is not None:
        updated = F.when(has_key("e", "$.updated_at"), updated).otherwise(F.lit(now).cast("timestamp"))
    return [
        vget("e", "$.collection").alias("collection_slug"),
        req("game_id").alias("game_id"),
        vget("e", "$.identifier").alias("token_id"),
        vget("e", "$.contract").alias("contract_address"),
        vget("e", "$.token_standard").alias("token_standard"),
        vget("e", "$.name").alias("name"),
        vget("e", "$.description").alias("description"),
        vget("e", "$.image_url").alias("image_url"),
        vget("e", "$.metadata_url").alias("metadata_url"),
        vget("e", "$.opensea_url").alias("opensea_url"),
        updated.alias("updated_at"),
        _flag("$.is_nsfw").alias("is_nsfw"),
        _flag("$.is_disabled").alias("is_disabled"),
        json_text("e", "$.traits").alias("traits"),
    ]


def src_nfts(pages: DataFrame) -> Parsed:
    """Typed token rows; records lacking collection, identifier or contract are rejects."""
    rows = token_records(pages)
    reason = (F.when(F.col("token_id").isNull(), F.lit("missing identifier"))
              .when(F.col("contract_address").isNull(), F.lit("missing contract"))
              .when(F.col("collection_slug").isNull(), F.lit("missing collection")))
    good = rows.where(reason.isNull()).select(*NFT_COLUMNS, "fetched_at", "page_no", "pos")
    return Parsed(good, record_rejects(rows, reason).unionByName(page_rejects(pages, "nfts")))


def conform_defaults(pages: DataFrame, now: dt.datetime) -> DataFrame:
    """Token elements on the stored token schema with column defaults for absent keys."""
    return token_records(pages, now).select(*NFT_COLUMNS)


# ---------------------------------------------------------------------------------
# Listings

LISTING_COLUMNS = ["order_hash", "token_id", "contract_address", "collection_slug", "game_id", "seller",
                   "price_val", "price_currency", "price_decimals", "start_date", "expiration_date",
                   "event_timestamp"]


def listing_records(pages: DataFrame) -> DataFrame:
    rows = records(pages, "listings")
    return rows.select(
        vget("e", "$.order_hash").alias("order_hash"),
        vget("e", "$.token_id").alias("token_id"),
        vget("e", "$.contract_address").alias("contract_address"),
        req("collection_slug").alias("collection_slug"),
        req("game_id").alias("game_id"),
        vget("e", "$.seller").alias("seller"),
        vget("e", "$.price.value").alias("price_val"),
        vget("e", "$.price.currency").alias("price_currency"),
        vget("e", "$.price.decimals").alias("price_decimals"),
        iso_to_timestamp(vget("e", "$.start_date")).alias("start_date"),
        iso_to_timestamp(vget("e", "$.expiration_date")).alias("expiration_date"),
        iso_to_timestamp(vget("e", "$.event_timestamp")).alias("event_timestamp"),
        "endpoint", "fetched_at", "page_no", "pos", "e",
    )


def src_listings(pages: DataFrame) -> Parsed:
    rows = listing_records(pages)
    reason = None
    for c in ["order_hash", "token_id", "contract_address", "seller"]:
        cond, text = F.col(c).isNull(), F.lit(f"missing {c}")
        reason = F.when(cond, text) if reason is None else reason.when(cond, text)
    good = rows.where(reason.isNull()).select(*LISTING_COLUMNS, "fetched_at", "page_no", "pos")
    return Parsed(good, record_rejects(rows, reason).unionByName(page_rejects(pages, "listings")))


# ---------------------------------------------------------------------------------
# Market events

MARKET_EVENT_COLUMNS = ["requested_slug", "event_type", "event_timestamp", "event_collection", "record",
                        "fetched_at", "page_no", "pos"]


def src_market_events(pages: DataFrame) -> DataFrame:
    """Raw marketplace events; listings come back as type 'order' and name their
    collection under ``asset``, every other type under ``nft``."""
    rows = records(pages, "market_events")
    etype = vget("e", "$.event_type")
    return rows.select(
        req("collection_slug").alias("requested_slug"),
        etype.alias("event_type"),
        epoch_to_timestamp(vget("e", "$.event_timestamp", "bigint")).alias("event_timestamp"),
        F.when(etype == "order", vget("e", "$.asset.collection"))
        .otherwise(vget("e", "$.nft.collection")).alias("event_collection"),
        F.to_json(F.col("e")).alias("record"),
        "fetched_at", "page_no", "pos",
    )


def filter_event_collection(events: DataFrame) -> DataFrame:
    """Events that belong to the collection they were requested for (NULL never does)."""
    return events.where(F.col("event_collection") == F.col("requested_slug"))


def filter_event_time(events: DataFrame, after: dt.datetime, before: dt.datetime | None = None) -> DataFrame:
    """Inclusive time window with bounds cut to whole seconds; NULL times are dropped."""
    lo = whole_seconds(F.lit(after).cast("timestamp"))
    cond = F.col("event_timestamp") >= lo
    if before is not None:
        cond = cond & (F.col("event_timestamp") <= whole_seconds(F.lit(before).cast("timestamp")))
    return events.where(cond)


EVENT_KINDS = ("sale", "listing", "transfer")


def filter_event_type(events: DataFrame, event_type: str | None = None) -> DataFrame:
    """One requested kind, or by default sales, listings and transfers ('order' is a listing)."""
    kind = F.when(F.col("event_type") == "order", F.lit("listing")).otherwise(F.col("event_type"))
    with_kind = events.withColumn("kind", kind)
    if event_type is None:
        return with_kind.where(F.col("kind").isin(*EVENT_KINDS))
    return with_kind.where(F.col("kind") == F.lit(event_type))


# ---------------------------------------------------------------------------------
# Contract list file and game list


def src_contract_list(lines: DataFrame) -> DataFrame:
    """Addresses from a one-per-line file: only a trailing line feed is removed."""
    return lines.select(F.regexp_replace(F.col("line"), "\\n\\z", "").alias("address"))


def read_contract_list_file(spark: SparkSession, path: str) -> DataFrame:
    """The same list read straight from a text file (one row per line)."""
    return src_contract_list(spark.read.text(path).withColumnRenamed("value", "line"))


def src_games(games: DataFrame) -> DataFrame:
    return games.select(F.col("priority").cast("int"), "game_id", "game_name")


def read_games_file(spark: SparkSession, path: str) -> DataFrame:
    """A JSON object of game id -> name; the key order is the priority (1 first)."""
    entries = F.from_json("value", "map<string,string>")
    return spark.read.text(path, wholetext=True).select(F.posexplode(entries).alias("i", "game_id", "game_name")).select(
        (F.col("i") + 1).cast("int").alias("priority"), "game_id", "game_name")


def join_contract_collections(lines: DataFrame, pages: DataFrame) -> DataFrame:
    """Distinct collections behind listed Ethereum contract addresses (exact text)."""
    addresses = src_contract_list(lines).select(F.col("address").alias("contract_address"))
    responses = ok_pages(pages, "contract").where(req("chain") == "ethereum").select(
        req("contract_address").alias("contract_address"),
        vget("v", "$.collection").alias("collection_slug"))
    hits = responses.join(addresses, "contract_address", "left_semi")
    return hits.where(F.col("collection_slug").isNotNull()).select("collection_slug").distinct()


# ---------------------------------------------------------------------------------
# Jobs over a folder of tables

CHECK_NOW = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)
CHECK_AFTER = dt.datetime(2024, 3, 1, 0, 0, 0, 700000, tzinfo=dt.timezone.utc)
CHECK_BEFORE = dt.datetime(2024, 4, 1, tzinfo=dt.timezone.utc)


def _pages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "landed_pages")


def src_collections_job(spark: SparkSession, root: str) -> DataFrame:
    out = src_collections(_pages(spark, root), read_table(spark, root, "games")).rows
    return out.select("opensea_slug", "game_id", "game_name", "name", "description", "owner", "category",
                      "is_nsfw", "discord_url", "twitter_url", "instagram_url", "created_date", "fetched_at")


def src_fees_job(spark: SparkSession, root: str) -> DataFrame:
    return src_fees(_pages(spark, root)).select("collection_slug", "fee", "recipient", "fetched_at")


def src_contracts_job(spark: SparkSession, root: str) -> DataFrame:
    return src_contracts(_pages(spark, root)).select("collection_slug", "contract_address", "chain", "fetched_at")


def src_payment_tokens_job(spark: SparkSession, root: str) -> DataFrame:
    return src_payment_tokens(_pages(spark, root)).select(
        "collection_slug", "contract_address", "symbol", "decimals", "chain", "fetched_at")


def src_nfts_job(spark: SparkSession, root: str) -> DataFrame:
    return src_nfts(_pages(spark, root)).rows.select(
        "collection_slug", "game_id", "token_id", "contract_address", "token_standard", "name", "updated_at",
        "is_disabled", "traits", "fetched_at", "page_no", "pos")


def conform_defaults_job(spark: SparkSession, root: str) -> DataFrame:
    return conform_defaults(_pages(spark, root), CHECK_NOW).select(
        "collection_slug", "token_id", "contract_address", "updated_at", "is_nsfw", "is_disabled", "traits")


def src_listings_job(spark: SparkSession, root: str) -> DataFrame:
    return src_listings(_pages(spark, root)).rows.select(*LISTING_COLUMNS, "fetched_at")


def src_market_events_job(spark: SparkSession, root: str) -> DataFrame:
    return src_market_events(_pages(spark, root))


_EVENT_OUT = ["requested_slug", "event_type", "event_timestamp", "fetched_at", "page_no", "pos"]


def filter_event_collection_job(spark: SparkSession, root: str) -> DataFrame:
    return filter_event_collection(src_market_events(_pages(spark, root))).select(*_EVENT_OUT)


def filter_event_time_job(spark: SparkSession, root: str) -> DataFrame:
    return filter_event_time(src_market_events(_pages(spark, root)), CHECK_AFTER, CHECK_BEFORE).select(*_EVENT_OUT)


def filter_event_type_job(spark: SparkSession, root: str) -> DataFrame:
    return filter_event_type(src_market_events(_pages(spark, root))).select(
        "requested_slug", "event_type", "kind", "event_timestamp", "fetched_at", "pos")


def src_contract_list_job(spark: SparkSession, root: str) -> DataFrame:
    return src_contract_list(read_table(spark, root, "contract_list"))


def src_games_job(spark: SparkSession, root: str) -> DataFrame:
    return src_games(read_table(spark, root, "games"))


def join_contract_collections_job(spark: SparkSession, root: str) -> DataFrame:
    return join_contract_collections(read_table(spark, root, "contract_list"), _pages(spark, root))


# ---------------------------------------------------------------------------------
# Reference SQL (DuckDB), used by the tests

_COLLECTION_ITEMS = """
FROM (SELECT request, fetched_at, unnest(json_extract(body, '$.{field}[*]')) AS e FROM landed_pages
      WHERE endpoint = 'collection' AND http_status = 200 AND json_valid(body))
"""

SRC_GAMES_SQL = "SELECT CAST(priority AS INTEGER) AS priority, game_id, game_name FROM games"

SRC_CONTRACT_LIST_SQL = r"SELECT regexp_replace(line, '\n$', '') AS address FROM contract_list"

SRC_FEES_SQL = ("SELECT request['collection_slug'] AS collection_slug, "
                "TRY_CAST(json_extract_string(e, '$.fee') AS DOUBLE) / 10000 AS fee, "
                "json_extract_string(e, '$.recipient') AS recipient, fetched_at"
                + _COLLECTION_ITEMS.format(field="fees"))

SRC_CONTRACTS_SQL = ("SELECT request['collection_slug'] AS collection_slug, "
                     "json_extract_string(e, '$.address') AS contract_address, "
                     "json_extract_string(e, '$.chain') AS chain, fetched_at"
                     + _COLLECTION_ITEMS.format(field="contracts"))

SRC_PAYMENT_TOKENS_SQL = ("SELECT request['collection_slug'] AS collection_slug, "
                          "json_extract_string(e, '$.contract_address') AS contract_address, "
                          "json_extract_string(e, '$.symbol') AS symbol, "
                          "TRY_CAST(json_extract_string(e, '$.decimals') AS INTEGER) AS decimals, "
                          "json_extract_string(e, '$.chain') AS chain, fetched_at"
                          + _COLLECTION_ITEMS.format(field="payment_tokens"))

_MARKET_EVENTS_CTE = """
WITH pages AS (
  SELECT request, fetched_at, page_no, json_extract(body, '$.asset_events[*]') AS items FROM landed_pages
  WHERE endpoint = 'market_events' AND http_status = 200 AND json_valid(body)),
items AS (SELECT request, fetched_at, page_no, unnest(range(len(items))) AS pos, unnest(items) AS e FROM pages),
ev AS (
  SELECT request['collection_slug'] AS requested_slug, json_extract_string(e, '$.event_type') AS event_type,
         to_timestamp(TRY_CAST(json_extract_string(e, '$.event_timestamp') AS BIGINT)) AS event_timestamp,
         CASE WHEN json_extract_string(e, '$.event_type') = 'order' THEN json_extract_string(e, '$.asset.collection')
              ELSE json_extract_string(e, '$.nft.collection') END AS event_collection,
         fetched_at, page_no, CAST(pos AS INTEGER) AS pos
  FROM items)
"""

FILTER_EVENT_COLLECTION_SQL = _MARKET_EVENTS_CTE + """
SELECT requested_slug, event_type, event_timestamp, fetched_at, page_no, pos FROM ev
WHERE event_collection = requested_slug
"""

FILTER_EVENT_TIME_SQL = _MARKET_EVENTS_CTE + """
SELECT requested_slug, event_type, event_timestamp, fetched_at, page_no, pos FROM ev
WHERE event_timestamp >= TIMESTAMPTZ '2024-03-01 00:00:00+00' AND event_timestamp <= TIMESTAMPTZ '2024-04-01 00:00:00+00'
"""

FILTER_EVENT_TYPE_SQL = _MARKET_EVENTS_CTE + """
SELECT requested_slug, event_type, CASE WHEN event_type = 'order' THEN 'listing' ELSE event_type END AS kind,
       event_timestamp, fetched_at, pos FROM ev
WHERE (CASE WHEN event_type = 'order' THEN 'listing' ELSE event_type END) IN ('sale', 'listing', 'transfer')
"""

SRC_COLLECTIONS_SQL = """
WITH c AS (
  SELECT json_extract_string(body, '$.collection') AS opensea_slug, body, fetched_at FROM landed_pages
  WHERE endpoint = 'collection' AND http_status = 200 AND json_valid(body)
    AND coalesce(json_extract_string(body, '$.collection'), '') <> '')
SELECT opensea_slug,
       coalesce((SELECT g.game_id FROM games g WHERE strpos(opensea_slug, g.game_id) > 0
                 ORDER BY g.priority LIMIT 1), '') AS game_id,
       coalesce((SELECT g.game_name FROM games g WHERE strpos(opensea_slug, g.game_id) > 0
                 ORDER BY g.priority LIMIT 1), '') AS game_name,
       json_extract_string(body, '$.name') AS name, json_extract_string(body, '$.description') AS description,
       json_extract_string(body, '$.owner') AS owner, json_extract_string(body, '$.category') AS category,
       TRY_CAST(json_extract_string(body, '$.is_nsfw') AS BOOLEAN) AS is_nsfw,
       json_extract_string(body, '$.discord_url') AS discord_url,
       json_extract_string(body, '$.twitter_username') AS twitter_url,
       json_extract_string(body, '$.instagram_username') AS instagram_url,
       CASE WHEN trim(json_extract_string(body, '$.created_date')) <> ''
            THEN TRY_CAST(json_extract_string(body, '$.created_date') AS TIMESTAMPTZ) END AS created_date,
       fetched_at
FROM c
"""

SRC_LISTINGS_SQL = """
WITH pages AS (
  SELECT request, fetched_at, json_extract(body, '$.listings[*]') AS items FROM landed_pages
  WHERE endpoint = 'listings' AND http_status = 200 AND json_valid(body)),
items AS (SELECT request, fetched_at, unnest(items) AS e FROM pages)
SELECT json_extract_string(e, '$.order_hash') AS order_hash, json_extract_string(e, '$.token_id') AS token_id,
       json_extract_string(e, '$.contract_address') AS contract_address,
       request['collection_slug'] AS collection_slug, request['game_id'] AS game_id,
       json_extract_string(e, '$.seller') AS seller,
       json_extract_string(e, '$.price.value') AS price_val, json_extract_string(e, '$.price.currency') AS price_currency,
       json_extract_string(e, '$.price.decimals') AS price_decimals,
       CASE WHEN trim(json_extract_string(e, '$.start_date')) <> ''
            THEN TRY_CAST(json_extract_string(e, '$.start_date') AS TIMESTAMPTZ) END AS start_date,
       CASE WHEN trim(json_extract_string(e, '$.expiration_date')) <> ''
            THEN TRY_CAST(json_extract_string(e, '$.expiration_date') AS TIMESTAMPTZ) END AS expiration_date,
       CASE WHEN trim(json_extract_string(e, '$.event_timestamp')) <> ''
            THEN TRY_CAST(json_extract_string(e, '$.event_timestamp') AS TIMESTAMPTZ) END AS event_timestamp,
       fetched_at
FROM items
WHERE json_extract_string(e, '$.order_hash') IS NOT NULL AND json_extract_string(e, '$.token_id') IS NOT NULL
  AND json_extract_string(e, '$.contract_address') IS NOT NULL AND json_extract_string(e, '$.seller') IS NOT NULL
"""

JOIN_CONTRACT_COLLECTIONS_SQL = r"""
SELECT DISTINCT json_extract_string(body, '$.collection') AS collection_slug FROM landed_pages
WHERE endpoint = 'contract' AND http_status = 200 AND json_valid(body) AND request['chain'] = 'ethereum'
  AND request['contract_address'] IN (SELECT regexp_replace(line, '\n$', '') FROM contract_list)
  AND json_extract_string(body, '$.collection') IS NOT NULL
"""
