"""Paged feeds taken in crawl order, and the field normalisers that loaders share.

``limit_pages`` reads a budget of pages of each collection's token feed, following
the cursor chain from its start; ``limit_records`` takes whole event pages while
fewer than a cap of relevant events has been kept (a soft cap that can overshoot).
Both rebuild the crawl order with ``operators.chains`` over page-level rows and
only then explode the records of the chosen pages.

The normalisers read optional nested fields, ISO dates, request maps and nested
lists of landed responses with built-in expressions only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.text import drop_null_entries, flatten_one_level
from ledgerline.functions.timeconv import epoch_to_timestamp, iso_to_timestamp, timestamp_to_epoch
from ledgerline.operators.chains import START, chain_positions
from ledgerline.operators.quality import dedupe_first
from ledgerline.session import cut_lineage
from ledgerline.sources.landed import CURSOR_PATHS, RECORD_PATHS, json_text, landed, ok_pages, req, vget
from ledgerline.tables import read_table

TOKEN_PAGE_BUDGET = 3
EVENT_RECORD_CAP = 100


def _copies(rows: DataFrame) -> DataFrame:
    """Landed pages with what names a page of a feed (``collection_slug``, ``node``) and one copy of it (``digest``)."""
    return rows.select("*", req("collection_slug").alias("collection_slug"),
                       F.coalesce(req("cursor"), F.lit(START)).alias("node"), F.md5("body").alias("digest"))


def feed_pages(pages: DataFrame, endpoint: str) -> DataFrame:
    """One row per page of each collection's feed: the earliest-fetched copy of each
    (collection, request cursor), with its returned cursor as ``next``. The body is named
    by its digest, so that the walk moves no texts."""
    rows = _copies(ok_pages(pages, endpoint)).select(
        "collection_slug", "node", F.nullif(vget("v", CURSOR_PATHS[endpoint]), F.lit("")).alias("next"),
        "fetched_at", "page_no", "digest")
    return dedupe_first(rows, ["collection_slug", "node"], ["fetched_at", "page_no", "digest"])


def crawl_order(pages: DataFrame, endpoint: str, budget: int | None = None) -> DataFrame:
    """The chosen copy of each page that its feed's cursors lead to, with ``page`` (1-based).

    The cursors are stored once, so the landed pages are scanned and parsed a single time
    however many rounds the walk takes.
    """
    nodes = cut_lineage(feed_pages(pages, endpoint))
    order = chain_positions(nodes.select("collection_slug", "node", "next"), ["collection_slug"], budget)
    return nodes.drop("next").join(order, ["collection_slug", "node"])


def with_bodies(taken: DataFrame, pages: DataFrame, endpoint: str) -> DataFrame:
    """The pages of ``crawl_order`` with their ``request`` and parsed body ``v``, once each."""
    key = ["collection_slug", "node", "fetched_at", "page_no", "digest"]
    bodies = _copies(landed(pages, endpoint).where(F.col("http_status") == 200)).select(*key, "body", "request")
    return (bodies.join(taken.select(*key, "page"), key).dropDuplicates(["collection_slug", "node"])
            .withColumn("v", F.try_parse_json("body")))


def limit_pages(pages: DataFrame, num_pages: int = TOKEN_PAGE_BUDGET) -> DataFrame:
    """Token elements of at most ``num_pages`` pages of each collection's token feed."""
    taken = with_bodies(crawl_order(pages, "nfts", num_pages), pages, "nfts")
    items = taken.select("collection_slug", "page", "fetched_at", "page_no", "request",
                         F.posexplode(vget("v", RECORD_PATHS["nfts"], "array<variant>")).alias("pos", "e"))
    return items.select("collection_slug", F.col("page").cast("int").alias("page"), "pos",
                        vget("e", "$.identifier").alias("token_id"),
                        vget("e", "$.contract").alias("contract_address"),
                        "fetched_at", "page_no", "request", "e")


def limit_records(pages: DataFrame, max_recs: int = EVENT_RECORD_CAP) -> DataFrame:
    """Kept events of whole pages taken while fewer than ``max_recs`` were kept before.

    An event is kept when it names the requested collection (listings, typed
    'order', under ``asset``; others under ``nft``). Page 1 is always taken. The
    running count is a window over one row per page, not per event; it never
    falls, so once a page is refused every later page is refused too.
    """
    taken = crawl_order(pages, "market_events")
    items = with_bodies(taken, pages, "market_events").select("collection_slug", "page",
                         F.posexplode(vget("v", RECORD_PATHS["market_events"], "array<variant>")).alias("pos", "e"))
    etype = vget("e", "$.event_type")
    named = F.when(etype == "order", vget("e", "$.asset.collection")).otherwise(vget("e", "$.nft.collection"))
    kept = items.where(named == F.col("collection_slug")).select(
        "collection_slug", "page", "pos", etype.alias("event_type"),
        epoch_to_timestamp(vget("e", "$.event_timestamp", "bigint")).alias("event_timestamp"))
    per_page = (taken.select("collection_slug", "page")
                .join(kept.groupBy("collection_slug", "page").count(), ["collection_slug", "page"], "left")
                .fillna(0, ["count"]))
    before = F.sum("count").over(Window.partitionBy("collection_slug").orderBy("page")
                                 .rowsBetween(Window.unboundedPreceding, -1))
    allowed = (per_page.withColumn("kept_before", F.coalesce(before, F.lit(0)))
               .where((F.col("page") == 1) | (F.col("kept_before") < max_recs))
               .select("collection_slug", "page"))
    return kept.join(allowed, ["collection_slug", "page"], "left_semi").select(
        "collection_slug", F.col("page").cast("int").alias("page"), "pos", "event_type", "event_timestamp")


# ---------------------------------------------------------------------------------
# Normalisers


def norm_drop_null_entries(pages: DataFrame) -> DataFrame:
    """Request parameters without entries whose value is NULL ('' and '0' stay)."""
    return pages.select("endpoint", "fetched_at", "page_no", drop_null_entries(F.col("request")).alias("request"))


def norm_optional_json(pages: DataFrame) -> DataFrame:
    """Optional listing price fields (NULL when absent) and token traits kept as JSON text."""
    listings = ok_pages(pages, "listings").select(
        F.explode(vget("v", RECORD_PATHS["listings"], "array<variant>")).alias("e"))
    listing_rows = listings.select(
        F.lit("listing").alias("kind"), vget("e", "$.order_hash").alias("id"),
        vget("e", "$.price.value").alias("price_val"), vget("e", "$.price.currency").alias("price_currency"),
        vget("e", "$.price.decimals").alias("price_decimals"), F.lit(None).cast("string").alias("traits"))
    tokens = ok_pages(pages, "nfts").select(F.explode(vget("v", RECORD_PATHS["nfts"], "array<variant>")).alias("e"))
    token_rows = tokens.select(
        F.lit("nft").alias("kind"), vget("e", "$.identifier").alias("id"),
        *[F.lit(None).cast("string").alias(c) for c in ("price_val", "price_currency", "price_decimals")],
        json_text("e", "$.traits").alias("traits"))
    return listing_rows.unionByName(token_rows)


def norm_timestamps(pages: DataFrame) -> DataFrame:
    """Listing start and expiry dates as UTC timestamps ('' or junk NULL), and start as epoch seconds."""
    listings = ok_pages(pages, "listings").select(
        F.explode(vget("v", RECORD_PATHS["listings"], "array<variant>")).alias("e"))
    start = iso_to_timestamp(vget("e", "$.start_date"))
    return listings.select(
        vget("e", "$.order_hash").alias("order_hash"), start.alias("start_date"),
        iso_to_timestamp(vget("e", "$.expiration_date")).alias("expiration_date"),
        timestamp_to_epoch(start).alias("start_epoch"))


def norm_flatten_lists(pages: DataFrame) -> DataFrame:
    """Token movements of each transfer page as one flat list: single-token transfers
    first, then the items of every batch transfer (one level of nesting removed)."""
    rows = ok_pages(pages, "transfers").select(
        "fetched_at", "page_no", vget("v", RECORD_PATHS["transfers"], "array<variant>").alias("transfers"))
    nested = F.transform("transfers", lambda t: F.when(
        F.try_variant_get(t, "$.category", "string") == "erc1155",
        F.coalesce(F.try_variant_get(t, "$.erc1155Metadata", "variant"), F.parse_json(F.lit("[]"))))
        .otherwise(t))
    flat = flatten_one_level(nested)
    return rows.select("fetched_at", "page_no", F.size("transfers").alias("transfers"),
                       F.size(flat).alias("movements"),
                       F.to_json(flat).alias("items"))


# ---------------------------------------------------------------------------------
# Jobs


def _pages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "landed_pages")


def limit_pages_job(spark: SparkSession, root: str) -> DataFrame:
    return limit_pages(_pages(spark, root)).select("collection_slug", "page", "pos", "token_id", "contract_address")


def limit_records_job(spark: SparkSession, root: str) -> DataFrame:
    return limit_records(_pages(spark, root))


def norm_drop_null_entries_job(spark: SparkSession, root: str) -> DataFrame:
    return norm_drop_null_entries(_pages(spark, root))


def norm_optional_json_job(spark: SparkSession, root: str) -> DataFrame:
    return norm_optional_json(_pages(spark, root))


def norm_timestamps_job(spark: SparkSession, root: str) -> DataFrame:
    return norm_timestamps(_pages(spark, root))


def norm_flatten_lists_job(spark: SparkSession, root: str) -> DataFrame:
    return norm_flatten_lists(_pages(spark, root))


# ---------------------------------------------------------------------------------
# Reference SQL (DuckDB), used by the tests: the crawl walked with a recursive query.


def _walk_sql(endpoint: str, cursor_path: str, budget: int | None) -> str:
    limit = f"AND w.page < {budget}" if budget else ""
    return f"""
WITH RECURSIVE p AS (
  SELECT request['collection_slug'] AS slug, coalesce(request['cursor'], '') AS node,
         nullif(json_extract_string(body, '{cursor_path}'), '') AS nxt, body, fetched_at, page_no
  FROM landed_pages WHERE endpoint = '{endpoint}' AND http_status = 200 AND json_valid(body)
    AND request['collection_slug'] IS NOT NULL),
first AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY slug, node ORDER BY fetched_at, page_no, md5(body))
                         AS rn FROM p) WHERE rn = 1),
walk(slug, node, page, seen) AS (
  SELECT slug, node, 1, [node] FROM first WHERE node = ''
  UNION ALL
  SELECT f.slug, f.node, w.page + 1, list_append(w.seen, f.node)
  FROM walk w JOIN first c ON c.slug = w.slug AND c.node = w.node
              JOIN first f ON f.slug = w.slug AND f.node = c.nxt
  WHERE NOT list_contains(w.seen, f.node) {limit}),
taken AS (SELECT w.slug, w.page, f.body FROM walk w JOIN first f ON f.slug = w.slug AND f.node = w.node)
"""


LIMIT_PAGES_SQL = _walk_sql("nfts", "$.next", TOKEN_PAGE_BUDGET) + """,
items AS (SELECT slug, page, json_extract(body, '$.nfts[*]') AS arr FROM taken),
rows AS (SELECT slug, page, unnest(range(len(arr))) AS pos, unnest(arr) AS e FROM items)
SELECT slug AS collection_slug, CAST(page AS INTEGER) AS page, CAST(pos AS INTEGER) AS pos,
       json_extract_string(e, '$.identifier') AS token_id, json_extract_string(e, '$.contract') AS contract_address
FROM rows
"""

LIMIT_RECORDS_SQL = _walk_sql("market_events", "$.next", None) + f""",
items AS (SELECT slug, page, json_extract(body, '$.asset_events[*]') AS arr FROM taken),
rows AS (SELECT slug, page, unnest(range(len(arr))) AS pos, unnest(arr) AS e FROM items),
kept AS (
  SELECT slug, page, pos, json_extract_string(e, '$.event_type') AS event_type,
         to_timestamp(TRY_CAST(json_extract_string(e, '$.event_timestamp') AS BIGINT)) AS event_timestamp
  FROM rows
  WHERE CASE WHEN json_extract_string(e, '$.event_type') = 'order' THEN json_extract_string(e, '$.asset.collection')
             ELSE json_extract_string(e, '$.nft.collection') END = slug),
per_page AS (
  SELECT t.slug, t.page, coalesce(count(k.pos), 0) AS n FROM taken t LEFT JOIN kept k
    ON k.slug = t.slug AND k.page = t.page GROUP BY t.slug, t.page),
allowed AS (
  SELECT slug, page FROM (
    SELECT slug, page, coalesce(sum(n) OVER (PARTITION BY slug ORDER BY page
                                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before
    FROM per_page) WHERE page = 1 OR before < {EVENT_RECORD_CAP})
SELECT k.slug AS collection_slug, CAST(k.page AS INTEGER) AS page, CAST(k.pos AS INTEGER) AS pos, k.event_type,
       k.event_timestamp
FROM kept k JOIN allowed a ON a.slug = k.slug AND a.page = k.page
"""

NORM_TIMESTAMPS_SQL = """
WITH items AS (
  SELECT unnest(json_extract(body, '$.listings[*]')) AS e FROM landed_pages
  WHERE endpoint = 'listings' AND http_status = 200 AND json_valid(body)),
t AS (
  SELECT json_extract_string(e, '$.order_hash') AS order_hash,
         CASE WHEN trim(json_extract_string(e, '$.start_date')) <> ''
              THEN TRY_CAST(json_extract_string(e, '$.start_date') AS TIMESTAMPTZ) END AS start_date,
         CASE WHEN trim(json_extract_string(e, '$.expiration_date')) <> ''
              THEN TRY_CAST(json_extract_string(e, '$.expiration_date') AS TIMESTAMPTZ) END AS expiration_date
  FROM items)
SELECT order_hash, start_date, expiration_date, CAST(epoch(start_date) AS BIGINT) AS start_epoch FROM t
"""
