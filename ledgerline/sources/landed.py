"""Landed API responses: the raw table every loader reads.

One row of ``landed_pages`` is one HTTP response: the endpoint, the call's
parameters (``request``), when and in which page of a crawl it was fetched, the
status and the body text. Bodies are parsed once into a VARIANT and fields are
read with ``try_variant_get``, so a truncated body or a field of the wrong type
gives NULL instead of failing the job. Loaders keep ``(fetched_at, page_no, pos)``
as the arrival order of every record.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.tables import read_table

ARRIVAL = ["fetched_at", "page_no", "pos"]

# Where each paged feed keeps its cursor and its record list.
CURSOR_PATHS = {
    "nfts": "$.next",
    "listings": "$.next",
    "market_events": "$.next",
    "sales": "$.pageKey",
    "transfers": "$.result.pageKey",
}
RECORD_PATHS = {
    "nfts": "$.nfts",
    "listings": "$.listings",
    "market_events": "$.asset_events",
    "sales": "$.nftSales",
    "transfers": "$.result.transfers",
    "erc20": "$.result",
}

REJECT_COLUMNS = ["endpoint", "fetched_at", "page_no", "pos", "reason", "record"]
REJECT_DDL = "endpoint string, fetched_at timestamp, page_no int, pos int, reason string, record string"


@dataclass
class Parsed:
    """Rows a loader accepted, and the rejects with a reason each."""

    rows: DataFrame
    rejects: DataFrame


def body_variant() -> Column:
    return F.try_parse_json(F.col("body"))


def vget(v: Column | str, path: str, type_: str = "string") -> Column:
    """A field of a VARIANT, cast to ``type_``; NULL when absent or not castable."""
    col = F.col(v) if isinstance(v, str) else v
    return F.try_variant_get(col, path, type_)


def json_text(v: Column | str, path: str) -> Column:
    """A field of a VARIANT as JSON text (strings stay quoted); NULL when absent or JSON null."""
    value = vget(v, path, "variant")
    return F.when(value.isNotNull() & ~F.is_variant_null(value), F.to_json(value))


def has_key(v: Column | str, path: str) -> Column:
    """True when the key is present, even with a JSON null value."""
    col = F.col(v) if isinstance(v, str) else v
    return F.try_variant_get(col, path, "variant").isNotNull()


def req(key: str) -> Column:
    """A request parameter; NULL when the call did not pass it."""
    return F.try_element_at(F.col("request"), F.lit(key))


def landed(pages: DataFrame, endpoint: str | list[str]) -> DataFrame:
    """Responses of one endpoint (a filter on a partition column when pages are laid out so)."""
    if isinstance(endpoint, str):
        return pages.where(F.col("endpoint") == endpoint)
    return pages.where(F.col("endpoint").isin(*endpoint))


def ok_pages(pages: DataFrame, endpoint: str | list[str]) -> DataFrame:
    """HTTP 200 responses of an endpoint whose body parses, with the body as ``v``."""
    rows = landed(pages, endpoint).where(F.col("http_status") == 200)
    return rows.withColumn("v", body_variant()).where(F.col("v").isNotNull())


def records(pages: DataFrame, endpoint: str, path: str | None = None) -> DataFrame:
    """One row per element of a page's record list, with its 0-based ``pos`` as ``e``.

    A body that does not parse has no list and so no rows; a filter on it would parse
    every body a second time.
    """
    path = path or RECORD_PATHS[endpoint]
    rows = landed(pages, endpoint).where(F.col("http_status") == 200).withColumn("v", body_variant())
    return rows.select("*", F.posexplode(vget("v", path, "array<variant>")).alias("pos", "e"))


def page_rejects(pages: DataFrame, endpoint: str) -> DataFrame:
    """Responses of an endpoint that are not HTTP 200 or whose body does not parse."""
    rows = landed(pages, endpoint).withColumn("v", body_variant())
    bad = rows.where((F.col("http_status") != 200) | F.col("v").isNull())
    return bad.select(
        "endpoint", "fetched_at", "page_no", F.lit(None).cast("int").alias("pos"),
        F.when(F.col("http_status") != 200, F.concat(F.lit("http status "), F.col("http_status").cast("string")))
        .otherwise(F.lit("body is not valid JSON")).alias("reason"),
        F.col("body").alias("record"))


def record_rejects(rows: DataFrame, reason: Column) -> DataFrame:
    """Rejects from exploded records: ``reason`` is NULL for accepted rows."""
    return rows.where(reason.isNotNull()).select(
        "endpoint", "fetched_at", "page_no", "pos", reason.alias("reason"),
        F.to_json(F.col("e")).alias("record"))


def scan_pages(pages: DataFrame) -> DataFrame:
    """Every landed page with its cursor, record count and end-of-feed flag."""
    v = body_variant()
    rows = pages.withColumn("v", v)
    cursor = None
    count = None
    for endpoint, path in CURSOR_PATHS.items():
        cond = F.col("endpoint") == endpoint
        cursor = (F.when(cond, vget("v", path)) if cursor is None
                  else cursor.when(cond, vget("v", path)))
    for endpoint, path in RECORD_PATHS.items():
        cond = F.col("endpoint") == endpoint
        size = F.size(vget("v", path, "array<variant>")).cast("int")
        size = F.when(size >= 0, size)
        count = F.when(cond, size) if count is None else count.when(cond, size)
    next_cursor = F.when(cursor != "", cursor)
    return rows.select(
        "endpoint", "fetched_at", "page_no", "http_status",
        req("cursor").alias("request_cursor"),
        next_cursor.alias("next_cursor"),
        count.alias("record_count"),
        (next_cursor.isNull() | F.coalesce(count == 0, F.lit(False))).alias("is_last"),
    )


def src_pages_job(spark: SparkSession, root: str) -> DataFrame:
    return scan_pages(read_table(spark, root, "landed_pages"))


# Reference SQL (DuckDB), used by the tests

SRC_PAGES_SQL = """
WITH t AS (SELECT *, json_valid(body) AS ok, request['cursor'] AS request_cursor FROM landed_pages),
c AS (
  SELECT endpoint, fetched_at, page_no, http_status, request_cursor,
         nullif(CASE WHEN NOT ok THEN NULL
                     WHEN endpoint IN ('nfts', 'listings', 'market_events') THEN json_extract_string(body, '$.next')
                     WHEN endpoint = 'sales' THEN json_extract_string(body, '$.pageKey')
                     WHEN endpoint = 'transfers' THEN json_extract_string(body, '$.result.pageKey') END, '')
             AS next_cursor,
         CASE WHEN ok THEN CASE endpoint WHEN 'nfts' THEN '$.nfts' WHEN 'listings' THEN '$.listings'
                                         WHEN 'market_events' THEN '$.asset_events' WHEN 'sales' THEN '$.nftSales'
                                         WHEN 'transfers' THEN '$.result.transfers' WHEN 'erc20' THEN '$.result' END
         END AS list_path, body
  FROM t)
SELECT endpoint, fetched_at, page_no, http_status, request_cursor, next_cursor,
       CAST(CASE WHEN list_path IS NOT NULL AND json_type(body, list_path) = 'ARRAY'
                 THEN json_array_length(body, list_path) END AS INTEGER) AS record_count,
       next_cursor IS NULL OR coalesce(CASE WHEN list_path IS NOT NULL AND json_type(body, list_path) = 'ARRAY'
                                            THEN json_array_length(body, list_path) END = 0, false) AS is_last
FROM c
"""
