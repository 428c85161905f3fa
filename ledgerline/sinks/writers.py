"""Keyed loads into stored tables, and the physical layouts of the large tables.

* ``insert_ignore``: rows whose key is new are appended; stored rows win. The
  batch is first reduced to its first row per key (arrival order), then
  anti-joined with the stored keys, so a rerun inserts nothing.
* ``upsert``: a batch row replaces the stored row of its key entirely (NULLs
  included); published as a new snapshot.
* ``merge_collections``: upsert of collections, then of their fees and contracts;
  payment tokens are not merged and no child row is deleted.
* ``strict_append``: all checks first, then one append; any failure raises an
  error naming the check and leaves the table as it was.
* ``write_time_partitioned``: events laid out by UTC month and a contract shard,
  so time and contract filters prune to a few folders.
* ``write_clustered``: range-partitioned, sorted, zstd-compressed files.
* ``append_json_lines``: append-only JSON Lines datasets for crawl logs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.quality import NAME_MAX_LENGTH, REQUIRED, dedupe_first
from ledgerline.session import cut_lineage, fresh_dir
from ledgerline.sinks.store import StoredTable, exists
from ledgerline.sources.landed import ARRIVAL
from ledgerline.sources.marketplace import src_collections, src_contracts, src_fees, src_nfts
from ledgerline.tables import PRIMARY_KEYS, conform, read_table, schema_of, table_path

EVENT_SHARDS = 5


class LoadCheckFailed(Exception):
    """A strict append was refused; the message names the failed check."""


def stored(spark: SparkSession, name: str, path: str | None = None, base: str | None = None) -> StoredTable:
    """A stored table of the warehouse schema, in a new folder unless ``path`` is given."""
    return StoredTable(spark, path or fresh_dir(spark, name), schema_of(name), base, name)


# ---------------------------------------------------------------------------------
# Keyed writes


def insert_ignore(table: StoredTable, batch: DataFrame, keys: list[str],
                  order: list[str] | None = None, time_key: str | None = None) -> DataFrame:
    """Appends batch rows whose key is not stored; returns the rows it inserted.

    The inserted rows are materialised once (reliable checkpoint) so that the
    append and the returned rows agree, and the stored side of the anti-join is
    read before the append. When the key holds a time column (``time_key``), only
    stored rows inside the batch's time range can clash, so the stored side is
    filtered to it and the scan skips the rest (partitions, row groups).
    """
    first = dedupe_first(batch, keys, order or ARRIVAL)
    stored_keys = table.read().select(*keys)
    if time_key is not None:
        first = cut_lineage(first)
        lo, hi = first.agg(F.min(time_key), F.max(time_key)).first()
        if lo is None:
            stored_keys = stored_keys.limit(0)
        else:
            stored_keys = stored_keys.where(F.col(time_key).between(F.lit(lo), F.lit(hi)))
    new = first.join(stored_keys, keys, "left_anti")
    new = cut_lineage(conform(new, table.name, keep=[c for c in (order or ARRIVAL) if c in new.columns]))
    table.append(new)
    return new


def upsert(table: StoredTable, batch: DataFrame, keys: list[str], order: list[str]) -> None:
    """Each batch key's first row (by ``order``) replaces the stored row(s) of that key."""
    first = dedupe_first(batch, keys, order)
    kept = table.read().join(first.select(*keys), keys, "left_anti")
    table.replace(kept.unionByName(conform(first, table.name)))


def collection_batch(pages: DataFrame, games: DataFrame) -> DataFrame:
    """Collection rows of the landed responses as the stored table receives them.

    Fields the collection response does not feed (project, wiki, telegram and
    marketplace URLs) are NULL; ``updated_at`` is the response's fetch time.
    """
    rows = src_collections(pages, games).rows
    return rows.select(
        *[F.lit(None).cast("string").alias(c) if c in ("wiki_url", "telegram_url", "project_url", "opensea_url")
          else F.col(c) for c in rows.columns if c not in ("fetched_at", "page_no")],
        F.col("fetched_at").alias("updated_at"), "fetched_at", "page_no")


def merge_collections(collections: StoredTable, fees: StoredTable, contracts: StoredTable,
                      pages: DataFrame, games: DataFrame) -> None:
    """Parent first: collections, then fees and contracts of the same responses."""
    upsert(collections, collection_batch(pages, games), ["opensea_slug"], ["fetched_at", "page_no"])
    named = (pages.where(F.col("endpoint") == "collection")
             .where(F.coalesce(F.get_json_object("body", "$.collection"), F.lit("")) != ""))
    upsert(fees, src_fees(named), PRIMARY_KEYS["fee"], ARRIVAL)
    upsert(contracts, src_contracts(named), PRIMARY_KEYS["contract"], ARRIVAL)


def strict_append(table: StoredTable, batch: DataFrame, name: str) -> None:
    """Appends the whole batch only if every check passes; otherwise raises, writing nothing."""
    keys = PRIMARY_KEYS[name]
    checks = [F.count_if(F.col(c).isNull()).alias(f"required:{c}") for c in REQUIRED.get(name, [])]
    if "name" in batch.columns:
        checks.append(F.count_if(F.char_length("name") > NAME_MAX_LENGTH).alias("name_length"))
    failed = [k for k, v in batch.agg(*checks).first().asDict().items() if v] if checks else []
    if batch.groupBy(*keys).count().where("count > 1").limit(1).count():
        failed.append("key repeated in batch")
    if batch.join(table.read().select(*keys), keys, "left_semi").limit(1).count():
        failed.append("key already stored")
    if failed:
        raise LoadCheckFailed(f"strict append to {name} refused: {', '.join(failed)}")
    table.append(conform(batch, name))


# ---------------------------------------------------------------------------------
# Layouts


def event_shard(contract: str = "contract_address") -> F.Column:
    """One of five buckets, fixed per contract address (exact text)."""
    return F.pmod(F.xxhash64(F.col(contract)), F.lit(EVENT_SHARDS)).cast("int")


def write_time_partitioned(events: DataFrame, path: str) -> None:
    """Events laid out as ``period=<month>/shard=<n>``.

    The rebalance hint lets adaptive execution split a hot (month, shard) over
    several tasks instead of sending it to one, while keeping few files each.
    """
    laid = events.withColumn("period", F.trunc(F.to_date("event_timestamp"), "month")) \
        .withColumn("shard", event_shard())
    (laid.hint("rebalance", "period", "shard").sortWithinPartitions("period", "shard")
     .write.mode("errorifexists").option("compression", "zstd").partitionBy("period", "shard").parquet(path))


def read_time_partitioned(spark: SparkSession, path: str, month: str | None = None,
                          contract: str | None = None) -> DataFrame:
    """Reads the layout back; a month and a contract prune to one folder."""
    rows = spark.read.parquet(path)
    if month is not None:
        rows = rows.where(F.col("period") == F.trunc(F.to_date(F.lit(month)), "month"))
    if contract is not None:
        shard = F.pmod(F.xxhash64(F.lit(contract)), F.lit(EVENT_SHARDS)).cast("int")
        rows = rows.where((F.col("shard") == shard) & (F.col("contract_address") == contract))
    return rows


def write_clustered(rows: DataFrame, path: str, by: list[str], partitions: int | None = None) -> None:
    """Range-partitioned and sorted by ``by`` so each file covers a narrow key range.

    Range bounds come from a sample, so a hot leading key is split on the next
    column instead of landing in one task.
    """
    # As many output files as the scan has input splits (spark.sql.files.maxPartitionBytes).
    n = partitions or max(rows.rdd.getNumPartitions(), 1)
    (rows.repartitionByRange(n, *by).sortWithinPartitions(*by)
     .write.mode("errorifexists").option("compression", "zstd").parquet(path))


def append_json_lines(rows: DataFrame, path: str) -> None:
    """Appends rows to a JSON Lines folder, creating it when absent; earlier files stay."""
    rows.write.mode("append").option("compression", "none") \
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").json(path)


def read_json_lines(spark: SparkSession, path: str, schema) -> DataFrame:
    return spark.read.schema(schema).option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").json(path)


# ---------------------------------------------------------------------------------
# Jobs: each loads into tables in a new folder under the shared work folder, runs
# the load twice where a rerun must change nothing, and returns what it reads back.


def write_insert_ignore_job(spark: SparkSession, root: str) -> DataFrame:
    nft = stored(spark, "nft", base=table_path(root, "nft"))
    batch = src_nfts(read_table(spark, root, "landed_pages")).rows
    for _ in range(2):
        insert_ignore(nft, batch, PRIMARY_KEYS["nft"])
    return nft.read().select("collection_slug", "token_id", "contract_address", "token_standard", "name",
                             "is_disabled", "traits")


def write_upsert_job(spark: SparkSession, root: str) -> DataFrame:
    table = stored(spark, "collection", base=table_path(root, "collection"))
    batch = collection_batch(read_table(spark, root, "landed_pages"), read_table(spark, root, "games"))
    for _ in range(2):
        upsert(table, batch, ["opensea_slug"], ["fetched_at", "page_no"])
    return table.read().select("opensea_slug", "name", "description", "owner", "category", "is_nsfw",
                               "twitter_url", "discord_url", "created_date")


def write_merge_collection_job(spark: SparkSession, root: str) -> DataFrame:
    collections = stored(spark, "collection", base=table_path(root, "collection"))
    fees, contracts = stored(spark, "fee"), stored(spark, "contract")
    pages, games = read_table(spark, root, "landed_pages"), read_table(spark, root, "games")
    for _ in range(2):
        merge_collections(collections, fees, contracts, pages, games)
    return contracts.read().select("collection_slug", "contract_address", "chain")


def write_strict_append_job(spark: SparkSession, root: str) -> DataFrame:
    table = stored(spark, "collection", base=table_path(root, "collection"))
    batch = collection_batch(read_table(spark, root, "landed_pages"), read_table(spark, root, "games"))
    try:
        strict_append(table, batch, "collection")
    except LoadCheckFailed:
        pass  # the table is left exactly as it was; the caller sees it unchanged
    return table.read().select("opensea_slug", "name", "created_date")


def write_time_partitioned_job(spark: SparkSession, root: str) -> DataFrame:
    path = fresh_dir(spark, "nft_events_by_month")
    write_time_partitioned(read_table(spark, root, "nft_events"), path)
    return spark.read.parquet(path).select("transaction_hash", "token_id", "contract_address", "buyer", "seller",
                                           "event_type", "event_timestamp", "period", "shard")


def write_clustered_job(spark: SparkSession, root: str) -> DataFrame:
    snapshots, tokens = fresh_dir(spark, "collection_dynamic_clustered"), fresh_dir(spark, "nft_clustered")
    dynamic = read_table(spark, root, "collection_dynamic")
    write_clustered(dynamic, snapshots, ["collection_slug", "event_timestamp"])
    write_clustered(read_table(spark, root, "nft"), tokens, ["collection_slug", "contract_address", "token_id"])
    return spark.read.schema(dynamic.schema).parquet(snapshots)


def write_json_append_job(spark: SparkSession, root: str) -> DataFrame:
    path = fresh_dir(spark, "crawl_log")
    rows = read_table(spark, root, "collection")
    for _ in range(2):
        append_json_lines(rows, path)
    return read_json_lines(spark, path, rows.schema).select("opensea_slug", "name", "description", "created_date")


def union_all(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def reset_tables(tables: dict[str, StoredTable]) -> None:
    """Empties every stored table by publishing an empty snapshot; earlier snapshots stay on
    disk, so a reset can be repeated and never deletes data it did not write."""
    for table in tables.values():
        table.replace(table.spark.createDataFrame([], table.schema))


def write_reset_tables_job(spark: SparkSession, root: str) -> DataFrame:
    """Every warehouse table, seeded from the folder where it exists, reset twice; returns row counts."""
    tables = {name: stored(spark, name, base=table_path(root, name) if exists(spark, table_path(root, name))
                           else None) for name in PRIMARY_KEYS}
    for _ in range(2):
        reset_tables(tables)
    return union_all([t.read().agg(F.count(F.lit(1)).alias("rows")).select(F.lit(n).alias("table_name"), "rows")
                      for n, t in tables.items()])


# ---------------------------------------------------------------------------------
# Reference SQL (DuckDB), used by the tests

_COLLECTION_BATCH_CTE = """
WITH batch AS (
  SELECT json_extract_string(body, '$.collection') AS opensea_slug, json_extract_string(body, '$.name') AS name,
         json_extract_string(body, '$.description') AS description, json_extract_string(body, '$.owner') AS owner,
         json_extract_string(body, '$.category') AS category,
         TRY_CAST(json_extract_string(body, '$.is_nsfw') AS BOOLEAN) AS is_nsfw,
         json_extract_string(body, '$.twitter_username') AS twitter_url,
         json_extract_string(body, '$.discord_url') AS discord_url,
         CASE WHEN trim(json_extract_string(body, '$.created_date')) <> ''
              THEN TRY_CAST(json_extract_string(body, '$.created_date') AS TIMESTAMPTZ) END AS created_date,
         fetched_at AS updated_at, fetched_at, page_no
  FROM landed_pages WHERE endpoint = 'collection' AND http_status = 200 AND json_valid(body)
    AND coalesce(json_extract_string(body, '$.collection'), '') <> ''),
kept AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY opensea_slug ORDER BY fetched_at, page_no) AS rn
                        FROM batch) WHERE rn = 1)
"""

WRITE_UPSERT_SQL = _COLLECTION_BATCH_CTE + """
SELECT opensea_slug, name, description, owner, category, is_nsfw, twitter_url, discord_url, created_date
FROM collection WHERE opensea_slug NOT IN (SELECT opensea_slug FROM kept)
UNION ALL
SELECT opensea_slug, name, description, owner, category, is_nsfw, twitter_url, discord_url, created_date FROM kept
"""

WRITE_STRICT_APPEND_SQL = _COLLECTION_BATCH_CTE + f""",
failed AS (
  SELECT (SELECT count(*) FROM batch WHERE opensea_slug IS NULL OR name IS NULL OR description IS NULL
            OR owner IS NULL OR category IS NULL OR is_nsfw IS NULL OR created_date IS NULL OR updated_at IS NULL
            OR length(name) > {NAME_MAX_LENGTH}) > 0
      OR (SELECT count(*) FROM (SELECT opensea_slug FROM batch GROUP BY 1 HAVING count(*) > 1)) > 0
      OR (SELECT count(*) FROM batch WHERE opensea_slug IN (SELECT opensea_slug FROM collection)) > 0 AS refused)
SELECT opensea_slug, name, created_date FROM collection
UNION ALL
SELECT opensea_slug, name, created_date FROM batch WHERE NOT (SELECT refused FROM failed)
"""

WRITE_MERGE_COLLECTION_SQL = """
WITH pages AS (
  SELECT request['collection_slug'] AS collection_slug, fetched_at, page_no,
         json_extract(body, '$.contracts[*]') AS arr FROM landed_pages
  WHERE endpoint = 'collection' AND http_status = 200 AND json_valid(body)
    AND coalesce(json_extract_string(body, '$.collection'), '') <> ''),
items AS (SELECT collection_slug, fetched_at, page_no, unnest(range(len(arr))) AS pos, unnest(arr) AS e FROM pages),
c AS (SELECT collection_slug, json_extract_string(e, '$.address') AS contract_address,
             json_extract_string(e, '$.chain') AS chain, fetched_at, page_no, pos FROM items)
SELECT collection_slug, contract_address, chain FROM (
  SELECT *, row_number() OVER (PARTITION BY contract_address, chain ORDER BY fetched_at, page_no, pos) AS rn
  FROM c WHERE contract_address IS NOT NULL AND chain IS NOT NULL) WHERE rn = 1
"""

WRITE_CLUSTERED_SQL = "SELECT * FROM collection_dynamic"

WRITE_JSON_APPEND_SQL = """
SELECT opensea_slug, name, description, created_date FROM collection
UNION ALL
SELECT opensea_slug, name, description, created_date FROM collection
"""
