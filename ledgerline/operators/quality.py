"""Data-quality jobs over the stored tables, and keyed first-row deduplication.

Parquet enforces neither NOT NULL, nor primary keys, nor foreign keys, so these
jobs find what a relational store would have refused: missing required values,
repeated keys and orphan children. Every check is one aggregation per table with
map-side partial aggregation, so a very hot key costs one row per task before the
shuffle; foreign keys aggregate the child side first and anti-join the distinct
parent keys. ``dedupe_first`` keeps the first row of each key by an explicit
arrival order (``min_by``, also partially aggregated), not an
arbitrary row.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.sources.landed import ARRIVAL
from ledgerline.sources.marketplace import src_nfts
from ledgerline.tables import PRIMARY_KEYS, read_table

NULL_TEXT = "\\N"

# Columns that must not be NULL, per stored table (empty text is allowed), and the
# longest allowed collection name.
REQUIRED = {
    "nft_events": ["token_id", "contract_address", "collection_slug", "game_id", "seller", "event_timestamp"],
    "collection_dynamic": ["collection_slug", "event_timestamp"],
    "nft": ["collection_slug", "token_id", "contract_address", "token_standard", "is_nsfw", "is_disabled"],
    "collection": ["opensea_slug", "name", "description", "owner", "category", "is_nsfw", "created_date",
                   "updated_at"],
}
NAME_MAX_LENGTH = 50
CHECKED_TABLES = ["nft_events", "collection_dynamic", "nft", "collection"]

# Foreign keys: (relation, child table, child columns, parent table, parent columns).
FOREIGN_KEYS = [
    ("nft_events->nft", "nft_events", ["contract_address", "token_id"], "nft", ["contract_address", "token_id"]),
    ("nft_events->collection", "nft_events", ["collection_slug"], "collection", ["opensea_slug"]),
    ("nft->collection", "nft", ["collection_slug"], "collection", ["opensea_slug"]),
    ("collection_dynamic->collection", "collection_dynamic", ["collection_slug"], "collection", ["opensea_slug"]),
]


# ---------------------------------------------------------------------------------
# First row per key


def dedupe_first(rows: DataFrame, keys: Sequence[str], order: Sequence[str] = tuple(ARRIVAL)) -> DataFrame:
    """Drops rows with a NULL key part, then keeps each key's first row by ``order``.

    ``order`` columns must be non-NULL and together unique within a key (arrival
    order is). ``min_by`` over the order columns picks the row; the aggregate is
    computed partially before the shuffle, so a hot key ships one row per task.
    """
    keys = list(keys)
    order = list(order)
    rest = [c for c in rows.columns if c not in keys and c not in order]
    cond = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    first = F.min_by(F.struct(*[F.col(c) for c in order + rest]), F.struct(*[F.col(c) for c in order])).alias("first")
    picked = rows.where(cond).groupBy(*keys).agg(first)
    return picked.select(*keys, *[F.col(f"first.{c}").alias(c) for c in order + rest]).select(*rows.columns)


def dedupe_first_tokens(pages: DataFrame) -> DataFrame:
    rows = src_nfts(pages).rows.select("token_id", "contract_address", "collection_slug", "name", "updated_at",
                                       *ARRIVAL)
    return dedupe_first(rows, ["token_id", "contract_address"])


# ---------------------------------------------------------------------------------
# High-water marks


def latest_event(events: DataFrame) -> DataFrame:
    """Newest event time of each collection: the forward-sync high-water mark."""
    rows = events.where(F.col("collection_slug").isNotNull() & F.col("event_timestamp").isNotNull())
    return rows.groupBy("collection_slug").agg(F.max("event_timestamp").alias("event_timestamp"))


def earliest_event(collections: DataFrame, events: DataFrame) -> DataFrame:
    """Oldest event time of each stored collection (NULL when it has none): the backfill bound."""
    oldest = (events.where(F.col("collection_slug").isNotNull())
              .groupBy("collection_slug").agg(F.min("event_timestamp").alias("earliest")))
    left = collections.select("opensea_slug", "created_date")
    joined = left.join(oldest, left["opensea_slug"] == oldest["collection_slug"], "left")
    return joined.select("opensea_slug", "created_date", "earliest")


# ---------------------------------------------------------------------------------
# Checks


def key_text(cols: Sequence[str], df: DataFrame) -> Column:
    """Key values joined by '|': timestamps as epoch microseconds, NULL as \\N."""
    types = dict(df.dtypes)
    parts = []
    for c in cols:
        value = F.unix_micros(F.col(c)).cast("string") if types[c] == "timestamp" else F.col(c).cast("string")
        parts.append(F.coalesce(value, F.lit(NULL_TEXT)))
    return F.concat_ws("|", *parts)


def _stacked(df: DataFrame, pairs: list[tuple[str, Column]], name: str, value: str) -> DataFrame:
    """One aggregate row turned into (name, value) rows."""
    agg = df.agg(*[v.alias(f"c{i}") for i, (_, v) in enumerate(pairs)])
    stack = ", ".join(f"'{n}', c{i}" for i, (n, _) in enumerate(pairs))
    return agg.selectExpr(f"stack({len(pairs)}, {stack}) AS ({name}, {value})")


def required_counts(table: str, df: DataFrame) -> DataFrame:
    """Violations of each rule of one table, zeros included: (table_name, rule, violations)."""
    pairs = [(c, F.count_if(F.col(c).isNull())) for c in REQUIRED[table]]
    if table == "collection":
        pairs.append(("name_length", F.count_if(F.char_length("name") > NAME_MAX_LENGTH)))
    out = _stacked(df, pairs, "rule", "violations")
    return out.select(F.lit(table).alias("table_name"), "rule", F.col("violations").cast("long"))


def check_required(tables: dict[str, DataFrame]) -> DataFrame:
    parts = [required_counts(t, tables[t]) for t in CHECKED_TABLES]
    return reduce(DataFrame.unionByName, parts).where(F.col("violations") > 0)


def repeated_keys(table: str, df: DataFrame) -> DataFrame:
    keys = PRIMARY_KEYS[table]
    counted = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("occurrences")).where(F.col("occurrences") > 1)
    return counted.select(F.lit(table).alias("table_name"), key_text(keys, counted).alias("key_text"),
                          "occurrences")


def check_primary_keys(tables: dict[str, DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, [repeated_keys(t, tables[t]) for t in CHECKED_TABLES])


def orphans(relation: str, child: DataFrame, child_cols: list[str], parent: DataFrame,
            parent_cols: list[str]) -> DataFrame:
    """Child keys with no parent row (exact text); keys with a NULL part are not orphans."""
    cond = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in child_cols])
    counted = child.where(cond).groupBy(*child_cols).agg(F.count(F.lit(1)).alias("orphan_rows"))
    parents = parent.select(*[F.col(p).alias(c) for p, c in zip(parent_cols, child_cols)]).distinct()
    missing = counted.join(parents, child_cols, "left_anti")
    return missing.select(F.lit(relation).alias("relation"), key_text(child_cols, missing).alias("key_text"),
                          "orphan_rows")


def check_foreign_keys(tables: dict[str, DataFrame]) -> DataFrame:
    parts = [orphans(rel, tables[child], ccols, tables[parent], pcols)
             for rel, child, ccols, parent, pcols in FOREIGN_KEYS]
    return reduce(DataFrame.unionByName, parts)


def validate_stored_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """Every check of every table with its failing row count, zeros included."""
    required = [required_counts(t, tables[t]).select(
        "table_name", F.concat(F.lit("required:"), F.col("rule")).alias("check"),
        F.col("violations").alias("failing_rows")) for t in CHECKED_TABLES]
    keys = []
    for t in CHECKED_TABLES:
        dup = repeated_keys(t, tables[t]).agg(F.sum("occurrences").alias("n"))
        keys.append(dup.select(F.lit(t).alias("table_name"), F.lit("primary_key").alias("check"),
                               F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("failing_rows")))
    fks = []
    for rel, child, ccols, parent, pcols in FOREIGN_KEYS:
        lost = orphans(rel, tables[child], ccols, tables[parent], pcols).agg(F.sum("orphan_rows").alias("n"))
        fks.append(lost.select(F.lit(child).alias("table_name"), F.lit(f"foreign_key:{rel}").alias("check"),
                               F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("failing_rows")))
    return reduce(DataFrame.unionByName, required + keys + fks)


def stored_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {t: read_table(spark, root, t) for t in CHECKED_TABLES}


# ---------------------------------------------------------------------------------
# Reference SQL (DuckDB), used by the tests


def _key_sql(cols: Sequence[str], timestamps: Sequence[str] = ("event_timestamp",)) -> str:
    parts = []
    for c in cols:
        value = f"CAST(epoch_us({c}) AS VARCHAR)" if c in timestamps else f"CAST({c} AS VARCHAR)"
        parts.append(f"coalesce({value}, '\\N')")
    return " || '|' || ".join(parts)


LATEST_EVENT_SQL = """
SELECT collection_slug, max(event_timestamp) AS event_timestamp FROM nft_events
WHERE collection_slug IS NOT NULL AND event_timestamp IS NOT NULL GROUP BY collection_slug
"""

EARLIEST_EVENT_SQL = """
SELECT c.opensea_slug, c.created_date,
       (SELECT min(e.event_timestamp) FROM nft_events e WHERE e.collection_slug = c.opensea_slug) AS earliest
FROM collection c
"""

CHECK_PRIMARY_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, {_key_sql(PRIMARY_KEYS[t])} AS key_text, count(*) AS occurrences "
    f"FROM {t} GROUP BY ALL HAVING count(*) > 1"
    for t in CHECKED_TABLES)

CHECK_REQUIRED_SQL = "SELECT * FROM (\n" + "\nUNION ALL\n".join(
    [f"SELECT '{t}' AS table_name, '{c}' AS rule, count(*) FILTER (WHERE {c} IS NULL) AS violations FROM {t}"
     for t in CHECKED_TABLES for c in REQUIRED[t]]
    + [f"SELECT 'collection', 'name_length', count(*) FILTER (WHERE length(name) > {NAME_MAX_LENGTH}) "
       "FROM collection"]) + "\n) WHERE violations > 0"

CHECK_FOREIGN_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{rel}' AS relation, {_key_sql(ccols)} AS key_text, count(*) AS orphan_rows FROM {child} ch "
    f"WHERE {' AND '.join(f'{c} IS NOT NULL' for c in ccols)} AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE "
    f"{' AND '.join(f'p.{p} = ch.{c}' for p, c in zip(pcols, ccols))}) GROUP BY ALL"
    for rel, child, ccols, parent, pcols in FOREIGN_KEYS)

VALIDATE_STORED_TABLES_SQL = "\nUNION ALL\n".join(
    [f"SELECT '{t}' AS table_name, 'required:{c}' AS check, count(*) FILTER (WHERE {c} IS NULL) AS failing_rows "
     f"FROM {t}" for t in CHECKED_TABLES for c in REQUIRED[t]]
    + [f"SELECT 'collection', 'required:name_length', count(*) FILTER (WHERE length(name) > {NAME_MAX_LENGTH}) "
       "FROM collection"]
    + [f"SELECT '{t}', 'primary_key', coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM {t} GROUP BY "
       f"{', '.join(PRIMARY_KEYS[t])} HAVING count(*) > 1)" for t in CHECKED_TABLES]
    + [f"SELECT '{child}', 'foreign_key:{rel}', coalesce(sum(orphan_rows), 0) FROM ("
       f"SELECT count(*) AS orphan_rows FROM {child} ch WHERE {' AND '.join(f'{c} IS NOT NULL' for c in ccols)} "
       f"AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE "
       f"{' AND '.join(f'p.{p} = ch.{c}' for p, c in zip(pcols, ccols))}))"
       for rel, child, ccols, parent, pcols in FOREIGN_KEYS])


# ---------------------------------------------------------------------------------
# Jobs


def dedupe_first_job(spark: SparkSession, root: str) -> DataFrame:
    return dedupe_first_tokens(read_table(spark, root, "landed_pages"))


def latest_event_job(spark: SparkSession, root: str) -> DataFrame:
    return latest_event(read_table(spark, root, "nft_events"))


def earliest_event_job(spark: SparkSession, root: str) -> DataFrame:
    return earliest_event(read_table(spark, root, "collection"), read_table(spark, root, "nft_events"))


def check_required_job(spark: SparkSession, root: str) -> DataFrame:
    return check_required(stored_tables(spark, root))


def check_primary_keys_job(spark: SparkSession, root: str) -> DataFrame:
    return check_primary_keys(stored_tables(spark, root))


def check_foreign_keys_job(spark: SparkSession, root: str) -> DataFrame:
    return check_foreign_keys(stored_tables(spark, root))


def validate_stored_tables_job(spark: SparkSession, root: str) -> DataFrame:
    return validate_stored_tables(stored_tables(spark, root))

DEDUPE_FIRST_SQL = """
WITH pages AS (
  SELECT fetched_at, page_no, json_extract(body, '$.nfts[*]') AS items FROM landed_pages
  WHERE endpoint = 'nfts' AND http_status = 200 AND json_valid(body)),
items AS (SELECT fetched_at, page_no, unnest(range(len(items))) AS pos, unnest(items) AS e FROM pages),
tokens AS (
  SELECT json_extract_string(e, '$.identifier') AS token_id, json_extract_string(e, '$.contract') AS contract_address,
         json_extract_string(e, '$.collection') AS collection_slug, json_extract_string(e, '$.name') AS name,
         CASE WHEN trim(json_extract_string(e, '$.updated_at')) <> ''
              THEN TRY_CAST(json_extract_string(e, '$.updated_at') AS TIMESTAMPTZ) END AS updated_at,
         fetched_at, page_no, CAST(pos AS INTEGER) AS pos
  FROM items)
SELECT token_id, contract_address, collection_slug, name, updated_at, fetched_at, page_no, pos FROM (
  SELECT *, row_number() OVER (PARTITION BY token_id, contract_address ORDER BY fetched_at, page_no, pos) AS rn
  FROM tokens WHERE token_id IS NOT NULL AND contract_address IS NOT NULL AND collection_slug IS NOT NULL)
WHERE rn = 1
"""
