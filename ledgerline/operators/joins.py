"""Lookups re-expressed as joins: game tags, block times, as-of blocks, ERC-20 ranges.

* Game tag: the first game (by priority) whose id occurs in a collection slug,
  case-sensitively; no match gives '' for both id and name.
* Block time: equi-join on (chain, block_number); repeated block rows are collapsed
  first so they never multiply events.
* As-of block: the largest block at or before a time. Blocks and probes are bucketed
  by hour; a probe's answer comes from its own hour and from a summary of the earlier
  ones, so no task sees a whole chain or a whole day of probes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.tables import read_table

HOUR_MICROS = 3_600_000_000


def join_game_tag(slugs: DataFrame, games: DataFrame, slug_col: str = "collection_slug") -> DataFrame:
    """Adds game_id and game_name to distinct slugs.

    A slug's substrings of each length that a game id has are joined with the ids by
    equality, so a longer game list adds rows to join but no comparison of all with all.
    An empty game id occurs in every slug.
    """
    distinct = slugs.select(F.col(slug_col).alias("_slug")).distinct()
    ids = games.groupBy("game_id").agg(F.min(F.struct("priority", "game_name")).alias("_game"))
    lengths = sorted(r[0] for r in ids.select(F.length("game_id")).where("game_id is not null").distinct().collect())
    parts = F.concat(F.array().cast("array<string>"), *[_substrings(F.col("_slug"), size) for size in lengths])
    found = distinct.select("_slug", F.explode(F.array_distinct(parts)).alias("game_id")).join(ids, "game_id")
    tagged = found.groupBy("_slug").agg(F.min(F.struct("_game.priority", "game_id", "_game.game_name")).alias("g"))
    return distinct.join(tagged, "_slug", "left").select(
        F.col("_slug").alias(slug_col),
        F.coalesce(F.col("g.game_id"), F.lit("")).alias("game_id"),
        F.coalesce(F.col("g.game_name"), F.lit("")).alias("game_name"))


def _substrings(text: Column, size: int) -> Column:
    """All substrings of so many characters; none for a shorter text."""
    starts = F.sequence(F.lit(1), F.length(text) - size + 1)
    return F.when(F.length(text) >= size, F.transform(starts, lambda k: F.substr(text, k, F.lit(size)))).otherwise(F.array().cast("array<string>"))


def distinct_blocks(blocks: DataFrame) -> DataFrame:
    """One row per (chain, block_number); the block table may repeat rows."""
    return blocks.select("chain", "block_number", "block_time").dropDuplicates(["chain", "block_number"])


def _hour(col):
    return F.floor(F.unix_micros(col) / F.lit(HOUR_MICROS)).cast("long")


def block_asof(probes: DataFrame, blocks: DataFrame, chain: str = "eth-mainnet",
               time_col: str = "probe_time") -> DataFrame:
    """For each probe time: the largest block with block_time <= probe on ``chain``.

    Work per hour: the answer is the largest block up to the probe in its own hour or,
    if larger, the largest of all earlier hours (a small per-hour summary carried
    forward with a window over hours).
    """
    b = distinct_blocks(blocks).where(F.col("chain") == F.lit(chain)).select(
        "block_number", "block_time", _hour(F.col("block_time")).alias("hour"))
    p = probes.select(F.col(time_col).alias("probe_time")).distinct().withColumn(
        "hour", _hour(F.col("probe_time")))
    # Union probes with blocks per hour; a block sorts before a probe of the same time.
    rows = (b.select("hour", F.col("block_time").alias("t"), F.lit(0).alias("kind"),
                     F.struct("block_number", "block_time").alias("blk"), F.lit(None).cast("timestamp").alias("probe_time"))
            .unionByName(p.select("hour", F.col("probe_time").alias("t"), F.lit(1).alias("kind"),
                                  F.lit(None).cast("struct<block_number:bigint,block_time:timestamp>").alias("blk"),
                                  "probe_time")))
    w = (Window.partitionBy("hour").orderBy("t", "kind", F.col("blk.block_number"))
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    within = rows.select("hour", "kind", "probe_time", F.max("blk").over(w).alias("blk"))
    within = within.where(F.col("kind") == 1)
    last_of_hour = b.groupBy("hour").agg(
        F.max(F.struct("block_number", "block_time")).alias("blk"))
    hours = p.select("hour").distinct().unionByName(last_of_hour.select("hour")).distinct()
    wh = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    # The summary has one row per hour of history (under 9,000 a year), so this
    # global window stays small however many probes and blocks there are.
    carry = (hours.join(last_of_hour, "hour", "left")
             .select("hour", F.max("blk").over(wh).alias("carry")))
    out = within.join(carry, "hour", "left")
    best = F.greatest("blk", "carry")
    return out.select("probe_time", best["block_number"].alias("block_number"),
                      best["block_time"].alias("block_time"))


JOIN_BLOCK_ASOF_SQL = """
WITH p AS (SELECT DISTINCT event_timestamp AS probe_time FROM collection_dynamic),
b AS (SELECT DISTINCT block_number, block_time FROM chain_blocks WHERE chain = 'eth-mainnet')
SELECT p.probe_time,
       (SELECT max(block_number) FROM b WHERE b.block_time <= p.probe_time) AS block_number,
       (SELECT block_time FROM b WHERE b.block_number =
          (SELECT max(block_number) FROM b WHERE b.block_time <= p.probe_time)) AS block_time
FROM p
"""

JOIN_GAME_TAG_SQL = """
WITH s AS (SELECT DISTINCT opensea_slug AS collection_slug FROM collection),
m AS (SELECT s.collection_slug, g.game_id, g.game_name,
             row_number() OVER (PARTITION BY s.collection_slug ORDER BY g.priority) AS rn
      FROM s JOIN games g ON strpos(s.collection_slug, g.game_id) > 0)
SELECT s.collection_slug, coalesce(m.game_id, '') AS game_id, coalesce(m.game_name, '') AS game_name
FROM s LEFT JOIN m ON m.collection_slug = s.collection_slug AND m.rn = 1
"""


def join_game_tag_job(spark: SparkSession, root: str) -> DataFrame:
    slugs = read_table(spark, root, "collection").select(F.col("opensea_slug").alias("collection_slug"))
    return join_game_tag(slugs, read_table(spark, root, "games"))


def join_block_asof_job(spark: SparkSession, root: str) -> DataFrame:
    probes = read_table(spark, root, "collection_dynamic").select(
        F.col("event_timestamp").alias("probe_time"))
    return block_asof(probes, read_table(spark, root, "chain_blocks"))

