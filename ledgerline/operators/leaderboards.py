"""Community leaderboards: latest counts, board ranks and ranks stamped at arrival.

Three boards rank collections by Twitter followers, Discord server size and
Telegram group size. Larger counts rank first, a NULL count ranks ahead of every
number (the boards were specified with PostgreSQL's ``DESC`` ordering), ties share a
rank and leave a gap, and the -1 "no data" marker is an ordinary, very low value.

Ranks are computed as ``1 + number of collections sorting strictly ahead`` with the
bit-decomposed counters of ``ordered``: no global sort into one task and no pairing
of snapshots with boards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.ordered import bit_length_of, count_ahead, count_greater, lead_within_key, numbered
from ledgerline.session import saved
from ledgerline.sources.social import active_wallets
from ledgerline.tables import read_table

# Board name and the snapshot column it ranks.
PLATFORMS = [
    ("twitter", "twitter_followers"),
    ("discord", "discord_server_size"),
    ("telegram", "telegram_supergroup_size"),
]
COUNT_COLUMNS = [c for _, c in PLATFORMS]
SOCIAL_COLUMNS = ["twitter_followers", "facebook_followers", "instagram_followers", "reddit_users",
                  "discord_server_size", "telegram_supergroup_size"]
#: Arrivals that are ranked together, unless there are more collections.
STRETCH = 4096


def distinct_social(snapshots: DataFrame) -> DataFrame:
    return (snapshots.select("collection_slug", "event_timestamp", *COUNT_COLUMNS)
            .dropDuplicates(["collection_slug", "event_timestamp"]))


def leaderboard_latest(snapshots: DataFrame) -> DataFrame:
    """The three boards in one table: each collection's counts from its latest snapshot.

    A latest NULL or -1 replaces an earlier real count, as the boards are plain
    "last write wins" tables.
    """
    latest = (distinct_social(snapshots).groupBy("collection_slug")
              .agg(F.max_by(F.struct(*COUNT_COLUMNS, "event_timestamp"), "event_timestamp").alias("s")))
    return latest.select("collection_slug", *[F.col(f"s.{c}").alias(c) for c in COUNT_COLUMNS],
                         F.col("s.event_timestamp").alias("event_timestamp"))


def _per_platform(df: DataFrame, keep: list[str]) -> DataFrame:
    pairs = F.explode(F.array(*[
        F.struct(F.lit(name).alias("platform"), F.col(col).cast("long").alias("size"))
        for name, col in PLATFORMS]))
    return df.select(*keep, pairs.alias("p")).select("p.platform", *keep, "p.size")


def _rank_key(df: DataFrame) -> tuple[DataFrame, int]:
    """Map sizes to non-negative keys where larger means ahead; NULL gets the top key."""
    bounds = df.agg(F.min("size").alias("lo"), F.max("size").alias("hi")).collect()[0]
    lo = bounds["lo"] if bounds["lo"] is not None else 0
    hi = bounds["hi"] if bounds["hi"] is not None else 0
    top = hi - lo + 1
    keyed = df.withColumn("_rk", F.when(F.col("size").isNull(), F.lit(top))
                          .otherwise(F.col("size") - F.lit(lo)).cast("long"))
    return keyed, bit_length_of(top)


def leaderboard_rank(snapshots: DataFrame) -> DataFrame:
    """Rank every collection on each board."""
    board = _per_platform(leaderboard_latest(snapshots), ["collection_slug"])
    keyed, levels = _rank_key(board)
    keyed = keyed.withColumn("_one", F.lit(1))
    ahead = count_greater(keyed, keyed, ["platform"], "_rk", "_one", ["collection_slug", "size"], levels)
    return ahead.select("platform", "collection_slug", "size",
                        (F.col("ahead") + 1).cast("int").alias("rank"))


def snapshot_ranks(snapshots: DataFrame) -> DataFrame:
    """Each snapshot's rank on the three boards as they stood when it arrived.

    Arrival order is (event_timestamp, collection_slug). A collection's count is on
    the board from its snapshot until its next snapshot replaces it. Arrivals are cut
    into stretches, each ranked by itself: it starts from the counts on the board then,
    and has at least as many arrivals as there are collections, so all stretches together
    hold about twice the snapshots.
    """
    order = ["event_timestamp", "collection_slug"]
    placed = saved(numbered(distinct_social(snapshots), [], order).drop("members"), "placed-snapshots")
    size = placed.agg(F.approx_count_distinct("collection_slug").alias("collections"), F.coalesce(F.max("place"), F.lit(0)).alias("last")).first()
    arrivals = max(STRETCH, size["collections"])
    stretch_of = lambda place: F.floor(F.col(place) / F.lit(arrivals)).cast("int")
    last = size["last"] // arrivals

    terms = lead_within_key(placed, ["collection_slug"], [("place", True)], ["place"], bucket=stretch_of("place"))
    shown = F.explode(F.sequence(stretch_of("place"), F.coalesce(stretch_of("next_place"), F.lit(last).cast("int"))))
    boards = (terms.select(shown.alias("stretch"), "place", "next_place", *COUNT_COLUMNS).repartition(last + 1, "stretch")
              .select("stretch", "next_place", (stretch_of("place") == F.col("stretch")).alias("arrives"),
                      (stretch_of("next_place") == F.col("stretch")).alias("leaves"), "place", *COUNT_COLUMNS))
    long = _per_platform(boards, ["stretch", "place", "next_place", "arrives", "leaves"])
    ahead = count_ahead(long, ["stretch", "platform"], F.col("size").asc_nulls_last())
    ranks = ahead.groupBy("stretch", "place").agg(
        *[F.sum(F.when(F.col("platform") == name, F.col("ahead"))).alias(name) for name, _ in PLATFORMS])
    ranks = ranks.select(F.col("place").alias("_place"), *[name for name, _ in PLATFORMS])
    return placed.join(ranks, F.col("place") == F.col("_place"), "left").select(
        "collection_slug", "event_timestamp",
        *[(F.coalesce(F.col(name), F.lit(0)) + 1).cast("int").alias(f"{name}_rank") for name, _ in PLATFORMS])


def stamp_ranks(snapshots: DataFrame) -> DataFrame:
    """Snapshots (one per key) with the three rank columns filled in."""
    ranks = snapshot_ranks(snapshots)
    base = snapshots.drop("twitter_rank", "discord_rank", "telegram_rank").dropDuplicates(
        ["collection_slug", "event_timestamp"])
    return base.join(ranks, on=["collection_slug", "event_timestamp"], how="left")


def build_collection_snapshots(stats: DataFrame, social: DataFrame, pages: DataFrame) -> DataFrame:
    """Market-and-community snapshots from stats, wallet responses and social counts.

    Wallet counts match on app id and the snapshot time written as
    ``YYYY-MM-DDTHH:MM:SSZ``; the latest successful response wins. Social counts
    match on slug and time; when one key is landed several times, each count takes
    its non-NULL value. Missing counts and all sentiments are -1.
    """
    base = stats.dropDuplicates(["collection_slug", "event_timestamp"])
    wallets = active_wallets(pages).where(F.col("ok"))
    uaw = (wallets.groupBy("app_id", "as_of_text")
           .agg(F.max_by(F.when(F.col("range") == "24h", F.col("uaw")),
                         F.when(F.col("range") == "24h", F.col("fetched_at"))).alias("daily_uaw"),
                F.max_by(F.when(F.col("range") == "30d", F.col("uaw")),
                         F.when(F.col("range") == "30d", F.col("fetched_at"))).alias("monthly_uaw")))
    counts = social.groupBy("collection_slug", "event_timestamp").agg(
        *[F.max(c).alias(c) for c in SOCIAL_COLUMNS])
    as_text = F.date_format(F.col("event_timestamp"), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    with_uaw = base.join(uaw, (base["dapp_id"] == uaw["app_id"]) & (as_text == uaw["as_of_text"]), "left")
    joined = with_uaw.join(counts, on=["collection_slug", "event_timestamp"], how="left")
    return joined.select(
        "collection_slug", "game_id", "total_average_price", "total_supply", "total_volume",
        "total_num_owners", "total_sales", F.lit(None).cast("double").alias("total_market_cap"),
        "sales", "volume", "floor_price", "floor_price_currency", "average_price",
        "daily_uaw", "monthly_uaw", F.col("total_num_owners").cast("long").alias("total_wallets"),
        *[F.coalesce(F.col(c), F.lit(-1)).cast("long").alias(c) for c in SOCIAL_COLUMNS],
        *[F.lit(-1.0).alias(f"{p}_sentiment")
          for p in ["twitter", "facebook", "instagram", "reddit", "discord", "telegram"]],
        "event_timestamp",
        *[F.lit(None).cast("int").alias(f"{p}_rank") for p in ["twitter", "discord", "telegram"]],
    )


# Reference SQL (DuckDB) over views named after the tables.
LEADERBOARD_LATEST_SQL = """
WITH d AS (SELECT DISTINCT collection_slug, event_timestamp, twitter_followers, discord_server_size,
                  telegram_supergroup_size FROM collection_dynamic)
SELECT collection_slug, twitter_followers, discord_server_size, telegram_supergroup_size, event_timestamp
FROM d QUALIFY row_number() OVER (PARTITION BY collection_slug ORDER BY event_timestamp DESC) = 1
"""

LEADERBOARD_RANK_SQL = f"""
WITH l AS ({LEADERBOARD_LATEST_SQL}),
u AS (SELECT 'twitter' AS platform, collection_slug, twitter_followers AS size FROM l
      UNION ALL SELECT 'discord', collection_slug, discord_server_size FROM l
      UNION ALL SELECT 'telegram', collection_slug, telegram_supergroup_size FROM l)
SELECT platform, collection_slug, size,
       CAST(rank() OVER (PARTITION BY platform ORDER BY size DESC NULLS FIRST) AS INTEGER) AS rank
FROM u
"""

SNAPSHOT_RANKS_SQL = """
WITH d AS (SELECT DISTINCT collection_slug, event_timestamp, twitter_followers AS tw,
                  discord_server_size AS dc, telegram_supergroup_size AS tg FROM collection_dynamic),
pairs AS (
  SELECT s.collection_slug AS slug, s.event_timestamp AS ts, o.collection_slug AS other,
         max(o.event_timestamp) AS ots
  FROM d s JOIN d o ON o.collection_slug <> s.collection_slug
   AND (o.event_timestamp < s.event_timestamp
        OR (o.event_timestamp = s.event_timestamp AND o.collection_slug < s.collection_slug))
  GROUP BY 1, 2, 3),
b AS (SELECT p.slug, p.ts, o.tw, o.dc, o.tg FROM pairs p
      JOIN d o ON o.collection_slug = p.other AND o.event_timestamp = p.ots)
SELECT s.collection_slug, s.event_timestamp,
  CAST(1 + (SELECT count(*) FROM b WHERE b.slug = s.collection_slug AND b.ts = s.event_timestamp
            AND ((b.tw IS NULL AND s.tw IS NOT NULL) OR b.tw > s.tw)) AS INTEGER) AS twitter_rank,
  CAST(1 + (SELECT count(*) FROM b WHERE b.slug = s.collection_slug AND b.ts = s.event_timestamp
            AND ((b.dc IS NULL AND s.dc IS NOT NULL) OR b.dc > s.dc)) AS INTEGER) AS discord_rank,
  CAST(1 + (SELECT count(*) FROM b WHERE b.slug = s.collection_slug AND b.ts = s.event_timestamp
            AND ((b.tg IS NULL AND s.tg IS NOT NULL) OR b.tg > s.tg)) AS INTEGER) AS telegram_rank
FROM d s
"""

BUILD_COLLECTION_SNAPSHOTS_SQL = """
WITH s AS (SELECT DISTINCT * FROM collection_stats),
w AS (SELECT request['app_id'] AS app_id, request['range'] AS rng, request['as_of'] AS as_of,
             fetched_at, CAST(json_extract(body, '$.results.metrics.uaw') AS BIGINT) AS uaw
      FROM landed_pages WHERE endpoint = 'active_wallets' AND http_status = 200
        AND json_valid(body) AND CAST(json_extract(body, '$.success') AS BOOLEAN)),
w1 AS (SELECT * FROM w QUALIFY row_number() OVER (PARTITION BY app_id, rng, as_of ORDER BY fetched_at DESC) = 1),
c AS (SELECT collection_slug, event_timestamp, max(twitter_followers) AS tw, max(facebook_followers) AS fb,
             max(instagram_followers) AS ig, max(reddit_users) AS rd, max(discord_server_size) AS dc,
             max(telegram_supergroup_size) AS tg
      FROM social_counts GROUP BY 1, 2)
SELECT s.collection_slug, s.event_timestamp, s.game_id, s.total_num_owners,
       CAST(s.total_num_owners AS BIGINT) AS total_wallets,
       d.uaw AS daily_uaw, m.uaw AS monthly_uaw, s.floor_price, s.floor_price_currency, s.sales, s.volume,
       coalesce(c.tw, -1) AS twitter_followers, coalesce(c.dc, -1) AS discord_server_size,
       coalesce(c.tg, -1) AS telegram_supergroup_size, coalesce(c.fb, -1) AS facebook_followers,
       coalesce(c.ig, -1) AS instagram_followers, coalesce(c.rd, -1) AS reddit_users,
       -1.0 AS twitter_sentiment, CAST(NULL AS DOUBLE) AS total_market_cap
FROM s
LEFT JOIN w1 d ON d.app_id = s.dapp_id AND d.rng = '24h'
  AND d.as_of = strftime(s.event_timestamp AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%SZ')
LEFT JOIN w1 m ON m.app_id = s.dapp_id AND m.rng = '30d'
  AND m.as_of = strftime(s.event_timestamp AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%SZ')
LEFT JOIN c ON c.collection_slug = s.collection_slug AND c.event_timestamp = s.event_timestamp
"""

SNAPSHOT_COLUMNS = ["collection_slug", "event_timestamp", "game_id", "total_num_owners", "total_wallets",
                    "daily_uaw", "monthly_uaw", "floor_price", "floor_price_currency", "sales", "volume",
                    "twitter_followers", "discord_server_size", "telegram_supergroup_size",
                    "facebook_followers", "instagram_followers", "reddit_users", "twitter_sentiment",
                    "total_market_cap"]


def leaderboard_latest_job(spark: SparkSession, root: str) -> DataFrame:
    return leaderboard_latest(read_table(spark, root, "collection_dynamic"))


def leaderboard_rank_job(spark: SparkSession, root: str) -> DataFrame:
    return leaderboard_rank(read_table(spark, root, "collection_dynamic"))


def snapshot_ranks_job(spark: SparkSession, root: str) -> DataFrame:
    return snapshot_ranks(read_table(spark, root, "collection_dynamic"))


def build_collection_snapshots_job(spark: SparkSession, root: str) -> DataFrame:
    built = build_collection_snapshots(read_table(spark, root, "collection_stats"),
                                       read_table(spark, root, "social_counts"),
                                       read_table(spark, root, "landed_pages"))
    return built.select(*SNAPSHOT_COLUMNS)
