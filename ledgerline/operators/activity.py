"""Players of each game: active wallets, newcomers, and how many of a week's newcomers stay.

A wallet is active in a game on a day if it sold or bought a token of one of the game's
collections. Events are reduced to one row per game, wallet and day first; everything else is
worked out from those.

Distinct wallets over 30 days need no sets of wallets: each active day covers the 30 days from
it, cut short at the wallet's next active day. The stretches of one wallet don't overlap, so
their starts and ends, added up per game and day, give the number of wallets covered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.operators.joins import join_game_tag
from ledgerline.operators.ownership import MOVEMENT_TYPES
from ledgerline.session import saved
from ledgerline.tables import read_table

ZERO_ADDRESS = "0x" + "0" * 40
DAYS = 30


def utc_day(time: Column | str) -> Column:
    """The UTC date of an instant, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(time) / F.lit(86_400_000_000)).cast("int"))


def is_wallet(address: Column) -> Column:
    """False for NULL and for the zero address, which stands for minting and burning."""
    return address.isNotNull() & (address != ZERO_ADDRESS)


def active_days(events: DataFrame, games: DataFrame) -> DataFrame:
    """One row per ``game_id``, ``wallet`` and ``day`` of activity; collections without a game form the game ''."""
    moved = events.where(F.col("event_type").isin(*MOVEMENT_TYPES))
    sides = moved.select("collection_slug", utc_day("event_timestamp").alias("day"), F.explode(F.array("seller", "buyer")).alias("wallet"))
    distinct = sides.where(is_wallet(F.col("wallet"))).distinct()
    tags = join_game_tag(distinct.select("collection_slug"), games).select("collection_slug", "game_id")
    return distinct.join(tags, "collection_slug").select("game_id", "wallet", "day").distinct()


def game_activity(days: DataFrame) -> DataFrame:
    """Per game and active day: wallets active that day, in the 30 days up to it, and for the first time."""
    of_wallet = Window.partitionBy("game_id", "wallet").orderBy("day")
    spans = days.select("game_id", "day", (F.row_number().over(of_wallet) == 1).alias("is_new"),
                        F.least(F.date_add("day", DAYS), F.lead("day").over(of_wallet)).alias("end"))
    starts = spans.select("game_id", "day", F.lit(1).alias("starts"), F.lit(0).alias("ends"), F.col("is_new").cast("int").alias("is_new"))
    ends = spans.select("game_id", F.col("end").alias("day"), F.lit(0).alias("starts"), F.lit(1).alias("ends"), F.lit(0).alias("is_new"))
    per_day = starts.unionByName(ends).groupBy("game_id", "day").agg(*[F.sum(c).alias(c) for c in ("starts", "ends", "is_new")])
    so_far = Window.partitionBy("game_id").orderBy("day")  # one row per day of history
    return per_day.select("game_id", "day", F.col("starts").alias("daily_uaw"), F.sum(F.col("starts") - F.col("ends")).over(so_far).alias("monthly_uaw"),
                          F.col("is_new").alias("new_wallets")).where("daily_uaw > 0")


def game_retention(days: DataFrame) -> DataFrame:
    """Per game and week of joining: how many of its newcomers are active so many weeks later.

    Weeks start on Monday. A week without an active newcomer has no row.
    """
    weeks = days.select("game_id", "wallet", F.to_date(F.trunc("day", "week")).alias("week")).distinct()
    joined = weeks.withColumn("cohort_week", F.min("week").over(Window.partitionBy("game_id", "wallet")))
    since = (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_since")
    counts = joined.groupBy("game_id", "cohort_week", since).agg(F.count("*").alias("active_wallets"))
    size = F.max(F.when(F.col("weeks_since") == 0, F.col("active_wallets"))).over(Window.partitionBy("game_id", "cohort_week"))
    return counts.select("game_id", "cohort_week", "weeks_since", size.alias("cohort_size"), "active_wallets", (F.col("active_wallets") / size).alias("retention"))


def game_activity_job(spark: SparkSession, root: str) -> DataFrame:
    return game_activity(active_days(read_table(spark, root, "nft_events"), read_table(spark, root, "games")))


def game_retention_job(spark: SparkSession, root: str) -> DataFrame:
    return game_retention(active_days(read_table(spark, root, "nft_events"), read_table(spark, root, "games")))


# Reference SQL (DuckDB) over views named nft_events and games.
_ACTIVE_DAYS = f"""
WITH slugs AS (SELECT DISTINCT collection_slug FROM nft_events),
tags AS (SELECT collection_slug, coalesce((SELECT min_by(game_id, priority) FROM games WHERE strpos(collection_slug, game_id) > 0), '') AS game_id FROM slugs),
a AS (SELECT DISTINCT tags.game_id, wallet, CAST(event_timestamp AT TIME ZONE 'UTC' AS DATE) AS day
      FROM (SELECT *, unnest([seller, buyer]) AS wallet FROM nft_events WHERE event_type IN ('sale', 'transfer')) JOIN tags USING (collection_slug)
      WHERE wallet IS NOT NULL AND wallet <> '{ZERO_ADDRESS}')"""

GAME_ACTIVITY_SQL = _ACTIVE_DAYS + """,
d AS (SELECT game_id, day, count(*) AS daily_uaw FROM a GROUP BY 1, 2),
f AS (SELECT game_id, day, count(*) AS n FROM (SELECT game_id, wallet, min(day) AS day FROM a GROUP BY 1, 2) GROUP BY 1, 2)
SELECT d.game_id, d.day, daily_uaw,
       (SELECT count(DISTINCT wallet) FROM a WHERE a.game_id = d.game_id AND a.day <= d.day AND a.day > d.day - 30) AS monthly_uaw,
       coalesce(f.n, 0) AS new_wallets
FROM d LEFT JOIN f ON f.game_id = d.game_id AND f.day = d.day
"""

GAME_RETENTION_SQL = _ACTIVE_DAYS + """,
w AS (SELECT DISTINCT game_id, wallet, CAST(date_trunc('week', day) AS DATE) AS week FROM a),
j AS (SELECT game_id, wallet, min(week) AS cohort_week FROM w GROUP BY 1, 2),
s AS (SELECT game_id, cohort_week, count(*) AS cohort_size FROM j GROUP BY 1, 2)
SELECT game_id, cohort_week, CAST((week - cohort_week) // 7 AS INTEGER) AS weeks_since, any_value(s.cohort_size) AS cohort_size,
       count(*) AS active_wallets, count(*) / any_value(s.cohort_size) AS retention
FROM w JOIN j USING (game_id, wallet) JOIN s USING (game_id, cohort_week) GROUP BY 1, 2, 3
"""
