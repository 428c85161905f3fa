"""Community responses: active wallets, Discord invites and guilds, Telegram chats and
Twitter profiles. A failed lookup gives NULL, never an error text as a value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.text import invite_code
from ledgerline.functions.timeconv import iso_to_timestamp
from ledgerline.sources.landed import landed, req, vget
from ledgerline.tables import read_table


def active_wallets(pages: DataFrame) -> DataFrame:
    """Unique active wallets per app, range and time; NULL unless HTTP 200 and success."""
    rows = landed(pages, "active_wallets").withColumn("v", F.try_parse_json("body"))
    ok = (F.col("http_status") == 200) & F.coalesce(vget("v", "$.success", "boolean"), F.lit(False))
    return rows.select(
        req("app_id").alias("app_id"),
        req("range").alias("range"),
        iso_to_timestamp(req("as_of")).alias("as_of"),
        F.when(ok, vget("v", "$.results.metrics.uaw", "bigint")).alias("uaw"),
        "fetched_at",
        req("as_of").alias("as_of_text"),
        ok.alias("ok"),
    )


def _latest_ok(pages: DataFrame, endpoint: str, key: str, value_path: str, value_type: str) -> DataFrame:
    rows = (landed(pages, endpoint).where(F.col("http_status") == 200)
            .withColumn("v", F.try_parse_json("body")))
    return rows.groupBy(req(key).alias(key)).agg(
        F.max_by(vget("v", value_path, value_type), "fetched_at").alias("value"))


def discord_members(collections: DataFrame, pages: DataFrame) -> DataFrame:
    """Invite code from the collection's Discord URL, then guild id, then member count.

    Both lookups use the latest-fetched HTTP 200 response for their key; any
    missing step gives NULL.
    """
    base = collections.select("opensea_slug", invite_code(F.col("discord_url")).alias("invite_code"))
    invites = _latest_ok(pages, "discord_invite", "invite_code", "$.guild.id", "string").withColumnRenamed(
        "value", "guild_id")
    guilds = _latest_ok(pages, "discord_guild", "guild_id", "$.approximate_member_count", "bigint")
    with_guild = base.join(invites, "invite_code", "left")
    out = with_guild.join(guilds.withColumnRenamed("value", "member_count"), "guild_id", "left")
    return out.select("opensea_slug", "invite_code", "guild_id", "member_count")


def telegram_members(pages: DataFrame) -> DataFrame:
    rows = landed(pages, "telegram").withColumn("v", F.try_parse_json("body"))
    ok = (F.col("http_status") == 200) & F.coalesce(vget("v", "$.ok", "boolean"), F.lit(False))
    return rows.select(req("chat").alias("chat"), req("collection_slug").alias("collection_slug"),
                       F.when(ok, vget("v", "$.result.members_count", "bigint")).alias("members"),
                       "fetched_at")


def twitter_profiles(pages: DataFrame) -> DataFrame:
    """The response's ``data`` object as JSON text; no follower count is extracted."""
    rows = landed(pages, "twitter").withColumn("v", F.try_parse_json("body"))
    data = F.try_variant_get(F.col("v"), "$.data", "variant")
    profile = F.when((F.col("http_status") == 200) & data.isNotNull() & ~F.is_variant_null(data),
                     F.to_json(data))
    return rows.select(req("username").alias("username"), req("collection_slug").alias("collection_slug"),
                       profile.alias("profile"), "fetched_at")


def norm_invite_codes(collections: DataFrame) -> DataFrame:
    return collections.select("opensea_slug", "discord_url", invite_code(F.col("discord_url")).alias("invite_code"))


# Jobs over a folder of tables


def src_active_wallets_job(spark: SparkSession, root: str) -> DataFrame:
    return active_wallets(read_table(spark, root, "landed_pages")).select(
        "app_id", "range", "as_of", "uaw", "fetched_at")


def src_discord_members_job(spark: SparkSession, root: str) -> DataFrame:
    return discord_members(read_table(spark, root, "collection"), read_table(spark, root, "landed_pages"))


def src_telegram_members_job(spark: SparkSession, root: str) -> DataFrame:
    return telegram_members(read_table(spark, root, "landed_pages"))


def src_twitter_profiles_job(spark: SparkSession, root: str) -> DataFrame:
    return twitter_profiles(read_table(spark, root, "landed_pages"))


def norm_invite_codes_job(spark: SparkSession, root: str) -> DataFrame:
    return norm_invite_codes(read_table(spark, root, "collection"))


# Reference SQL (DuckDB), used by the tests

NORM_INVITE_CODES_SQL = r"""
SELECT opensea_slug, discord_url,
       CASE WHEN strpos(discord_url, 'discord.com/invite/') > 0 THEN nullif(regexp_extract(
           substr(discord_url, strpos(discord_url, 'discord.com/invite/') + 19), '^[\p{L}\p{N}_]+'), '') END
           AS invite_code
FROM collection
"""

SRC_TELEGRAM_MEMBERS_SQL = """
SELECT request['chat'] AS chat, request['collection_slug'] AS collection_slug,
       CASE WHEN http_status = 200 AND json_valid(body) AND json_extract_string(body, '$.ok') = 'true'
            THEN TRY_CAST(json_extract_string(body, '$.result.members_count') AS BIGINT) END AS members,
       fetched_at
FROM landed_pages WHERE endpoint = 'telegram'
"""

SRC_ACTIVE_WALLETS_SQL = """
SELECT request['app_id'] AS app_id, request['range'] AS range,
       CASE WHEN trim(request['as_of']) <> '' THEN TRY_CAST(request['as_of'] AS TIMESTAMPTZ) END AS as_of,
       CASE WHEN http_status = 200 AND json_valid(body) AND json_extract_string(body, '$.success') = 'true'
            THEN TRY_CAST(json_extract_string(body, '$.results.metrics.uaw') AS BIGINT) END AS uaw,
       fetched_at
FROM landed_pages WHERE endpoint = 'active_wallets'
"""

SRC_DISCORD_MEMBERS_SQL = r"""
WITH c AS (
  SELECT opensea_slug,
         CASE WHEN strpos(discord_url, 'discord.com/invite/') > 0 THEN nullif(regexp_extract(
             substr(discord_url, strpos(discord_url, 'discord.com/invite/') + 19), '^[\p{L}\p{N}_]+'), '') END
             AS invite_code
  FROM collection),
invites AS (
  SELECT request['invite_code'] AS invite_code,
         arg_max(CASE WHEN json_valid(body) THEN json_extract_string(body, '$.guild.id') END, fetched_at) AS guild_id
  FROM landed_pages WHERE endpoint = 'discord_invite' AND http_status = 200 GROUP BY 1),
guilds AS (
  SELECT request['guild_id'] AS guild_id,
         arg_max(CASE WHEN json_valid(body)
                      THEN TRY_CAST(json_extract_string(body, '$.approximate_member_count') AS BIGINT) END,
                 fetched_at) AS member_count
  FROM landed_pages WHERE endpoint = 'discord_guild' AND http_status = 200 GROUP BY 1)
SELECT c.opensea_slug, c.invite_code, i.guild_id, g.member_count
FROM c LEFT JOIN invites i ON i.invite_code = c.invite_code LEFT JOIN guilds g ON g.guild_id = i.guild_id
"""
