"""Stored table schemas, keys and rules, and the reader for a folder of tables.

A folder holds one Parquet dataset per table, named ``<table>.parquet``. The stored
schemas below are the warehouse's contract; loaders project onto them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerline.session import use_small_batches, use_utc

# Stored table schemas as Spark DDL (NOT NULL is checked by the quality jobs, since
# Parquet does not enforce it).
STORED_DDL = {
    "collection": (
        "opensea_slug string, game_name string, game_id string, name string, description string, "
        "owner string, category string, is_nsfw boolean, opensea_url string, project_url string, "
        "wiki_url string, discord_url string, telegram_url string, twitter_url string, "
        "instagram_url string, created_date timestamp, updated_at timestamp"
    ),
    "collection_dynamic": (
        "collection_slug string, game_id string, total_average_price double, total_supply double, "
        "total_volume double, total_num_owners int, total_sales double, total_market_cap double, "
        "sales double, volume double, floor_price double, floor_price_currency string, "
        "average_price double, daily_uaw bigint, monthly_uaw bigint, total_wallets bigint, "
        "twitter_followers bigint, twitter_sentiment double, facebook_followers bigint, "
        "facebook_sentiment double, instagram_followers bigint, instagram_sentiment double, "
        "reddit_users bigint, reddit_sentiment double, discord_server_size bigint, "
        "discord_sentiment double, telegram_supergroup_size bigint, telegram_sentiment double, "
        "event_timestamp timestamp, twitter_rank int, discord_rank int, telegram_rank int"
    ),
    "twitter_leaderboard": "collection_slug string, twitter_followers bigint, event_timestamp timestamp",
    "discord_leaderboard": "collection_slug string, discord_server_size bigint, event_timestamp timestamp",
    "telegram_leaderboard": (
        "collection_slug string, telegram_supergroup_size bigint, event_timestamp timestamp"
    ),
    "contract": "collection_slug string, contract_address string, chain string",
    "erc20_transfers": (
        "buyer string, seller string, contract_address string, price double, symbol string, "
        "decimals int, transaction_hash string, event_timestamp timestamp, collection_slug string"
    ),
    "fee": "collection_slug string, fee double, recipient string",
    "nft": (
        "collection_slug string, game_id string, token_id string, contract_address string, "
        "token_standard string, name string, description string, image_url string, "
        "metadata_url string, opensea_url string, updated_at timestamp, is_nsfw boolean, "
        "is_disabled boolean, traits string"
    ),
    "payment_tokens": (
        "collection_slug string, contract_address string, symbol string, decimals int, chain string"
    ),
    "nft_events": (
        "transaction_hash string, marketplace string, marketplace_address string, "
        "block_number bigint, order_hash string, event_type string, token_id string, "
        "contract_address string, collection_slug string, game_id string, seller string, "
        "buyer string, quantity int, price_val string, price_currency string, "
        "price_decimals string, event_timestamp timestamp"
    ),
    "token_price": (
        "contract_address string, eth_price double, usdt_price double, "
        "usdt_conversion_price double, eth_conversion_price double, event_timestamp timestamp"
    ),
    "nft_ownership": (
        "buyer string, seller string, token_id string, contract_address string, "
        "transaction_hash string, buy_time timestamp, quantity int, sell_time timestamp, "
        "collection_slug string, game_id string"
    ),
    "nft_dynamic": (
        "collection_slug string, token_id string, contract_address string, rr decimal(38,18), "
        "event_timestamp timestamp"
    ),
    "nft_offers": (
        "order_hash string, event_type string, token_id string, contract_address string, "
        "collection_slug string, game_id string, seller string, quantity int, price_val string, "
        "price_currency string, price_decimals string, start_date timestamp, "
        "expiration_date timestamp, event_timestamp timestamp"
    ),
    "nft_listings": (
        "order_hash string, token_id string, contract_address string, collection_slug string, "
        "game_id string, seller string, price_val string, price_currency string, "
        "price_decimals string, start_date timestamp, expiration_date timestamp, "
        "event_timestamp timestamp"
    ),
}

# Primary keys of the stored tables.
PRIMARY_KEYS = {
    "collection": ["opensea_slug"],
    "collection_dynamic": ["collection_slug", "event_timestamp"],
    "twitter_leaderboard": ["collection_slug"],
    "discord_leaderboard": ["collection_slug"],
    "telegram_leaderboard": ["collection_slug"],
    "contract": ["contract_address", "chain"],
    "erc20_transfers": ["transaction_hash", "event_timestamp"],
    "fee": ["collection_slug", "recipient"],
    "nft": ["token_id", "contract_address"],
    "payment_tokens": ["collection_slug", "contract_address"],
    "nft_events": ["contract_address", "token_id", "event_timestamp"],
    "token_price": ["contract_address", "event_timestamp"],
    "nft_ownership": ["contract_address", "token_id", "buy_time"],
    "nft_dynamic": ["contract_address", "token_id", "event_timestamp"],
    "nft_offers": ["contract_address", "token_id", "event_timestamp"],
    "nft_listings": ["contract_address", "token_id", "event_timestamp"],
}

# Input tables that the loaders receive (not part of the stored warehouse).
INPUT_DDL = {
    "games": "priority int, game_id string, game_name string",
    "chain_blocks": "chain string, block_number bigint, block_time timestamp",
    "landed_pages": (
        "endpoint string, request map<string,string>, fetched_at timestamp, page_no int, "
        "http_status int, body string"
    ),
    "collection_stats": (
        "collection_slug string, event_timestamp timestamp, dapp_id string, game_id string, "
        "total_average_price double, total_supply double, total_volume double, "
        "total_num_owners int, total_sales double, sales double, volume double, "
        "floor_price double, floor_price_currency string, average_price double"
    ),
    "social_counts": (
        "collection_slug string, event_timestamp timestamp, twitter_followers bigint, "
        "facebook_followers bigint, instagram_followers bigint, reddit_users bigint, "
        "discord_server_size bigint, telegram_supergroup_size bigint"
    ),
    "contract_list": "line string",
}


def schema_of(name: str) -> StructType:
    """The declared schema of a stored or input table."""
    ddl = STORED_DDL.get(name) or INPUT_DDL[name]
    return StructType.fromDDL(ddl)


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table of a folder. Column pruning and filters reach the Parquet scan."""
    use_small_batches(use_utc(spark))
    return spark.read.parquet(table_path(root, name))


def conform(df: DataFrame, name: str, keep: list[str] | None = None) -> DataFrame:
    """Project a DataFrame onto a table's declared schema; absent columns become NULL.

    ``keep`` names extra columns (such as arrival order) carried after the schema's.
    """
    cols = []
    present = set(df.columns)
    for field in schema_of(name).fields:
        if field.name in present:
            cols.append(df[field.name].cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols, *(keep or []))
