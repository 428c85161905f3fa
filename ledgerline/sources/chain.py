"""Node-provider responses: sales, ERC-721 and ERC-1155 transfers, ERC-20 transfers and
block lookups, with the filters the provider used to apply server-side.

Sales carry no time; they are timed by joining the block table on (chain,
block_number). Transfers carry hex numbers, turned into exact integers and exact
decimal token ids (see ``functions.hexnum``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.amounts import (integer_text_to_double, integer_text_to_int,
                                          integer_text_to_long)
from ledgerline.functions.hexnum import hex_to_decimal, hex_to_long, long_to_hex
from ledgerline.functions.text import is_supported_chain, provider_chain
from ledgerline.functions.timeconv import epoch_to_timestamp, iso_to_timestamp
from ledgerline.operators.joins import block_asof, distinct_blocks
from ledgerline.sources.landed import (Parsed, landed, ok_pages, page_rejects, records, req, vget)
from ledgerline.sources.marketplace import src_contracts
from ledgerline.tables import read_table

EVENT_COLUMNS = ["transaction_hash", "block_number", "token_id", "contract_address", "seller", "buyer",
                 "quantity", "price_val", "price_currency", "event_timestamp", "collection_slug", "game_id",
                 "event_type"]

# ---------------------------------------------------------------------------------
# Sales


def sale_records(pages: DataFrame) -> DataFrame:
    rows = records(pages, "sales")
    return rows.select(
        vget("e", "$.transactionHash").alias("transaction_hash"),
        vget("e", "$.tokenId").alias("token_id"),
        vget("e", "$.contractAddress").alias("contract_address"),
        vget("e", "$.blockNumber", "bigint").alias("block_number"),
        vget("e", "$.buyerAddress").alias("buyer"),
        vget("e", "$.sellerAddress").alias("seller"),
        integer_text_to_int(vget("e", "$.quantity")).alias("quantity"),
        vget("e", "$.sellerFee.amount").alias("price_val"),
        vget("e", "$.sellerFee.symbol").alias("price_currency"),
        vget("e", "$.sellerFee.decimals").alias("price_decimals"),
        vget("e", "$.marketplace").alias("marketplace"),
        vget("e", "$.marketplaceAddress").alias("marketplace_address"),
        vget("e", "$.taker").alias("taker"),
        req("collection_slug").alias("collection_slug"),
        req("game_id").alias("game_id"),
        req("chain").alias("chain"),
        req("contract_address").alias("requested_contract"),
        req("from_block").alias("from_block"),
        F.lit("sale").alias("event_type"),
        "endpoint", "fetched_at", "page_no", "pos", "e",
    )


def join_block_time_rows(pages: DataFrame, blocks: DataFrame) -> DataFrame:
    """Each sale with the time of its block, NULL when the block is unknown."""
    rows = sale_records(pages)
    b = distinct_blocks(blocks)
    return rows.join(b, on=["chain", "block_number"], how="left")


def src_sales(pages: DataFrame, blocks: DataFrame) -> Parsed:
    """Sale events timed through the block table; unknown blocks are rejects."""
    timed = join_block_time_rows(pages, blocks).withColumn("event_timestamp", F.col("block_time"))
    good = timed.where(F.col("event_timestamp").isNotNull())
    unknown = timed.where(F.col("event_timestamp").isNull()).select(
        "endpoint", "fetched_at", "page_no", "pos", F.lit("unknown block").alias("reason"),
        F.to_json(F.col("e")).alias("record"))
    return Parsed(good.drop("e", "block_time"), unknown.unionByName(page_rejects(pages, "sales")))


def filter_sales(pages: DataFrame) -> DataFrame:
    """Sales of the requested contract, from the requested block on, where the taker bought."""
    rows = sale_records(pages)
    return rows.where(
        (F.col("contract_address") == F.col("requested_contract"))
        & (F.col("block_number") >= integer_text_to_long(F.col("from_block")))
        & (F.col("taker") == "buyer"))


def sort_by_block(pages: DataFrame, per_page: int = 100) -> DataFrame:
    """Each contract's first ``per_page`` sales by block, then arrival order.

    ``row_number() <= n`` lets Spark cut each partition to n rows before the
    shuffle (window group limit), so a hot contract ships only n rows.
    """
    rows = sale_records(pages)
    w = Window.partitionBy("contract_address").orderBy(
        F.col("block_number").asc_nulls_last(), "fetched_at", "page_no", "pos")
    return (rows.select("contract_address", "transaction_hash", "block_number",
                        F.row_number().over(w).alias("seq"))
            .where(F.col("seq") <= per_page)
            .select("contract_address", F.col("seq").cast("int").alias("seq"), "transaction_hash", "block_number"))


# ---------------------------------------------------------------------------------
# Transfers


def transfer_records(pages: DataFrame) -> DataFrame:
    rows = records(pages, "transfers")
    return rows.select(
        vget("e", "$.category").alias("category"),
        vget("e", "$.hash").alias("transaction_hash"),
        vget("e", "$.blockNum").alias("block_hex"),
        vget("e", "$.from").alias("seller"),
        vget("e", "$.to").alias("buyer"),
        vget("e", "$.value", "double").alias("value"),
        vget("e", "$.erc721TokenId").alias("token_hex"),
        vget("e", "$.erc1155Metadata", "array<struct<tokenId:string,value:string>>").alias("batch"),
        vget("e", "$.rawContract.address").alias("contract_address"),
        iso_to_timestamp(vget("e", "$.metadata.blockTimestamp")).alias("event_timestamp"),
        req("collection_slug").alias("collection_slug"),
        req("game_id").alias("game_id"),
        req("contract_address").alias("requested_contract"),
        req("from_block").alias("from_block"),
        req("chain").alias("chain"),
        "endpoint", "fetched_at", "page_no", "pos",
    ).withColumn("block_number", hex_to_long("block_hex"))


def _non_zero(df: DataFrame) -> DataFrame:
    # An explicit zero value is dropped; a NULL value is kept.
    return df.where(F.col("value").isNull() | (F.col("value") != 0))


def _transfer_event(df: DataFrame) -> DataFrame:
    return df.select(
        "transaction_hash", "block_number", "token_id", "contract_address", "seller", "buyer",
        F.col("quantity").try_cast("int").alias("quantity"),
        F.lit("0").alias("price_val"), F.lit(None).cast("string").alias("price_currency"),
        F.lit(None).cast("string").alias("price_decimals"), F.lit(None).cast("string").alias("marketplace"),
        "event_timestamp", "collection_slug", "game_id", F.lit("transfer").alias("event_type"),
        "fetched_at", "page_no", "pos", "item")


def src_erc721_transfers(pages: DataFrame) -> DataFrame:
    rows = _non_zero(transfer_records(pages).where(F.col("category") == "erc721"))
    return _transfer_event(rows.withColumn("token_id", hex_to_decimal("token_hex"))
                           .withColumn("quantity", F.lit(1)).withColumn("item", F.lit(0)))


def _batch_items(pages: DataFrame) -> DataFrame:
    rows = _non_zero(transfer_records(pages).where(F.col("category") == "erc1155"))
    items = rows.select("*", F.posexplode("batch").alias("item", "entry"))
    return (items.withColumn("item_token", F.col("entry.tokenId"))
            .withColumn("item_value", F.col("entry.value"))
            .withColumn("quantity", hex_to_long("item_value")))


def src_erc1155_transfers(pages: DataFrame) -> DataFrame:
    """One event per token of each batch transfer; a quantity beyond an int is NULL."""
    return _transfer_event(_batch_items(pages).withColumn("token_id", hex_to_decimal("item_token")))


def quantity_rejects(pages: DataFrame) -> DataFrame:
    """Tokens of batch transfers whose quantity is given but is not hex or exceeds an int."""
    items = _batch_items(pages)
    return items.where(F.col("item_value").isNotNull() & F.col("quantity").try_cast("int").isNull()).select(
        "endpoint", "fetched_at", "page_no", "pos", F.lit("unreadable quantity").alias("reason"),
        F.to_json(F.struct("transaction_hash", "item", "entry")).alias("record"))


def filter_transfers(pages: DataFrame) -> DataFrame:
    rows = _non_zero(transfer_records(pages))
    return rows.withColumn("from_block_number", hex_to_long("from_block")).where(
        F.col("category").isin("erc721", "erc1155", "specialnft")
        & (F.col("contract_address") == F.col("requested_contract"))
        & (F.col("block_number") >= F.col("from_block_number")))


def norm_token_ids(pages: DataFrame) -> DataFrame:
    """Every distinct hex token id of the transfer pages with its exact decimal text."""
    rows = transfer_records(pages)
    single = rows.select(F.col("token_hex").alias("hex"))
    batch = rows.select(F.explode("batch").alias("item")).select(F.col("item.tokenId").alias("hex"))
    hexes = single.unionByName(batch).where(F.col("hex").isNotNull()).distinct()
    return hexes.select("hex", hex_to_decimal("hex").alias("token_id"))


def filter_supported_chain(pages: DataFrame) -> Parsed:
    rows = landed(pages, ["sales", "transfers"]).select(
        "endpoint", req("chain").alias("chain"), "fetched_at", "page_no",
        is_supported_chain(req("chain")).alias("accepted"), "body")
    rejects = rows.where(~F.col("accepted")).select(
        "endpoint", "fetched_at", "page_no", F.lit(None).cast("int").alias("pos"),
        F.concat(F.lit("unsupported chain "), F.coalesce(F.col("chain"), F.lit("NULL"))).alias("reason"),
        F.col("body").alias("record"))
    return Parsed(rows.drop("body"), rejects)


# ---------------------------------------------------------------------------------
# ERC-20 transfers

ERC20_COLUMNS = ["transaction_hash", "seller", "buyer", "contract_address", "price", "symbol", "decimals",
                 "event_timestamp", "block_number", "collection_slug"]


def erc20_records(pages: DataFrame) -> DataFrame:
    rows = records(pages, "erc20")
    return rows.select(
        vget("e", "$.hash").alias("transaction_hash"),
        vget("e", "$.from").alias("seller"),
        vget("e", "$.to").alias("buyer"),
        vget("e", "$.contractAddress").alias("contract_address"),
        integer_text_to_double(vget("e", "$.value")).alias("price"),
        vget("e", "$.tokenSymbol").alias("symbol"),
        integer_text_to_int(vget("e", "$.tokenDecimal")).alias("decimals"),
        epoch_to_timestamp(integer_text_to_long(vget("e", "$.timeStamp"))).alias("event_timestamp"),
        integer_text_to_long(vget("e", "$.blockNumber")).alias("block_number"),
        integer_text_to_long(vget("e", "$.timeStamp")).alias("epoch"),
        req("collection_slug").alias("collection_slug"),
        req("contract_address").alias("requested_contract"),
        iso_to_timestamp(req("after_date")).alias("after_date"),
        "fetched_at", "page_no", "pos",
    )


def src_erc20_transfers(pages: DataFrame) -> Parsed:
    """ERC-20 transfers; a response whose ``result`` is not a list is one reject.

    ``price`` is the raw integer amount as a double, not divided by decimals.
    """
    pages_ok = ok_pages(pages, "erc20")
    not_list = pages_ok.where(vget("v", "$.result", "array<variant>").isNull()).select(
        "endpoint", "fetched_at", "page_no", F.lit(None).cast("int").alias("pos"),
        F.concat(F.lit("result is not a list: "), F.coalesce(vget("v", "$.result"), F.lit("NULL"))).alias("reason"),
        F.col("body").alias("record"))
    return Parsed(erc20_records(pages), not_list.unionByName(page_rejects(pages, "erc20")))


def norm_amounts(pages: DataFrame) -> DataFrame:
    rows = records(pages, "erc20")
    return rows.select(
        vget("e", "$.hash").alias("hash"),
        integer_text_to_double(vget("e", "$.value")).alias("amount"),
        integer_text_to_int(vget("e", "$.tokenDecimal")).alias("decimals"),
        integer_text_to_long(vget("e", "$.blockNumber")).alias("block_number"),
        integer_text_to_long(vget("e", "$.timeStamp")).alias("epoch"))


def join_erc20_since(pages: DataFrame, blocks: DataFrame, chain: str = "eth-mainnet") -> DataFrame:
    """Transfers of the requested contract from the block in effect at the request's start date.

    The start block is the last block at or before ``after_date``; a transfer a
    little before that date can still qualify. No start block means no lower bound.
    """
    rows = erc20_records(pages)
    starts = block_asof(rows.select(F.col("after_date").alias("probe_time")).where(
        F.col("probe_time").isNotNull()), blocks, chain)
    joined = rows.join(starts.select(F.col("probe_time").alias("after_date"),
                                     F.col("block_number").alias("start_block")), "after_date", "left")
    kept = joined.where((F.col("contract_address") == F.col("requested_contract"))
                        & (F.col("start_block").isNull() | (F.col("block_number") >= F.col("start_block"))))
    return kept.select("transaction_hash", "contract_address", "block_number", "event_timestamp", "price",
                       "start_block")


# ---------------------------------------------------------------------------------
# Blocks and chains


def block_lookups(pages: DataFrame) -> DataFrame:
    """Block responses: the hex number asked for and the block's epoch and time."""
    rows = landed(pages, "block").where(F.col("http_status") == 200).withColumn("v", F.try_parse_json("body"))
    rows = (rows.withColumn("block_hex", req("block_number"))
            .withColumn("ts_hex", vget("v", "$.result.timestamp")))
    rows = rows.withColumn("block_number", hex_to_long("block_hex")).withColumn("epoch", hex_to_long("ts_hex"))
    return rows.select(req("chain").alias("chain"), "block_hex", "block_number", "epoch",
                       epoch_to_timestamp("epoch").alias("block_time"),
                       long_to_hex(F.col("block_number")).alias("hex_again"), "fetched_at")


def norm_chain_names(pages: DataFrame) -> Parsed:
    rows = src_contracts(pages).select("contract_address", "chain", provider_chain(F.col("chain")).alias(
        "provider_chain"), "fetched_at", "page_no", "pos")
    rejects = rows.where(F.col("provider_chain").isNull()).select(
        F.lit("collection").alias("endpoint"), "fetched_at", "page_no", "pos",
        F.concat(F.lit("unknown chain "), F.coalesce(F.col("chain"), F.lit("NULL"))).alias("reason"),
        F.col("contract_address").alias("record"))
    return Parsed(rows.select("contract_address", "chain", "provider_chain"), rejects)


# ---------------------------------------------------------------------------------
# Jobs over a folder of tables


def _pages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "landed_pages")


def src_sales_job(spark: SparkSession, root: str) -> DataFrame:
    rows = src_sales(_pages(spark, root), read_table(spark, root, "chain_blocks")).rows
    return rows.select("transaction_hash", "token_id", "contract_address", "block_number", "buyer", "seller",
                       "quantity", "price_val", "price_currency", "price_decimals", "marketplace",
                       "collection_slug", "game_id", "event_type", "event_timestamp")


def join_block_time_job(spark: SparkSession, root: str) -> DataFrame:
    return join_block_time_rows(_pages(spark, root), read_table(spark, root, "chain_blocks")).select(
        "transaction_hash", "chain", "block_number", "fetched_at", "pos", "block_time")


def filter_sales_job(spark: SparkSession, root: str) -> DataFrame:
    return filter_sales(_pages(spark, root)).select(
        "transaction_hash", "contract_address", "token_id", "block_number", "buyer", "seller", "fetched_at", "pos")


def sort_by_block_job(spark: SparkSession, root: str) -> DataFrame:
    return sort_by_block(_pages(spark, root), 100)


def src_erc721_transfers_job(spark: SparkSession, root: str) -> DataFrame:
    return src_erc721_transfers(_pages(spark, root)).select(*EVENT_COLUMNS)


def src_erc1155_transfers_job(spark: SparkSession, root: str) -> DataFrame:
    return src_erc1155_transfers(_pages(spark, root)).select(*EVENT_COLUMNS)


def filter_transfers_job(spark: SparkSession, root: str) -> DataFrame:
    return filter_transfers(_pages(spark, root)).select(
        "transaction_hash", "category", "block_number", "contract_address", "fetched_at", "pos")


def norm_token_ids_job(spark: SparkSession, root: str) -> DataFrame:
    return norm_token_ids(_pages(spark, root))


def filter_supported_chain_job(spark: SparkSession, root: str) -> DataFrame:
    return filter_supported_chain(_pages(spark, root)).rows


def src_erc20_transfers_job(spark: SparkSession, root: str) -> DataFrame:
    return src_erc20_transfers(_pages(spark, root)).rows.select(*ERC20_COLUMNS)


def norm_amounts_job(spark: SparkSession, root: str) -> DataFrame:
    return norm_amounts(_pages(spark, root))


def join_erc20_since_job(spark: SparkSession, root: str) -> DataFrame:
    return join_erc20_since(_pages(spark, root), read_table(spark, root, "chain_blocks"))


def norm_hex_numbers_job(spark: SparkSession, root: str) -> DataFrame:
    return block_lookups(_pages(spark, root)).select(
        "chain", "block_hex", "block_number", "epoch", "block_time", "hex_again")


def norm_chain_names_job(spark: SparkSession, root: str) -> DataFrame:
    return norm_chain_names(_pages(spark, root)).rows


# ---------------------------------------------------------------------------------
# Reference SQL (DuckDB), used by the tests


def _int_sql(text: str, sql_type: str) -> str:
    return f"CASE WHEN regexp_matches({text}, '^-?[0-9]+$') THEN TRY_CAST({text} AS {sql_type}) END"


_SALE_ITEMS_CTE = f"""
WITH pages AS (
  SELECT request, fetched_at, page_no, json_extract(body, '$.nftSales[*]') AS items FROM landed_pages
  WHERE endpoint = 'sales' AND http_status = 200 AND json_valid(body)),
items AS (SELECT request, fetched_at, page_no, unnest(range(len(items))) AS pos, unnest(items) AS e FROM pages),
sales AS (
  SELECT json_extract_string(e, '$.transactionHash') AS transaction_hash,
         json_extract_string(e, '$.tokenId') AS token_id,
         json_extract_string(e, '$.contractAddress') AS contract_address,
         {_int_sql("json_extract_string(e, '$.blockNumber')", "BIGINT")} AS block_number,
         json_extract_string(e, '$.buyerAddress') AS buyer, json_extract_string(e, '$.sellerAddress') AS seller,
         {_int_sql("json_extract_string(e, '$.quantity')", "INTEGER")} AS quantity,
         json_extract_string(e, '$.sellerFee.amount') AS price_val,
         json_extract_string(e, '$.sellerFee.symbol') AS price_currency,
         json_extract_string(e, '$.sellerFee.decimals') AS price_decimals,
         json_extract_string(e, '$.marketplace') AS marketplace, json_extract_string(e, '$.taker') AS taker,
         request['collection_slug'] AS collection_slug, request['game_id'] AS game_id, request['chain'] AS chain,
         request['contract_address'] AS requested_contract, request['from_block'] AS from_block,
         fetched_at, page_no, CAST(pos AS INTEGER) AS pos
  FROM items),
blocks AS (SELECT DISTINCT chain, block_number, block_time FROM chain_blocks)
"""

SRC_SALES_SQL = _SALE_ITEMS_CTE + """
SELECT s.transaction_hash, s.token_id, s.contract_address, s.block_number, s.buyer, s.seller, s.quantity,
       s.price_val, s.price_currency, s.price_decimals, s.marketplace, s.collection_slug, s.game_id,
       'sale' AS event_type, b.block_time AS event_timestamp
FROM sales s JOIN blocks b ON b.chain = s.chain AND b.block_number = s.block_number
"""

JOIN_BLOCK_TIME_SQL = _SALE_ITEMS_CTE + """
SELECT s.transaction_hash, s.chain, s.block_number, s.fetched_at, s.pos, b.block_time
FROM sales s LEFT JOIN blocks b ON b.chain = s.chain AND b.block_number = s.block_number
"""

FILTER_SALES_SQL = _SALE_ITEMS_CTE + f"""
SELECT transaction_hash, contract_address, token_id, block_number, buyer, seller, fetched_at, pos FROM sales
WHERE contract_address = requested_contract AND block_number >= {_int_sql("from_block", "BIGINT")}
  AND taker = 'buyer'
"""

SORT_BY_BLOCK_SQL = _SALE_ITEMS_CTE + """
SELECT contract_address, CAST(seq AS INTEGER) AS seq, transaction_hash, block_number FROM (
  SELECT contract_address, transaction_hash, block_number,
         row_number() OVER (PARTITION BY contract_address
                            ORDER BY block_number NULLS LAST, fetched_at, page_no, pos) AS seq
  FROM sales) WHERE seq <= 100
"""

_ERC20_ITEMS_CTE = f"""
WITH pages AS (
  SELECT request, fetched_at, json_extract(body, '$.result[*]') AS items FROM landed_pages
  WHERE endpoint = 'erc20' AND http_status = 200 AND json_valid(body) AND json_type(body, '$.result') = 'ARRAY'),
items AS (SELECT request, unnest(items) AS e FROM pages),
rows AS (
  SELECT json_extract_string(e, '$.hash') AS hash, json_extract_string(e, '$.from') AS seller,
         json_extract_string(e, '$.to') AS buyer, json_extract_string(e, '$.contractAddress') AS contract_address,
         {_int_sql("json_extract_string(e, '$.value')", "DOUBLE")} AS amount,
         json_extract_string(e, '$.tokenSymbol') AS symbol,
         {_int_sql("json_extract_string(e, '$.tokenDecimal')", "INTEGER")} AS decimals,
         {_int_sql("json_extract_string(e, '$.blockNumber')", "BIGINT")} AS block_number,
         {_int_sql("json_extract_string(e, '$.timeStamp')", "BIGINT")} AS epoch,
         request['collection_slug'] AS collection_slug
  FROM items)
"""

NORM_AMOUNTS_SQL = _ERC20_ITEMS_CTE + "SELECT hash, amount, decimals, block_number, epoch FROM rows"

SRC_ERC20_TRANSFERS_SQL = _ERC20_ITEMS_CTE + """
SELECT hash AS transaction_hash, seller, buyer, contract_address, amount AS price, symbol, decimals,
       to_timestamp(epoch) AS event_timestamp, block_number, collection_slug FROM rows
"""

NORM_CHAIN_NAMES_SQL = """
WITH items AS (
  SELECT unnest(json_extract(body, '$.contracts[*]')) AS e FROM landed_pages
  WHERE endpoint = 'collection' AND http_status = 200 AND json_valid(body))
SELECT json_extract_string(e, '$.address') AS contract_address, json_extract_string(e, '$.chain') AS chain,
       CASE json_extract_string(e, '$.chain') WHEN 'ethereum' THEN 'eth-mainnet' WHEN 'polygon' THEN 'polygon-mainnet'
            WHEN 'arbitrum' THEN 'arb-mainnet' END AS provider_chain
FROM items
"""

FILTER_SUPPORTED_CHAIN_SQL = """
SELECT endpoint, request['chain'] AS chain, fetched_at, page_no,
       coalesce(request['chain'] IN ('eth-mainnet', 'polygon-mainnet', 'arb-mainnet', 'starknet-mainnet',
                                     'opt-mainnet'), false) AS accepted
FROM landed_pages WHERE endpoint IN ('sales', 'transfers')
"""
