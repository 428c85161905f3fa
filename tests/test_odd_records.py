"""Single odd records do not stop a load, and optional values keep one reading. All records are made up."""

import datetime as dt
import json

from ledgerline.operators import eventlog
from ledgerline.sources import chain, feeds, marketplace
from ledgerline.tables import read_table

AT = dt.datetime(2024, 2, 1)


def landed_pages(spark, *pages):
    """(endpoint, request, body) as landed responses, one a minute."""
    rows = [(endpoint, request, AT + dt.timedelta(minutes=k), 1, 200, json.dumps(body)) for k, (endpoint, request, body) in enumerate(pages)]
    return spark.createDataFrame(rows, "endpoint string, request map<string,string>, fetched_at timestamp, page_no int, http_status int, body string")


def test_large_quantity_is_null_and_a_reject(spark):
    items = [{"tokenId": "0x1", "value": "0x100000000"}, {"tokenId": "0x2", "value": "0xa"}, {"tokenId": "0x3", "value": "0x" + "f" * 40}]
    move = {"category": "erc1155", "hash": "0xh", "blockNum": "0x5", "from": "a", "to": "b", "erc1155Metadata": items,
            "rawContract": {"address": "0xc"}, "metadata": {"blockTimestamp": "2024-01-02T03:04:05Z"}}
    pages = landed_pages(spark, ("transfers", {"collection_slug": "s"}, {"result": {"transfers": [move]}}))
    assert {r.token_id: r.quantity for r in chain.src_erc1155_transfers(pages).collect()} == {"1": None, "2": 10, "3": None}
    blocks = spark.createDataFrame([], "chain string, block_number long, block_time timestamp")
    log = eventlog.union_event_log(pages, blocks)
    assert log.rows.count() == 3
    assert sorted(json.loads(r.record)["entry"]["tokenId"] for r in log.rejects.collect() if r.reason == "unreadable quantity") == ["0x1", "0x3"]


def test_epoch_out_of_range_is_null(spark):
    pages = landed_pages(spark, *[("block", {"chain": "eth-mainnet", "block_number": "0x10"}, {"result": {"timestamp": t}})
                                  for t in ("0xffffffffffffff", "0x65b9e000", "junk")])
    found = chain.block_lookups(pages).orderBy("fetched_at").collect()
    assert [r.epoch for r in found] == [0xFFFFFFFFFFFFFF, 0x65B9E000, None]
    assert [r.block_time is None for r in found] == [True, False, True]


def test_traits_and_flags(spark):
    base = {"collection": "s", "contract": "c"}
    tokens = [{"identifier": "1", "traits": "[1]", "is_nsfw": True}, {"identifier": "2", "traits": [{"a": 1}], "is_disabled": None},
              {"identifier": "3", "traits": None}, {"identifier": "4"}]
    pages = landed_pages(spark, ("nfts", {"game_id": "g"}, {"nfts": [base | t for t in tokens]}))
    expected = {"1": ('"[1]"', True, False), "2": ('[{"a":1}]', False, None), "3": (None, False, False), "4": (None, False, False)}
    for rows in (marketplace.src_nfts(pages).rows, marketplace.conform_defaults(pages, AT)):
        assert {r.token_id: (r.traits, r.is_nsfw, r.is_disabled) for r in rows.collect()} == expected


def test_market_event_keeps_its_record(spark):
    event = {"event_type": "order", "event_timestamp": 1706745600, "asset": {"collection": "s"}, "note": "é"}
    (row,) = marketplace.src_market_events(landed_pages(spark, ("market_events", {"collection_slug": "s"}, {"asset_events": [event]}))).collect()
    assert json.loads(row.record) == event and row.event_collection == "s"


def test_token_ids_of_single_and_batch_transfers(spark):
    moves = [{"category": "erc721", "erc721TokenId": "0x" + "f" * 64}, {"category": "erc1155", "erc1155Metadata": [{"tokenId": "0x1f", "value": "0x1"}]},
             {"category": "erc721", "erc721TokenId": "0x1f"}]
    found = chain.norm_token_ids(landed_pages(spark, ("transfers", {}, {"result": {"transfers": moves}}))).collect()
    assert sorted((r.hex, r.token_id) for r in found) == [("0x1f", "31"), ("0x" + "f" * 64, str(2**256 - 1))]


def test_lists_from_files(spark, tmp_path):
    (tmp_path / "games.json").write_text('{"farm": "Farm", "Town": "The Town"}')
    (tmp_path / "contracts.txt").write_text("0xA \n0xb\n")
    games = marketplace.read_games_file(spark, str(tmp_path / "games.json")).collect()
    assert sorted(map(tuple, games)) == [(1, "farm", "Farm"), (2, "Town", "The Town")]
    assert [r.address for r in marketplace.read_contract_list_file(spark, str(tmp_path / "contracts.txt")).collect()] == ["0xA ", "0xb"]


def test_cursor_walk_holds_no_bodies(spark, sf001):
    assert "body" not in feeds.crawl_order(read_table(spark, sf001, "landed_pages"), "nfts", 2).columns


def test_each_body_is_parsed_once(spark, sf001):
    pages = read_table(spark, sf001, "landed_pages")
    plan = marketplace.src_nfts(pages).rows._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parse_json") + plan.count("parseJson") + plan.count("ParseJson") == 1, plan
