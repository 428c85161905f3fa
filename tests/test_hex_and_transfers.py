"""Exact hex conversions and transfer parsing against Python integers and a row-by-row model."""

from __future__ import annotations

import collections
import datetime as dt
import json
import random

import pytest
from ledgerline.sources import chain
from ledgerline.tables import read_table

EDGES = [0, 1, 9, 10, 15, 16, 2**32 - 1, 2**32, 10**9 - 1, 10**9, 2**63 - 1, 2**63, 2**64 - 1, 2**64,
         10**18, 10**38, 2**128 - 1, 2**255, 2**256 - 1]


def _transfer_model(spark, root):
    rows = read_table(spark, root, "landed_pages").where("endpoint = 'transfers' AND http_status = 200").collect()
    single, batch = collections.Counter(), collections.Counter()
    for r in rows:
        try:
            body = json.loads(r.body)
        except ValueError:
            continue
        result = body.get("result") if isinstance(body, dict) else None
        transfers = result.get("transfers") if isinstance(result, dict) else None
        for t in transfers if isinstance(transfers, list) else []:
            if t.get("value") == 0:
                continue
            ts = (t.get("metadata") or {}).get("blockTimestamp")
            when = dt.datetime.strptime(ts, "%Y-%m-%dT%H:%M:%SZ") if ts else None
            base = (t.get("hash"), (t.get("rawContract") or {}).get("address"), t.get("from"), t.get("to"), when,
                    r.request.get("collection_slug"))
            if t.get("category") == "erc721":
                tok = t.get("erc721TokenId")
                single[base + (str(int(tok, 16)) if tok else None, 1)] += 1
            elif t.get("category") == "erc1155":
                for item in t.get("erc1155Metadata") or []:
                    batch[base + (str(int(item["tokenId"], 16)), int(item["value"], 16))] += 1
    return single, batch


@pytest.mark.parametrize("root_name", ["sf001", "sf01"])
def test_transfers_match_model(spark, request, root_name):
    root = request.getfixturevalue(root_name)
    single, batch = _transfer_model(spark, root)

    def bag(df):
        return collections.Counter(
            (r.transaction_hash, r.contract_address, r.seller, r.buyer, r.event_timestamp, r.collection_slug,
             r.token_id, r.quantity) for r in df.collect())

    assert bag(chain.src_erc721_transfers_job(spark, root)) == single
    assert bag(chain.src_erc1155_transfers_job(spark, root)) == batch


def _hex_or_none(text):
    try:
        return int(text, 16) if isinstance(text, str) and text[:2] in ("0x", "0X") else None
    except ValueError:
        return None


@pytest.mark.parametrize("root_name", ["sf001", "odd"])
def test_block_lookups_match_model(spark, request, root_name):
    root = request.getfixturevalue(root_name)
    want = collections.Counter()
    for r in read_table(spark, root, "landed_pages").where("endpoint = 'block' AND http_status = 200").collect():
        try:
            body = json.loads(r.body)
        except ValueError:
            body = None
        result = body.get("result") if isinstance(body, dict) else None
        number = _hex_or_none(r.request.get("block_number"))
        epoch = _hex_or_none(result.get("timestamp")) if isinstance(result, dict) else None
        number = number if number is not None and number < 2**63 else None
        epoch = epoch if epoch is not None and epoch < 2**63 else None
        when = None if epoch is None else dt.datetime(1970, 1, 1) + dt.timedelta(seconds=epoch)
        want[(r.request.get("chain"), r.request.get("block_number"), number, epoch, when,
              None if number is None else hex(number))] += 1
    got = collections.Counter(tuple(r) for r in chain.norm_hex_numbers_job(spark, root).collect())
    assert got == want


@pytest.mark.parametrize("root_name", ["sf001", "sf01"])
def test_transfer_filter_matches_model(spark, request, root_name):
    root = request.getfixturevalue(root_name)
    want = collections.Counter()
    rows = read_table(spark, root, "landed_pages").where("endpoint = 'transfers' AND http_status = 200").collect()
    for r in rows:
        try:
            body = json.loads(r.body)
        except ValueError:
            continue
        result = body.get("result") if isinstance(body, dict) else None
        transfers = result.get("transfers") if isinstance(result, dict) else None
        start = _hex_or_none(r.request.get("from_block"))
        for pos, t in enumerate(transfers if isinstance(transfers, list) else []):
            block = _hex_or_none(t.get("blockNum"))
            contract = (t.get("rawContract") or {}).get("address")
            if (t.get("category") in ("erc721", "erc1155", "specialnft") and t.get("value") != 0
                    and contract == r.request.get("contract_address")
                    and block is not None and start is not None and block >= start):
                want[(t.get("hash"), t.get("category"), block, contract, r.fetched_at, pos)] += 1
    got = collections.Counter(tuple(r) for r in chain.filter_transfers_job(spark, root).collect())
    assert got == want


@pytest.mark.parametrize("root_name", ["sf001", "sf01"])
def test_erc20_since_matches_model(spark, request, root_name):
    import bisect
    root = request.getfixturevalue(root_name)
    blocks = sorted({(r.block_time, r.block_number) for r in read_table(spark, root, "chain_blocks")
                     .where("chain = 'eth-mainnet'").collect()})
    times = [t for t, _ in blocks]
    want = collections.Counter()
    rows = read_table(spark, root, "landed_pages").where("endpoint = 'erc20' AND http_status = 200").collect()
    for r in rows:
        try:
            body = json.loads(r.body)
        except ValueError:
            continue
        result = body.get("result") if isinstance(body, dict) else None
        after = r.request.get("after_date")
        after = dt.datetime.strptime(after, "%Y-%m-%dT%H:%M:%SZ") if after else None
        start = None
        if after is not None:
            i = bisect.bisect_right(times, after)
            start = max(n for _, n in blocks[:i]) if i else None
        for e in result if isinstance(result, list) else []:
            number = int(e["blockNumber"]) if str(e.get("blockNumber", "")).lstrip("-").isdigit() else None
            if e.get("contractAddress") != r.request.get("contract_address"):
                continue
            if start is not None and (number is None or number < start):
                continue
            value = float(e["value"]) if str(e.get("value", "")).lstrip("-").isdigit() else None
            ts = int(e["timeStamp"]) if str(e.get("timeStamp", "")).lstrip("-").isdigit() else None
            when = None if ts is None else dt.datetime(1970, 1, 1) + dt.timedelta(seconds=ts)
            want[(e.get("hash"), e.get("contractAddress"), number, when, value, start)] += 1
    got = collections.Counter(tuple(r) for r in chain.join_erc20_since_job(spark, root).collect())
    assert got == want
