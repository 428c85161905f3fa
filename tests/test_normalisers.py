"""Landed-field normalisers against row-by-row models in Python."""

from __future__ import annotations

import collections
import json

import pytest

from ledgerline.sources import feeds
from ledgerline.tables import read_table


def _ok_bodies(spark, root, endpoint):
    out = []
    rows = read_table(spark, root, "landed_pages").where(f"endpoint = '{endpoint}' AND http_status = 200")
    for r in rows.collect():
        try:
            out.append((r, json.loads(r.body)))
        except ValueError:
            continue
    return out


def _text(v):
    return None if v is None else (v if isinstance(v, str) else json.dumps(v))


@pytest.mark.parametrize("root_name", ["sf001", "odd"])
def test_optional_json_matches_model(spark, request, root_name):
    root = request.getfixturevalue(root_name)
    want = collections.Counter()
    for _, body in _ok_bodies(spark, root, "listings"):
        for e in body.get("listings") or []:
            price = e.get("price") if isinstance(e.get("price"), dict) else {}
            want[("listing", _text(e.get("order_hash")), _text(price.get("value")), _text(price.get("currency")),
                  _text(price.get("decimals")), None)] += 1
    for _, body in _ok_bodies(spark, root, "nfts"):
        for e in body.get("nfts") or []:
            traits = e.get("traits")
            want[("nft", _text(e.get("identifier")), None, None, None,
                  None if traits is None else json.dumps(traits, sort_keys=True))] += 1
    got = collections.Counter()
    for r in feeds.norm_optional_json(read_table(spark, root, "landed_pages")).collect():
        traits = None if r.traits is None else json.dumps(json.loads(r.traits), sort_keys=True)
        got[(r.kind, r.id, r.price_val, r.price_currency, r.price_decimals, traits)] += 1
    assert got == want


@pytest.mark.parametrize("root_name", ["sf001", "odd"])
def test_drop_null_entries_matches_model(spark, request, root_name):
    root = request.getfixturevalue(root_name)
    pages = read_table(spark, root, "landed_pages")
    want = collections.Counter((r.endpoint, r.fetched_at, r.page_no,
                                tuple(sorted((k, v) for k, v in r.request.items() if v is not None)))
                               for r in pages.collect())
    got = collections.Counter((r.endpoint, r.fetched_at, r.page_no, tuple(sorted(r.request.items())))
                              for r in feeds.norm_drop_null_entries(pages).collect())
    assert got == want


def test_flatten_lists_matches_model(spark, sf001):
    pages = read_table(spark, sf001, "landed_pages")
    want = collections.Counter()
    for r, body in _ok_bodies(spark, sf001, "transfers"):
        result = body.get("result")
        transfers = result.get("transfers") if isinstance(result, dict) else None
        if not isinstance(transfers, list):
            continue
        nested = [(t.get("erc1155Metadata") or []) if t.get("category") == "erc1155" else t for t in transfers]
        flat = [x for x in nested if not isinstance(x, list)] + [y for x in nested if isinstance(x, list) for y in x]
        want[(r.fetched_at, r.page_no, len(transfers), len(flat))] += 1
    got = collections.Counter((r.fetched_at, r.page_no, r.transfers, r.movements)
                              for r in feeds.norm_flatten_lists(pages).collect())
    assert got == want
