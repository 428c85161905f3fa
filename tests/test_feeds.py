"""Paged feeds in crawl order and the landed-field normalisers, against row-by-row models."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from ledgerline.operators.chains import chain_positions
from ledgerline.sources import feeds
from ledgerline.tables import read_table


def _walks(spark, root, endpoint, cursor_key="next"):
    """Row-by-row crawl: the earliest copy of each (slug, cursor), followed from the start."""
    rows = (read_table(spark, root, "landed_pages")
            .where(f"endpoint = '{endpoint}' AND http_status = 200").collect())
    first = {}
    for r in sorted(rows, key=lambda r: (r.fetched_at, r.page_no, r.body)):
        try:
            body = json.loads(r.body)
        except ValueError:
            continue
        slug = r.request.get("collection_slug")
        key = (slug, r.request.get("cursor") or "")
        if slug is not None and key not in first:
            first[key] = body
    walks = {}
    for (slug, cursor), _ in first.items():
        if cursor != "":
            continue
        chain, seen, node = [], set(), ""
        while (slug, node) in first and node not in seen:
            seen.add(node)
            chain.append(first[(slug, node)])
            node = first[(slug, node)].get(cursor_key) or None
            if node is None:
                break
        walks[slug] = chain
    return walks


@pytest.mark.parametrize("root_name", ["sf001", "sf01", "odd"])
def test_limit_pages_matches_walk(spark, request, root_name):
    root = request.getfixturevalue(root_name)
    want = set()
    for slug, chain in _walks(spark, root, "nfts").items():
        for page, body in enumerate(chain[:3], start=1):
            for pos, item in enumerate(body.get("nfts") or []):
                want.add((slug, page, pos, item.get("identifier"), item.get("contract")))
    got = {tuple(r) for r in feeds.limit_pages_job(spark, root).collect()}
    assert got == want


@pytest.mark.parametrize("root_name", ["sf001", "sf01", "odd"])
def test_limit_records_matches_walk(spark, request, root_name):
    root = request.getfixturevalue(root_name)
    want = set()
    for slug, chain in _walks(spark, root, "market_events").items():
        kept_so_far = 0
        for page, body in enumerate(chain, start=1):
            if page > 1 and kept_so_far >= feeds.EVENT_RECORD_CAP:
                break
            for pos, e in enumerate(body.get("asset_events") or []):
                holder = e.get("asset") if e.get("event_type") == "order" else e.get("nft")
                if isinstance(holder, dict) and holder.get("collection") == slug:
                    ts = e.get("event_timestamp")
                    when = None if ts is None else dt.datetime.fromtimestamp(int(ts), dt.timezone.utc)
                    want.add((slug, page, pos, e.get("event_type"), when.replace(tzinfo=None) if when else None))
                    kept_so_far += 1
    got = {tuple(r) for r in feeds.limit_records_job(spark, root).collect()}
    assert got == want


def test_chain_positions_long_chain_and_cycle(spark):
    # Made-up feeds: 'a' is a chain of 37 pages, 'b' ends in a cycle, 'c' has a dangling cursor.
    rows = [("a", "" if i == 0 else f"c{i}", f"c{i + 1}" if i < 36 else None) for i in range(37)]
    rows += [("b", "", "x"), ("b", "x", "y"), ("b", "y", "x")]
    rows += [("c", "", "gone"), ("c", "orphan", None)]
    nodes = spark.createDataFrame(rows, "feed string, node string, next string")
    got = {(r.feed, r.node): r.page for r in chain_positions(nodes, ["feed"]).collect()}
    assert {k: v for k, v in got.items() if k[0] == "a"} == {
        ("a", "" if i == 0 else f"c{i}"): i + 1 for i in range(37)}
    assert {k: v for k, v in got.items() if k[0] == "b"} == {("b", ""): 1, ("b", "x"): 2, ("b", "y"): 3}
    assert {k: v for k, v in got.items() if k[0] == "c"} == {("c", ""): 1}
    capped = chain_positions(nodes, ["feed"], budget=5).where("feed = 'a'").collect()
    assert sorted(r.page for r in capped) == [1, 2, 3, 4, 5]


def test_normalisers(spark, odd):
    pages = read_table(spark, odd, "landed_pages")
    maps = feeds.norm_drop_null_entries(pages).collect()
    assert all(None not in r.request.values() for r in maps)
    assert len(maps) == pages.count()
    stamps = feeds.norm_timestamps(pages).collect()
    for r in stamps:
        if r.start_date is None:
            assert r.start_epoch is None
        else:
            assert r.start_epoch == int(r.start_date.replace(tzinfo=dt.timezone.utc).timestamp())
    opt = feeds.norm_optional_json(pages).collect()
    for r in opt:
        if r.kind == "nft" and r.traits is not None:
            json.loads(r.traits)
        if r.kind == "listing":
            assert r.traits is None
