"""The nightly run and its loads: results against reference SQL and plain recounts, and second runs."""

import datetime as dt
import json
from collections import Counter

import pytest

from conftest import spark_rows
from ledgerline.operators import leaderboards
from ledgerline.plans import nightly
from ledgerline.sinks.writers import stored
from ledgerline.tables import read_table, schema_of, table_path

LANDED = ["landed_pages", "chain_blocks", "games", "collection_stats", "social_counts"]


def written(tables):
    return {name: t.snapshots() for name, t in tables.items()}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_payment_tokens(spark, request, folder):
    root = request.getfixturevalue(folder)
    slugs = {r[0] for r in read_table(spark, root, "collection").select("opensea_slug").collect()}
    first, bad = {}, Counter()
    pages = read_table(spark, root, "landed_pages").where("endpoint = 'collection' and http_status = 200").collect()
    for page in sorted(pages, key=lambda p: (p.fetched_at, p.page_no)):
        try:
            listed = json.loads(page.body).get("payment_tokens") or []
        except ValueError:
            continue
        for t in listed:
            row = (page.request.get("collection_slug"), t.get("contract_address"), t.get("symbol"), t.get("decimals"), t.get("chain"))
            missing = [c for c, v in zip(("collection_slug", "contract_address", "decimals", "chain"), row[:2] + row[3:]) if v is None]
            if missing or row[0] not in slugs:
                bad[f"{missing[0]} is missing" if missing else "collection is not stored"] += 1
            else:
                first.setdefault(row[:2], row)
    tokens = stored(spark, "payment_tokens")
    collections = stored(spark, "collection", base=table_path(root, "collection"))
    for _ in range(2):
        rejects = nightly.load_payment_tokens(tokens, collections, read_table(spark, root, "landed_pages"))
        assert sorted(map(tuple, tokens.read().collect())) == sorted(first.values())
        assert Counter(r.reason for r in rejects.collect()) == bad


def test_payment_tokens_of_unknown_collections_are_rejected(spark):
    # Made-up responses for a stored and an unknown collection.
    token = {"contract_address": "0xa", "symbol": None, "decimals": 18, "chain": "eth"}
    page = lambda slug, *tokens: ("collection", {"collection_slug": slug}, dt.datetime(2024, 1, 1), 1, 200, json.dumps({"payment_tokens": tokens}))
    pages = spark.createDataFrame([page("known", token, token | {"decimals": None}), page("other", token)], schema_of("landed_pages"))
    collections, tokens = stored(spark, "collection"), stored(spark, "payment_tokens")
    collections.append(spark.createDataFrame([("known",)], "opensea_slug string"))
    rejects = nightly.load_payment_tokens(tokens, collections, pages)
    assert sorted(r.reason for r in rejects.collect()) == ["collection is not stored", "decimals is missing"]
    assert [tuple(r) for r in tokens.read().collect()] == [("known", "0xa", None, 18, "eth")]


def test_snapshots_are_stored_ranked_and_boarded_once(spark, sf001):
    snapshots = stored(spark, "collection_dynamic", base=table_path(sf001, "collection_dynamic"))
    boards = {n: stored(spark, n) for n in nightly.BOARDS}
    built = leaderboards.build_collection_snapshots(*[read_table(spark, sf001, t) for t in ("collection_stats", "social_counts", "landed_pages")])
    nightly.load_snapshots(snapshots, boards, built)
    held = read_table(spark, sf001, "collection_dynamic").distinct()
    key = nightly.SNAPSHOT_KEY
    everything = held.select(*key, *leaderboards.COUNT_COLUMNS).unionByName(built.join(held, key, "left_anti").select(*key, *leaderboards.COUNT_COLUMNS))
    assert everything.count() > held.count()
    want = leaderboards.snapshot_ranks(everything)
    assert spark_rows(snapshots.read().select(*want.columns), want.columns) == spark_rows(want, want.columns)
    latest = leaderboards.leaderboard_latest(everything)
    for name, column in nightly.BOARDS.items():
        columns = ["collection_slug", column, "event_timestamp"]
        assert spark_rows(boards[name].read(), columns) == spark_rows(latest, columns)
    before = written({"snapshots": snapshots, **boards})
    nightly.load_snapshots(snapshots, boards, built)
    assert written({"snapshots": snapshots, **boards}) == before


def test_due_events_by_stored_marks(spark):
    # Made-up events: "a" has stored events from day 5 to 7, "b" none, "c" is no stored collection.
    day = lambda n: dt.datetime(2024, 1, n)
    log = spark.createDataFrame([(c, day(n)) for c in "abc" for n in (1, 3, 5, 6, 7, 9)], "collection_slug string, event_timestamp timestamp")
    events = spark.createDataFrame([("a", day(5)), ("a", day(7))], log.schema)
    collections = spark.createDataFrame([("a", day(2)), ("b", None)], "opensea_slug string, created_date timestamp")
    got = {(r[0], r[1].day) for r in nightly.due_events(log, events, collections).collect()}
    assert got == {("a", n) for n in (3, 5, 7, 9)} | {("b", n) for n in (1, 3, 5, 6, 7, 9)}
