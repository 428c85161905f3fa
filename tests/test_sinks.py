"""Keyed writes and layouts: exact round trips, repeatable loads and pruning."""

from __future__ import annotations

import collections
import datetime as dt
import glob
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ledgerline.operators.quality import dedupe_first
from ledgerline.session import fresh_dir
from ledgerline.sinks import writers as w
from ledgerline.sources.marketplace import src_nfts
from ledgerline.tables import read_table, table_path


def _multiset(df, cols):
    return collections.Counter(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


@pytest.mark.parametrize("root_name", ["sf001", "odd"])
def test_insert_ignore_keeps_stored_rows_and_is_repeatable(spark, request, root_name):
    root = request.getfixturevalue(root_name)
    table = w.stored(spark, "nft", base=table_path(root, "nft"))
    batch = src_nfts(read_table(spark, root, "landed_pages")).rows
    first = w.insert_ignore(table, batch, ["token_id", "contract_address"]).count()
    again = w.insert_ignore(table, batch, ["token_id", "contract_address"]).count()
    assert again == 0
    cols = ["collection_slug", "token_id", "contract_address", "name"]
    target = read_table(spark, root, "nft")
    fresh = (dedupe_first(batch, ["token_id", "contract_address"])
             .join(target.select("token_id", "contract_address"), ["token_id", "contract_address"], "left_anti"))
    assert fresh.count() == first
    assert _multiset(table.read(), cols) == _multiset(target, cols) + _multiset(fresh, cols)


def test_upsert_replaces_whole_rows(spark):
    # Made-up collections: 'a' is replaced (its URL becomes NULL), 'b' is kept, 'c' is new.
    t = dt.datetime(2024, 1, 1)
    target = w.stored(spark, "collection")
    target.append(spark.createDataFrame([("a", "old", "u"), ("b", "keep", "v")],
                                        "opensea_slug string, name string, discord_url string"))
    batch = spark.createDataFrame(
        [("a", "new", None, t, 1), ("a", "later", "x", t + dt.timedelta(hours=1), 1), ("c", "added", "y", t, 1)],
        "opensea_slug string, name string, discord_url string, fetched_at timestamp, page_no int")
    for _ in range(2):
        w.upsert(target, batch, ["opensea_slug"], ["fetched_at", "page_no"])
    got = {r.opensea_slug: (r.name, r.discord_url) for r in target.read().collect()}
    assert got == {"a": ("new", None), "b": ("keep", "v"), "c": ("added", "y")}


def test_strict_append_is_all_or_nothing(spark, sf001):
    table = w.stored(spark, "collection", base=table_path(sf001, "collection"))
    before = table.read().count()
    batch = w.collection_batch(read_table(spark, sf001, "landed_pages"), read_table(spark, sf001, "games"))
    with pytest.raises(w.LoadCheckFailed, match="key already stored"):
        w.strict_append(table, batch, "collection")
    assert table.read().count() == before
    once = dedupe_first(batch, ["opensea_slug"], ["fetched_at", "page_no"])
    empty = w.stored(spark, "collection")
    w.strict_append(empty, once, "collection")
    assert empty.read().count() == once.count()
    with pytest.raises(w.LoadCheckFailed, match="key repeated in batch"):
        w.strict_append(w.stored(spark, "collection"), batch.unionByName(batch), "collection")


def test_time_partitioned_round_trip_and_pruning(spark, sf001):
    events = read_table(spark, sf001, "nft_events")
    path = fresh_dir(spark, "events")
    w.write_time_partitioned(events, path)
    back = spark.read.parquet(path)
    cols = events.columns
    assert _multiset(back, cols) == _multiset(events, cols)
    shards = back.groupBy("contract_address").agg(F.countDistinct("shard")).collect()
    assert all(r[1] == 1 for r in shards)
    row = events.where("event_timestamp IS NOT NULL").first()
    month = row.event_timestamp.strftime("%Y-%m-01")
    one = w.read_time_partitioned(spark, path, month, row.contract_address)
    plan = one._jdf.queryExecution().executedPlan().toString()
    pruning = plan.split("PartitionFilters: [")[1].split("]")[0]
    assert "period" in pruning and "shard" in pruning
    want = events.where((events.contract_address == row.contract_address)
                        & (F.date_format("event_timestamp", "yyyy-MM-01") == month))
    assert one.count() == want.count() > 0


def test_clustered_files_are_sorted(spark, sf01):
    dynamic = read_table(spark, sf01, "collection_dynamic")
    path = fresh_dir(spark, "clustered")
    w.write_clustered(dynamic, path, ["collection_slug", "event_timestamp"], 4)
    files = glob.glob(os.path.join(path, "*.parquet"))
    assert files and all(".zstd." in os.path.basename(f) for f in files)
    for f in files:
        t = pq.read_table(f, columns=["collection_slug", "event_timestamp"]).to_pylist()
        keys = [(r["collection_slug"], r["event_timestamp"]) for r in t]
        assert keys == sorted(keys, key=lambda k: (k[0] is not None, k[0] or "", k[1] is not None, k[1] or 0))
    cols = dynamic.columns
    assert _multiset(spark.read.parquet(path), cols) == _multiset(dynamic, cols)


def test_json_append_twice(spark, odd):
    rows = read_table(spark, odd, "collection")
    path = fresh_dir(spark, "log")
    w.append_json_lines(rows, path)
    w.append_json_lines(rows, path)
    back = w.read_json_lines(spark, path, rows.schema)
    once = _multiset(rows, rows.columns)
    assert _multiset(back, rows.columns) == once + once
