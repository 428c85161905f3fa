"""Keyed event log, forward sync, backfill and the pipelines, against row-by-row models."""

from __future__ import annotations

import pytest
from pyspark.sql.types import StructType

from ledgerline.operators import eventlog
from ledgerline.plans import loads
from ledgerline.session import fresh_dir
from ledgerline.sinks import writers as w
from ledgerline.sinks.store import StoredTable
from ledgerline.sources.landed import REJECT_DDL
from ledgerline.tables import read_table, table_path

KEY = ("contract_address", "token_id", "event_timestamp")


def _log(spark, root):
    return eventlog.union_event_log(read_table(spark, root, "landed_pages"), read_table(spark, root, "chain_blocks"))


def _candidates(spark, root):
    rows, _ = eventlog.candidate_events(read_table(spark, root, "landed_pages"),
                                        read_table(spark, root, "chain_blocks"))
    return rows.collect()


@pytest.mark.parametrize("root_name", ["sf001", "odd"])
def test_event_log_keeps_sale_then_earliest(spark, request, root_name):
    root = request.getfixturevalue(root_name)
    want = {}
    for r in sorted(_candidates(spark, root), key=lambda r: (r.source, r.fetched_at, r.page_no, r.pos, r.item)):
        key = tuple(r[k] for k in KEY)
        if None not in key and key not in want:
            want[key] = (r.event_type, r.transaction_hash, r.seller, r.buyer, r.quantity)
    log = _log(spark, root)
    got = {tuple(r[k] for k in KEY): (r.event_type, r.transaction_hash, r.seller, r.buyer, r.quantity)
           for r in log.rows.collect()}
    assert got == want
    keyed = sum(1 for r in _candidates(spark, root) if None not in tuple(r[k] for k in KEY))
    assert log.losers.count() == keyed - len(want)


@pytest.mark.parametrize("root_name", ["sf001", "odd"])
def test_sync_forward_and_backfill_match_model(spark, request, root_name):
    root = request.getfixturevalue(root_name)
    stored = read_table(spark, root, "nft_events").collect()
    keys = {tuple(r[k] for k in KEY) for r in stored}
    marks, oldest = {}, {}
    for r in stored:
        if r.collection_slug is not None and r.event_timestamp is not None:
            marks[r.collection_slug] = max(marks.get(r.collection_slug, r.event_timestamp), r.event_timestamp)
        if r.collection_slug is not None and r.event_timestamp is not None:
            oldest[r.collection_slug] = min(oldest.get(r.collection_slug, r.event_timestamp), r.event_timestamp)
    new = _log(spark, root).rows.collect()
    forward = {tuple(r[k] for k in KEY) for r in new
               if r.collection_slug in marks and r.event_timestamp >= marks[r.collection_slug]
               and tuple(r[k] for k in KEY) not in keys}
    events = w.stored(spark, "nft_events", base=table_path(root, "nft_events"))
    got = {tuple(r[k] for k in KEY) for r in loads.sync_forward(events, _log(spark, root).rows).collect()}
    assert got == forward
    assert loads.sync_forward(events, _log(spark, root).rows).count() == 0

    created = {r.opensea_slug: r.created_date for r in read_table(spark, root, "collection").collect()}
    back = {tuple(r[k] for k in KEY) for r in new
            if r.collection_slug in created and created[r.collection_slug] is not None
            and r.event_timestamp >= created[r.collection_slug]
            and (r.collection_slug not in oldest or r.event_timestamp <= oldest[r.collection_slug])
            and tuple(r[k] for k in KEY) not in keys}
    fresh = w.stored(spark, "nft_events", base=table_path(root, "nft_events"))
    got = {tuple(r[k] for k in KEY)
           for r in loads.sync_backfill(fresh, read_table(spark, root, "collection"), _log(spark, root).rows)
           .collect()}
    assert got == back


def test_onboarding_twice_changes_no_count(spark, sf001):
    first = {r.table_name: r.rows for r in loads.onboard_games_job(spark, sf001).collect()}
    tables = {name: w.stored(spark, name) for name in loads.ONBOARD_TABLES}
    rejects = StoredTable(spark, fresh_dir(spark, "rejects"), StructType.fromDDL(REJECT_DDL))
    inputs = (read_table(spark, sf001, "landed_pages"), read_table(spark, sf001, "chain_blocks"),
              read_table(spark, sf001, "games"))
    for _ in range(2):
        loads.onboard(tables, rejects, *inputs)
    again = {r.table_name: r.rows for r in loads.table_counts(tables).collect()}
    assert again == first
    assert first["nft_events"] == _log(spark, sf001).rows.count()
    reasons = {r.reason for r in rejects.read().collect()}
    assert {"unknown block", "missing identifier", "key held by a sale"} <= reasons, reasons


def test_refresh_twice_changes_no_count(spark, sf001):
    first = {r.table_name: r.rows for r in loads.refresh_collections_job(spark, sf001).collect()}
    tables = {n: w.stored(spark, n, base=table_path(sf001, n)) for n in ("collection", "nft", "nft_events")}
    inputs = (read_table(spark, sf001, "landed_pages"), read_table(spark, sf001, "chain_blocks"),
              read_table(spark, sf001, "games"))
    for _ in range(2):
        loads.refresh(tables["collection"], tables["nft"], tables["nft_events"], *inputs)
    again = {r.table_name: r.rows for r in loads.table_counts(tables).collect()}
    assert again == first
