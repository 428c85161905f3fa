"""Quality checks, high-water marks and first-row deduplication."""

from __future__ import annotations

import datetime as dt

import pytest
from conftest import assert_same

from ledgerline.operators import quality as q
from ledgerline.sources.marketplace import src_nfts
from ledgerline.tables import read_table


@pytest.mark.parametrize("root_name", ["sf001", "sf01", "odd"])
def test_checks_against_reference_sql(spark, request, root_name):
    root = request.getfixturevalue(root_name)
    assert_same(q.latest_event_job(spark, root), root, q.LATEST_EVENT_SQL)
    assert_same(q.earliest_event_job(spark, root), root, q.EARLIEST_EVENT_SQL)
    assert_same(q.check_required_job(spark, root), root, q.CHECK_REQUIRED_SQL)
    assert_same(q.check_primary_keys_job(spark, root), root, q.CHECK_PRIMARY_KEYS_SQL)
    assert_same(q.check_foreign_keys_job(spark, root), root, q.CHECK_FOREIGN_KEYS_SQL)
    assert_same(q.validate_stored_tables_job(spark, root), root, q.VALIDATE_STORED_TABLES_SQL)


def test_validation_lists_every_check(spark, sf001):
    report = q.validate_stored_tables_job(spark, sf001).collect()
    checks = {(r.table_name, r.check) for r in report}
    assert len(checks) == len(report)
    assert ("collection", "required:name_length") in checks
    assert ("nft_events", "foreign_key:nft_events->nft") in checks
    assert all(r.failing_rows >= 0 for r in report)


@pytest.mark.parametrize("root_name", ["sf001", "odd"])
def test_dedupe_first_matches_row_by_row(spark, request, root_name):
    root = request.getfixturevalue(root_name)
    pages = read_table(spark, root, "landed_pages")
    got = {(r.token_id, r.contract_address): (r.fetched_at, r.page_no, r.pos)
           for r in q.dedupe_first_tokens(pages).collect()}
    rows = src_nfts(pages).rows.collect()
    want = {}
    for r in sorted(rows, key=lambda r: (r.fetched_at, r.page_no, r.pos)):
        key = (r.token_id, r.contract_address)
        if None not in key and key not in want:
            want[key] = (r.fetched_at, r.page_no, r.pos)
    assert got == want


def test_dedupe_first_golden(spark):
    # Made-up rows: one key landed three times, one with a NULL key part.
    t = dt.datetime(2024, 1, 1)
    df = spark.createDataFrame(
        [("1", "c", "late", t + dt.timedelta(seconds=5), 1, 0), ("1", "c", "first", t, 2, 3),
         ("1", "c", "second", t, 2, 4), (None, "c", "dropped", t, 1, 0)],
        "token_id string, contract_address string, name string, fetched_at timestamp, page_no int, pos int")
    out = q.dedupe_first(df, ["token_id", "contract_address"]).collect()
    assert [(r.token_id, r.name, r.pos) for r in out] == [("1", "first", 3)]
