"""Ranks at arrival: right where the arrivals are ranked in many stretches, and with light plans."""

from __future__ import annotations

from conftest import assert_same

from ledgerline.operators import leaderboards


def test_ranks_across_stretches(spark, sf01, monkeypatch):
    monkeypatch.setattr(leaderboards, "STRETCH", 50)
    assert_same(leaderboards.snapshot_ranks_job(spark, sf01), sf01, leaderboards.SNAPSHOT_RANKS_SQL)


def test_only_snapshots_are_shuffled(spark, sf001):
    """Few shuffles, and none of the rows that a snapshot has for each board and bit."""
    plan = leaderboards.snapshot_ranks_job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") <= 10
    assert not [line for line in plan.splitlines() if "Exchange " in line and "_node" in line]
