"""Rollups, leaderboards, snapshot assembly and lookups against reference SQL run by DuckDB."""

from __future__ import annotations

import pytest
from conftest import assert_same

from ledgerline.operators import joins, leaderboards, rollups

CASES = [
    (rollups.rollup_hourly_job, rollups.ROLLUP_HOURLY_SQL),
    (rollups.rollup_daily_job, rollups.ROLLUP_DAILY_SQL),
    (rollups.rollup_monthly_job, rollups.ROLLUP_MONTHLY_SQL),
    (leaderboards.leaderboard_latest_job, leaderboards.LEADERBOARD_LATEST_SQL),
    (leaderboards.leaderboard_rank_job, leaderboards.LEADERBOARD_RANK_SQL),
    (leaderboards.snapshot_ranks_job, leaderboards.SNAPSHOT_RANKS_SQL),
    (leaderboards.build_collection_snapshots_job, leaderboards.BUILD_COLLECTION_SNAPSHOTS_SQL),
    (joins.join_game_tag_job, joins.JOIN_GAME_TAG_SQL),
    (joins.join_block_asof_job, joins.JOIN_BLOCK_ASOF_SQL),
]


@pytest.mark.parametrize("root_name", ["sf001", "sf01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_against_reference_sql(spark, request, root_name, job, sql):
    root = request.getfixturevalue(root_name)
    assert_same(job(spark, root), root, sql)
