"""Rollups of the snapshot feed: any cut into parts gives the reference result, and old state goes."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import assert_same
from ledgerline.streaming import feed_rollups
from ledgerline.tables import read_table


def in_parts(spark, feed, folder, cuts):
    """Lands the feed part by part, cut at some of its receipt times, with a restart after each."""
    rollups = feed_rollups.feed_rollup_tables(spark, folder)
    bounds = [None, *cuts, None]
    for low, high in zip(bounds, bounds[1:]):
        part = feed.where((F.lit(low is None) | (F.col("received_at") > low)) & (F.lit(high is None) | (F.col("received_at") <= high)))
        part.write.mode("append").parquet(f"{folder}/landing")
        report = feed_rollups.maintain_feed_rollups(spark, f"{folder}/landing", feed.schema, rollups, f"{folder}/checkpoint")
    return rollups, report


@pytest.mark.parametrize("parts", [1, 4])
def test_rollups_do_not_depend_on_the_parts(spark, sf001, tmp_path, parts):
    feed = read_table(spark, sf001, "snapshot_feed")
    times = sorted(r[0] for r in feed.select("received_at").distinct().collect())
    rollups, _ = in_parts(spark, feed, str(tmp_path), [times[len(times) * k // parts] for k in range(1, parts)])
    assert_same(rollups.read(), sf001, feed_rollups.FEED_ROLLUPS_SQL)
    late = feed.where(F.col("received_at") > F.col("event_timestamp") + F.expr("interval 48 hours"))
    assert late.count() == spark.read.parquet(rollups.late).count() > 0


def test_limit_repeats_and_state(spark, tmp_path):
    # Made-up snapshots: ten days of one collection, each sent twice, and rows at and past the limit.
    start = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    hour = dt.timedelta(hours=1)
    rows = [("c", start + k * hour, start + k * hour + wait * hour, None, 1.0 + k, None, 2.0, 3.0, k, 5) for k in range(240) for wait in (0, 24)]
    rows += [("d", start, start + 48 * hour, "eth", 1.0, 1.0, 1.0, 1.0, 1, 1), ("d", start, start + 48 * hour + dt.timedelta(microseconds=1), "eth", 9.0, 1.0, 1.0, 1.0, 1, 1)]
    feed = spark.createDataFrame(rows, "collection_slug string, event_timestamp timestamp, received_at timestamp, floor_price_currency string, sales double, "
                                 "volume double, floor_price double, average_price double, daily_uaw bigint, total_wallets bigint")
    rollups, report = in_parts(spark, feed, str(tmp_path), [start + k * hour for k in (48, 100, 150, 200, 262)])
    found = {(r.grain, r.collection_slug): r for r in rollups.read().where("grain = 'month'").collect()}
    assert found["month", "c"].sales == 1 + 239 / 2 and found["month", "c"].volume is None and found["month", "c"].uaw == 239 / 2
    assert found["month", "d"].sales == 1.0
    assert rollups.read().where("grain = 'hour'").count() == 241
    assert spark.read.parquet(rollups.late).count() == 1
    assert all(0 < s["numRowsTotal"] < 80 for s in report["stateOperators"]), report["stateOperators"]


def test_untouched_shards_stay_and_replays_change_nothing(spark, tmp_path):
    # Made-up snapshots of two months; the second batch only touches the later one.
    rollups = feed_rollups.feed_rollup_tables(spark, str(tmp_path))
    at = lambda month: dt.datetime(2024, month, 3, 5, tzinfo=dt.timezone.utc)
    sums = lambda month, n: spark.createDataFrame([(at(month), "c", None, at(month), *[(float(n), n)] * 6)], feed_rollups.SUMS_DDL)
    feed_rollups.update_feed_rollups(sums(1, 2), rollups)
    first = rollups.tables["day"].layout()
    for _ in range(2):
        feed_rollups.update_feed_rollups(sums(2, 4), rollups)
    later = rollups.tables["day"].layout()
    assert len(later) == 2 and first.items() < later.items()
    assert sorted((r.grain, r.bucket.month, r.sales) for r in rollups.read().collect()) == [(g, m, 1.0) for g in ("day", "hour", "month") for m in (1, 2)]
