"""Players, market statistics and token rarity against reference SQL and plain models."""

import json
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from conftest import assert_same
from ledgerline.operators import activity, market, rarity, wallets
from ledgerline.tables import read_table


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("job, sql", [(activity.game_activity_job, activity.GAME_ACTIVITY_SQL), (activity.game_retention_job, activity.GAME_RETENTION_SQL),
                                      (market.build_market_stats_job, market.MARKET_STATS_SQL), (wallets.token_balances_job, wallets.TOKEN_BALANCES_SQL),
                                      (wallets.wallet_profit_job, wallets.WALLET_PROFIT_SQL)])
def test_jobs_equal_reference_sql(spark, request, folder, job, sql):
    root = request.getfixturevalue(folder)
    assert_same(job(spark, root), root, sql)


def test_unpriced_events_are_reported(spark, odd):
    found = market.market_stats(read_table(spark, odd, "nft_events"))
    reasons = Counter(r.reason for r in found.rejects.collect())
    assert reasons.keys() == {"no currency", "price or decimals are no plain number"}
    traded = read_table(spark, odd, "nft_events").where("event_type in ('sale', 'listing')").distinct().count()
    assert found.rows.agg({"sales": "sum"}).first()[0] + sum(reasons.values()) <= traded


def model(tokens):
    """Scores and ranks with exact fractions, each trait cut after six decimals."""
    held = defaultdict(dict)
    for slug, contract, token, pairs in tokens:
        held[slug][contract, token] = set(pairs)
    for slug, own in held.items():
        share = Counter(p for pairs in own.values() for p in pairs)
        scores = {k: sum(Fraction(len(own) * 10**6 // share[p], 10**6) for p in pairs) for k, pairs in own.items()}
        for key, score in scores.items():
            yield slug, *key, len(own[key]), float(score), 1 + sum(x > score for x in scores.values())


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_rarity_equals_the_model(spark, request, folder):
    root = request.getfixturevalue(folder)
    rows = read_table(spark, root, "nft").select("collection_slug", "contract_address", "token_id", "traits").distinct().collect()
    tokens = [(r[0], r[1], r[2], [(t["trait_type"], str(t["value"])) for t in json.loads(r[3] or "[]") if t.get("value") is not None]) for r in rows]
    assert sorted(map(tuple, rarity.token_rarity_job(spark, root).collect())) == sorted(model(tokens))


def test_odd_traits(spark):
    # Made-up traits: numbers as written, quotes and backslashes, entries that are no traits, and an array inside a JSON string.
    own = [
        ('[{"trait_type": "a", "value": 5}, {"trait_type": "a", "value": "5"}]', {("a", "5")}),
        ('[{"trait_type": "a", "value": 5.10}, {"trait_type": 1e3, "value": true}]', {("a", "5.10"), ("1e3", "true")}),
        (r'[{"trait_type": "q\"1\\", "value": "x: 7, \\"}]', {('q"1\\', "x: 7, \\")}),
        ('[{"trait_type": "a"}, {"trait_type": "b", "value": null}, {"trait_type": "c", "value": [1]}, {"trait_type": {}, "value": 1}, 5, null, "x"]', set()),
        (json.dumps(json.dumps([{"trait_type": "a", "value": -7}])), {("a", "-7")}),
        ('{"trait_type": "a", "value": 5}', set()), ("[{", set()), ("", set()), (None, set()), ("[]", set()),
    ]
    got = spark.createDataFrame([(t,) for t, _ in own], "traits string").select(rarity.token_traits(F.col("traits")).alias("t")).collect()
    assert [set(map(tuple, r.t or [])) for r in got] == [want for _, want in own]


def test_one_collection_with_most_tokens(spark):
    tokens = [("big" if k % 10 else "small", "c", str(k), [("kind", str(k % 7)), ("level", str(k % 300))][: k % 3]) for k in range(6000)]
    rows = [(*t[:3], json.dumps([{"trait_type": a, "value": b} for a, b in t[3]])) for t in tokens]
    got = rarity.token_rarity(spark.createDataFrame(rows + rows[:50], "collection_slug string, contract_address string, token_id string, traits string"))
    assert sorted(map(tuple, got.collect())) == sorted(model(tokens))
