"""Game tags and as-of blocks against row-by-row models, with long lists and odd rows."""

import datetime as dt

from ledgerline.operators import joins


def tags(spark, slugs, games):
    rows = joins.join_game_tag(spark.createDataFrame([(s,) for s in slugs], "collection_slug string"),
                               spark.createDataFrame(games, "priority int, game_id string, game_name string")).collect()
    assert len(rows) == len(set(slugs))
    return {r.collection_slug: (r.game_id, r.game_name) for r in rows}


def expected(slugs, games):
    out = {}
    for slug in slugs:
        match = [g for g in sorted(games) if slug is not None and g[1] in slug]
        out[slug] = match[0][1:] if match else ("", "")
    return out


def test_more_than_ten_thousand_games(spark):
    games = [(k, f"game{k}", f"Name {k}") for k in range(12_000)]
    slugs = ["my-game7", "game11999-land", "game12", "GAME12", "none", "", "x" * 300, "game1game0", None]
    assert tags(spark, slugs, games) == expected(slugs, games)


def test_empty_game_id_and_no_games(spark):
    games = [(1, "farm", "Farm"), (2, "", "Any"), (3, "town", "Town")]
    slugs = ["farmstead", "town", "", "é"]
    assert tags(spark, slugs, games) == expected(slugs, games)
    assert tags(spark, slugs, []) == expected(slugs, [])


def test_largest_block_when_times_run_backwards(spark):
    at = lambda hour, minute: dt.datetime(2024, 1, 1, hour, minute)
    blocks = [(10, at(1, 0)), (12, at(1, 5)), (11, at(1, 10)), (9, at(3, 0)), (20, at(4, 0))]
    probes = [at(0, 59), at(1, 7), at(1, 30), at(2, 0), at(3, 30), at(5, 0)]
    found = joins.block_asof(spark.createDataFrame([(p,) for p in probes], "probe_time timestamp"),
                             spark.createDataFrame([("eth-mainnet", n, t) for n, t in blocks], "chain string, block_number long, block_time timestamp"))
    got = {r.probe_time: r.block_number for r in found.collect()}
    assert got == {p: max((n for n, t in blocks if t <= p), default=None) for p in probes}
