"""Cursor chains: the position of every page of a paged feed, found by pointer doubling.

A crawl follows a feed one page at a time: page 1 is requested without a cursor,
and each response names the cursor of the next page. Landed pages carry the cursor
they were requested with and the cursor they returned, so the crawl order can be
rebuilt without re-walking it page by page: each round joins a table of jumps with
itself (a jump of 2^k pages becomes one of 2^(k+1)) and extends the known prefix of
every feed by the same length. A chain of L pages takes about 2 * log2(L) joins over
page-level rows (never token or event rows), and every feed is walked at once.
Lineage is cut after each round, so the plan stays small and a lost executor only
repeats the current round.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.session import cut_lineage

START = ""


def chain_positions(nodes: DataFrame, feed: Sequence[str], budget: int | None = None) -> DataFrame:
    """``(feed..., node, page)`` for every page reachable from its feed's start.

    ``nodes`` holds one row per page: the feed columns, ``node`` (request cursor, ''
    for the start page) and ``next`` (returned cursor, NULL at the end), unique per
    (feed, node). ``page`` is the 1-based position in the chain; with a ``budget``
    only pages 1..budget are returned. A page met twice (a cycle) keeps its first
    position.
    """
    feed = list(feed)
    key = feed + ["node"]
    if budget is not None and budget < 1:
        raise ValueError("the page budget must be at least 1")
    if budget is None:
        longest = nodes.groupBy(*feed).count().agg(F.max("count")).first()[0] or 1
        budget_rounds = max(1, math.ceil(math.log2(max(longest, 1))))
    else:
        budget_rounds = max(0, math.ceil(math.log2(budget)))

    targets = nodes.select(*feed, F.col("node").alias("to"))
    jumps = (nodes.where(F.col("next").isNotNull())
             .select(*feed, "node", F.col("next").alias("to"))
             .join(targets, feed + ["to"], "left_semi"))
    known = nodes.where(F.col("node") == START).select(*key, F.lit(1).alias("page"))
    step = 1
    for round_no in range(budget_rounds):
        moved = (known.join(jumps, key)
                 .select(*feed, F.col("to").alias("node"), (F.col("page") + step).alias("page")))
        if budget is not None:
            moved = moved.where(F.col("page") <= budget)
        known = cut_lineage(known.unionByName(moved).groupBy(*key).agg(F.min("page").alias("page")))
        if round_no + 1 < budget_rounds:
            nxt = jumps.select(*feed, F.col("node").alias("to"), F.col("to").alias("to2"))
            jumps = cut_lineage(jumps.join(nxt, feed + ["to"])
                                .select(*feed, "node", F.col("to2").alias("to")))
        step *= 2
    return known
