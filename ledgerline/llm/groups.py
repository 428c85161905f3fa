"""Pairs of rows that share a key, and groups of linked rows, without all pairs of a key.

Rows with one key are put in order and each is paired with the few before it, so a key
with n rows gives a multiple of n pairs, and no row has more than a bounded number of
partners. Keys are dealt out by ranges of key and order: a hot key spreads over as many
tasks as its rows need.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.skew import with_facts
from ledgerline.session import saved


def neighbours(rows: DataFrame, reach: int) -> DataFrame:
    """Pairs (``a``, ``b``) that share a ``key``, ``a_key``, and stand at most ``reach`` apart in order.

    ``rows`` holds whole numbers: ``key``, ``row`` and maybe ``label``. Within a key rows
    stand in order of ``row``. Rows with one label are not paired; without labels, only
    equal rows are not. Should be a stored table, as it is read twice.
    """
    names = [c for c in ("key", "row", "label") if c in rows.columns]
    kinds = dict(rows.dtypes)
    schema = "border boolean, " + ", ".join(f"{side}_{c} {kinds[c]}" for side in "ab" for c in names)

    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def out(border: bool, a: list[np.ndarray], b: list[np.ndarray]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(np.full(len(a[0]), border)), *map(pa.array, a), *map(pa.array, b)],
                                              names=["border", *[f"{side}_{c}" for side in "ab" for c in names]])

        last, started = None, False
        for batch in batches:
            new = [batch.column(c).to_numpy(zero_copy_only=False) for c in names]
            if not len(new[0]):
                continue
            if not started:
                begun = [x[:reach][new[0][:reach] == new[0][0]] for x in new]
                yield out(True, begun, begun)
                started = True
            kept = 0 if last is None else len(last[0])
            both = new if last is None else [np.concatenate(x) for x in zip(last, new, strict=True)]
            for k in range(1, reach + 1):
                first = max(kept, k)  # pairs among the kept rows are out already
                b = np.arange(first, len(both[0]))
                b = b[(both[0][b] == both[0][b - k]) & (both[-1][b] != both[-1][b - k])]
                if len(b):
                    yield out(False, [x[b - k] for x in both], [x[b] for x in both])
            last = [x[-reach:] for x in both]
        if last is not None:
            going_on = [x[last[0] == last[0][-1]] for x in last]
            yield out(True, going_on, going_on)

    order = ["key", "row"]
    found = saved(rows.select(*names).repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(pair, schema), "neighbours")
    # A key that goes on in the next task: the rows on both sides of each border meet here.
    border = found.where("border").select(*[F.col(f"a_{c}").alias(c) for c in names]).distinct()
    across = border.repartition("key").sortWithinPartitions(*order).mapInArrow(pair, schema)
    pairs = found.where("not border").unionByName(across.where("not border"))
    return pairs.select(F.col("a_row").alias("a"), F.col("b_row").alias("b"), "a_key")


def components(links: DataFrame) -> DataFrame:
    """Each linked ``row`` with its ``label``, the least row that links lead to.

    ``links`` has columns ``a`` and ``b``. Each round takes the least label among a row's
    partners and then that label's own label, until no partner has a lesser one.
    """
    both = saved(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "links")
    labels = saved(both.groupBy(F.col("a").alias("row")).agg(F.least(F.first("a"), F.min("b")).alias("label")), "labels")
    while True:
        near = both.join(labels.withColumnRenamed("row", "b"), "b").groupBy(F.col("a").alias("row")).agg(F.min("label").alias("near"))
        spread = saved(labels.join(near, "row").select("row", F.col("label").alias("old"), F.least("label", "near").alias("label")), "labels")
        if spread.where("old <> label").isEmpty():
            return spread.select("row", "label")
        members = spread.groupBy("label").agg(F.count("*").alias("members"))
        further = saved(members.join(spread.select(F.col("row").alias("label"), F.col("label").alias("next")), "label"), "labels")
        labels = saved(with_facts(spread, further, "label", "members").select("row", F.coalesce("next", "label").alias("label")), "labels")


def joined(labels: DataFrame, links: DataFrame) -> DataFrame:
    """The labels of ``components`` after more ``links``, found among the classes that these connect.

    A row without a label so far is a class of its own.
    """
    of = lambda side: labels.select(F.col("row").alias(side), F.col("label").alias(f"{side}_label"))
    between = links.join(of("a"), "a", "left").join(of("b"), "b", "left").select(F.coalesce("a_label", "a").alias("a"), F.coalesce("b_label", "b").alias("b"))
    classes = components(between)
    into = classes.select(F.col("row").alias("label"), F.col("label").alias("into"))
    moved = labels.join(into, "label", "left").select("row", F.coalesce("into", "label").alias("label"))
    return saved(moved.unionByName(classes.join(labels, "row", "left_anti")), "labels")
