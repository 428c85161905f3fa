"""Order-based building blocks that stay balanced when one key is very hot.

A plain ``Window.partitionBy(key).orderBy(...)`` sends every row of a key to one
task. Token and collection keys here are heavily skewed (one contract can hold a
large share of all events), so the helpers below split each key into time buckets,
work inside ``(key, bucket)`` partitions, and carry what crosses a bucket boundary
through a small per-bucket summary table. Results are exact; the bucket only
decides how the work is spread.

``count_ahead`` answers "how many values sort ahead of mine, among those present now"
(dynamic rank) without pairing rows: each value's code is split into its bits and the
comparison becomes a running sum per (bit level, shared prefix).
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.session import saved

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_WEEK = 7 * 24 * MICROS_PER_HOUR


def time_bucket(ts: Column | str, micros: int = MICROS_PER_HOUR) -> Column:
    """Integer bucket of a timestamp (hours by default), independent of the session zone."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_micros(col) / F.lit(micros)).cast("long")


def null_safe_on(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> Column:
    cond = None
    for c in cols:
        term = left[c].eqNullSafe(right[c])
        cond = term if cond is None else cond & term
    return cond


def order_struct(order: Sequence[tuple[str, bool]]) -> Column:
    """A struct whose natural ordering equals the given ascending order.

    ``order`` is a list of (column, nulls_last). Each column is preceded by its
    NULL flag so that struct comparison puts NULLs where asked.
    """
    parts = []
    for i, (name, nulls_last) in enumerate(order):
        flag = F.col(name).isNull() if nulls_last else F.col(name).isNotNull()
        parts.append(flag.alias(f"n{i}"))
        parts.append(F.col(name).alias(f"v{i}"))
    return F.struct(*parts)


def order_columns(order: Sequence[tuple[str, bool]]) -> list[Column]:
    return [F.col(c).asc_nulls_last() if last else F.col(c).asc_nulls_first() for c, last in order]


def lead_within_key(df: DataFrame, keys: Sequence[str], order: Sequence[tuple[str, bool]],
                    values: Sequence[str], bucket: Column, prefix: str = "next_") -> DataFrame:
    """Add ``next_<v>`` = value of ``v`` on the following row of the same key.

    Rows are ordered by ``order`` (which must be a total order within a key and must
    agree with ``bucket``: a later bucket never holds an earlier row). ``has_next``
    tells a real NULL apart from "no following row". Keys must not be NULL: joined by plain
    equality, the rows stay partitioned as the window left them.
    """
    keys = list(keys)
    b = "_bucket"
    data = df.withColumn(b, bucket)
    w = Window.partitionBy(*keys, b).orderBy(*order_columns(order))
    inner = data.select(
        "*",
        F.lead(F.lit(True)).over(w).alias("_in_next"),
        *[F.lead(F.col(v)).over(w).alias(f"_in_{v}") for v in values],
    )
    firsts = data.groupBy(*keys, b).agg(
        F.min_by(F.struct(*[F.col(v).alias(v) for v in values]), order_struct(order)).alias("_first")
    )
    wb = Window.partitionBy(*keys).orderBy(b)
    carry = firsts.select(*keys, b, F.lead("_first").over(wb).alias("_carry"))
    joined = inner.join(carry, on=[inner[c] == carry[c] for c in [*keys, b]], how="left")
    out = joined.select(
        *[inner[c] for c in df.columns],
        (inner["_in_next"].isNotNull() | carry["_carry"].isNotNull()).alias("has_next"),
        *[
            F.when(inner["_in_next"].isNotNull(), inner[f"_in_{v}"])
            .otherwise(carry["_carry"][v]).alias(f"{prefix}{v}")
            for v in values
        ],
    )
    return out


def min_later_within_key(df: DataFrame, keys: Sequence[str], ts: str, value: str,
                         kind_first: str, bucket: Column, out: str) -> DataFrame:
    """For each row, the smallest ``value`` among rows of the same key with a strictly later ``ts``.

    ``kind_first`` is a boolean column that is true on rows that must not see rows
    of the same ``ts`` (they sort first among equal times when scanning backwards).
    Only non-NULL ``value`` counts. Rows with a NULL key see only their own bucket. So do those
    of a NULL bucket: give it to keys with few rows, which then need no summary.
    """
    keys = list(keys)
    b = "_bucket"
    data = df.withColumn(b, bucket)
    w = (Window.partitionBy(*keys, b)
         .orderBy(F.col(ts).desc(), F.col(kind_first).desc())
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    # Scanning backwards, rows flagged kind_first come first among equal times, so
    # their running minimum only sees strictly later rows (callers give flagged
    # rows a NULL value). Unflagged rows are inputs, not outputs.
    inner = data.select("*", F.min(F.col(value)).over(w).alias("_in_min"))
    per_bucket = data.where(F.col(b).isNotNull()).groupBy(*keys, b).agg(F.min(value).alias("_bmin"))
    wb = (Window.partitionBy(*keys).orderBy(F.col(b).desc())
          .rowsBetween(Window.unboundedPreceding, -1))
    carry = per_bucket.select(*keys, b, F.min("_bmin").over(wb).alias("_carry"))
    joined = inner.join(carry, on=[inner[c] == carry[c] for c in [*keys, b]], how="left")
    return joined.select(
        *[inner[c] for c in df.columns],
        F.least(inner["_in_min"], carry["_carry"]).alias(out),
    )


def bit_length_of(max_key: int) -> int:
    return max(1, int(max_key).bit_length())


def count_ahead(terms: DataFrame, group: Sequence[str], order: Column) -> DataFrame:
    """For each term that ``arrives``: how many others, present at its ``place``, sort after it in ``order``.

    A term is present from its ``place`` until before its ``next_place``, which counts only
    if it ``leaves``. Returns ``group``, ``place`` and ``ahead``; terms that certainly have
    none after them may be left out. Rows that are partitioned by part of ``group`` stay
    where they are, so a group must fit the disk of one task.

    Values become codes, dense within the group, and codes the leaves of a binary tree. One
    code is greater than another exactly if at some node it is on the upper side and the
    other on the lower. So at each node the present terms of the upper side are a running
    sum, which arrivals on the lower side read.
    """
    group = list(group)
    whole = Window.partitionBy(*group)
    coded = terms.withColumn("_code", F.dense_rank().over(whole.orderBy(order)) - 1)
    coded = coded.withColumn("_levels", F.length(F.bin(F.max("_code").over(whole))))
    changes = F.explode(F.array(F.struct(F.col("place").alias("at"), F.lit(1).alias("by"), F.col("arrives").alias("asks")),
                                F.struct(F.col("next_place").alias("at"), F.lit(-1).alias("by"), F.lit(False).alias("asks"))))
    steps = coded.select(*group, "_code", "_levels", "leaves", changes.alias("_c")).where((F.col("_c.by") == 1) | F.col("leaves"))
    steps = steps.select(*group, "_code", "_levels", "_c.*", F.explode(F.sequence(F.lit(0), F.col("_levels") - 1)).alias("_level"))
    upper = F.expr("shiftright(_code, _level) & 1") == 1
    node = F.expr("shiftright(_code + shiftleft(1, _levels), _level + 1)")
    steps = steps.where(upper | F.col("asks")).select(*group, node.alias("_node"), "at", F.when(upper, F.col("by")).alias("_by"))
    # Changes at the place of an arrival count for it: its own predecessor has left.
    so_far = Window.partitionBy(*group, "_node").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    read = steps.select(*group, "at", "_by", F.coalesce(F.sum("_by").over(so_far), F.lit(0)).alias("_sum")).where("_by is null")
    return read.groupBy(*group, F.col("at").alias("place")).agg(F.sum("_sum").alias("ahead"))


def count_greater(values: DataFrame, queries: DataFrame, group: Sequence[str], key: str,
                  weight: str, qid: Sequence[str], levels: int) -> DataFrame:
    """Static dominance count: per query, sum of weights of values with a larger key.

    Key(e) > key(q) exactly when, at the highest differing bit, e has 1 and q has 0. So the
    keys are summed per level and prefix above the bit. There is no order, so it is two
    aggregations and one equi-join: no window and no group-wide sort.
    """
    group = list(group)
    lvl = F.explode(F.sequence(F.lit(0), F.lit(levels - 1))).alias("_level")
    ev = values.select(*group, F.col(key).alias("_key"), F.col(weight).cast("long").alias("_w"), lvl)
    ev = (ev.where(F.expr("shiftright(_key, _level)").bitwiseAND(F.lit(1)) == 1)
          .groupBy(*group, "_level", F.expr("shiftright(_key, _level + 1)").alias("_prefix"))
          .agg(F.sum("_w").alias("_sum")))
    qs = queries.select(*group, *qid, F.col(key).alias("_key"), lvl)
    qs = (qs.where(F.expr("shiftright(_key, _level)").bitwiseAND(F.lit(1)) == 0)
          .withColumn("_prefix", F.expr("shiftright(_key, _level + 1)")))
    part = [*group, "_level", "_prefix"]
    joined = qs.join(ev, on=null_safe_on(qs, ev, part), how="inner")
    summed = joined.groupBy(*[qs[c] for c in group], *[qs[c] for c in qid]).agg(
        F.sum(ev["_sum"]).alias("ahead"))
    base = queries.select(*group, *qid)
    out = base.join(summed, on=null_safe_on(base, summed, group + list(qid)), how="left")
    return out.select(*[base[c] for c in group], *[base[c] for c in qid],
                      F.coalesce(summed["ahead"], F.lit(0)).alias("ahead"))


def numbered(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Adds each row's ``place`` within its key, from 0 in ascending ``order``, and the key's ``members``.

    Rows are dealt out by ranges of key and order, so a hot key spreads over many tasks. Only the
    count of each key in each task is carried further. NULLs come first and form a key of their
    own; rows equal in key and order get their places in any order. ``df`` is read more than once
    and should be cheap to read.
    """
    by = [*keys, *order]
    nth = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    placed = saved(df.repartitionByRange(*by).sortWithinPartitions(*by)
                   .select("*", F.spark_partition_id().alias("_task"), nth.alias("_nth")), "numbered-rows")
    runs = placed.groupBy(*keys, "_task").agg(F.min("_nth").alias("_first"), F.count("*").alias("_rows"))
    of_key = Window.partitionBy(*keys) if keys else Window.partitionBy(F.lit(0))
    before = F.coalesce(F.sum("_rows").over(of_key.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    runs = runs.select(*[F.col(c).alias(f"_run_{c}") for c in ("_task", *keys)], (before - F.col("_first")).alias("_shift"),
                       F.sum("_rows").over(of_key).alias("members"))
    same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"_run_{c}")) for c in keys], F.col("_task") == F.col("_run__task"))
    return placed.join(runs, same).select(*df.columns, (F.col("_nth") + F.col("_shift")).alias("place"), "members")
