"""Joins by key that stay even when one key holds a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm import filters
from ledgerline.session import saved

#: A key is hot if it holds more than one in so many rows, so there are fewer hot keys than this.
HOT_SHARE = 1000


def with_facts(rows: DataFrame, facts: DataFrame, key: str, rows_of_key: str) -> DataFrame:
    """Rows with the facts about their key: a left join on ``key``.

    ``facts`` has one row per key; its column ``rows_of_key`` counts the key's rows. Hot
    keys number fewer than ``HOT_SHARE`` whatever the data, so their facts are broadcast
    and their rows stay where they are; the others are shuffled. Both inputs are read
    twice and should be stored tables. Rows without a key get NULL facts.
    """
    total = facts.agg(F.sum(rows_of_key)).first()[0] or 0
    is_hot = F.col(rows_of_key) * HOT_SHARE > F.lit(total)
    hot, others = F.broadcast(facts.where(is_hot)), facts.where(~is_hot)
    return rows.join(hot, key).unionByName(rows.join(hot.select(key), key, "left_anti").join(others, key, "left"))


def with_row_numbers(docs: DataFrame) -> DataFrame:
    """Each row as the struct ``document`` with its own ``row`` number, in a stored table so that the numbers stay."""
    return saved(docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("document"), F.monotonically_increasing_id().alias("row")), "numbered-documents")


def without_rows(numbered: DataFrame, going: DataFrame) -> DataFrame:
    """The documents of ``with_row_numbers`` but for those whose ``row`` is in ``going``. Only rows that may go are shuffled."""
    going = saved(going.select("row"), "going-rows")
    may_go = numbered.withColumn("may_go", filters.maybe_in(F.col("row"), filters.filter_of(going.select(F.col("row").alias("key")))))
    left = may_go.where("may_go").join(going, "row", "left_anti")
    return left.select("document").unionByName(may_go.where("not may_go").select("document")).select("document.*")
