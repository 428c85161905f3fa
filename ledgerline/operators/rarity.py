"""Rarity of tokens within their collection, from how many other tokens share each trait.

A trait held by f of a collection's N tokens is worth N / f, cut after six decimals. Worths are
added up as whole millionths, so the order of traits and of rows cannot change a score. One
collection can hold most tokens: ranks come from places in ranges of score that many tasks
sort, and counts are aggregated before they are joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.ordered import numbered
from ledgerline.session import saved
from ledgerline.tables import read_table

MILLION = 1_000_000
TOKEN = ["contract_address", "token_id"]
TRAIT = ["collection_slug", "trait_type", "value"]

#: Characters that JSON text never holds as such; they stand for parts of it for a while.
MARK, BACKSLASH, QUOTE = "\x01", "\x02", "\x03"


def numbers_quoted(text: Column) -> Column:
    """JSON text with every number made a string, so that it is read as it was written."""
    plain = F.replace(F.replace(text, F.lit("\\\\"), F.lit(BACKSLASH)), F.lit('\\"'), F.lit(QUOTE))
    marked = F.regexp_replace(plain, '("[^"]*+")|(-?[0-9][0-9.eE+-]*+)', f"$1{MARK}$2{MARK}")
    quoted = F.replace(F.replace(marked, F.lit(MARK * 2), F.lit("")), F.lit(MARK), F.lit('"'))
    return F.replace(F.replace(quoted, F.lit(QUOTE), F.lit('\\"')), F.lit(BACKSLASH), F.lit("\\\\"))


def _scalar(entry: Column, key: str) -> Column:
    """A field's text; NULL if it is absent, null, an object or an array."""
    kind = F.schema_of_variant(F.try_variant_get(entry, f"$.{key}", "variant"))
    return F.when(kind.isin("STRING", "BOOLEAN"), F.try_variant_get(entry, f"$.{key}", "string"))


def token_traits(traits: Column) -> Column:
    """The distinct pairs of trait type and value of a token, both as text.

    ``traits`` is a JSON array of objects, or a JSON string that holds one. Anything else has no traits.
    """
    outer = F.try_parse_json(traits)
    text = F.when(F.schema_of_variant(outer) == "STRING", F.try_variant_get(outer, "$", "string")).when(outer.isNotNull(), traits)
    entries = F.try_variant_get(F.try_parse_json(F.when(F.try_parse_json(text).isNotNull(), numbers_quoted(text))), "$", "array<variant>")
    pairs = F.transform(entries, lambda e: F.struct(_scalar(e, "trait_type").alias("trait_type"), _scalar(e, "value").alias("value")))
    return F.array_distinct(F.filter(pairs, lambda p: p["trait_type"].isNotNull() & p["value"].isNotNull()))


def token_rarity(tokens: DataFrame) -> DataFrame:
    """Each token's ``trait_count``, ``score`` and ``rarity_rank`` in its collection, rarest first.

    Equal scores share a rank. Tokens are told apart by contract and id; repeats count once.
    """
    own = saved(tokens.select("collection_slug", *TOKEN, token_traits(F.col("traits")).alias("pairs")).dropDuplicates(TOKEN), "token-traits")
    sizes = own.groupBy("collection_slug").agg(F.count("*").alias("tokens"))
    held = own.select("collection_slug", *TOKEN, F.inline("pairs"))
    worth = (held.groupBy(*TRAIT).agg(F.count("*").alias("holders")).join(sizes, "collection_slug")
             .select(*TRAIT, F.expr(f"tokens * {MILLION} div holders").alias("worth")))
    scores = held.join(worth, TRAIT).groupBy(*TOKEN).agg(F.sum("worth").alias("points"))
    scored = saved(own.join(scores, TOKEN, "left").select("collection_slug", *TOKEN, F.coalesce(F.size("pairs"), F.lit(0)).alias("trait_count"),
                                                          (-F.coalesce("points", F.lit(0))).alias("behind")), "token-scores")
    placed = saved(numbered(scored, ["collection_slug"], ["behind", *TOKEN]).drop("members"), "token-places")
    ranks = placed.groupBy("collection_slug", "behind").agg((F.min("place") + 1).cast("int").alias("rarity_rank"))
    return placed.join(ranks, ["collection_slug", "behind"]).select(
        "collection_slug", *TOKEN, "trait_count", (-F.col("behind") / F.lit(float(MILLION))).alias("score"), "rarity_rank")


def token_rarity_job(spark: SparkSession, root: str) -> DataFrame:
    return token_rarity(read_table(spark, root, "nft"))
