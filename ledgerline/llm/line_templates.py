"""Boilerplate lines, found as templates that recur across documents.

Lines are parsed down a tree of fixed depth, as log lines are: by their number of words, then
by their leading words. A leaf that lines of many different texts reach may hold boilerplate.
In such leaves words are counted at each place over the whole corpus: a word that many lines
have there is fixed, the others stand in a variable field. A line's template is its leaf with
its fixed words, and a template that different texts share often enough is boilerplate. The
first line of each stays, so no text is lost altogether; the others are dropped.

Only lines of frequent leaves are taken apart into words. Only texts that may lose lines are
shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import bytetext, filters
from ledgerline.llm.skew import with_facts
from ledgerline.session import saved
from ledgerline.tables import read_table

#: Words from the start of a line that lead to its leaf.
LEADING = 2
#: Different texts that make a leaf frequent and a template boilerplate, and lines that make a word fixed.
DOCUMENTS = 10
#: The share of a template's words that must be fixed, those with digits aside.
FIXED = 2 / 3

DIGIT = np.zeros(256, bool)
DIGIT[0x30:0x3A] = True
ANY = bytetext.mix(np.zeros(1, np.uint64))[0]

LEAVES = "array<struct<line int, leaf long>>"
WORDS = "array<struct<line int, leaf long, words array<long>>>"


def parse(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
    """For each line with words: row, line number and leaf. For each word: its line here, its key, and whether it has no digit.

    A word's key stands for the word, its place and the line's leaf.
    """
    starts, ends, before = bytetext.spans(data, bounds, bytetext.NOT_SPACE)
    rows, hashes = bytetext.row_of(before), bytetext.span_hashes(data, starts, ends)
    if not len(starts):
        return rows, rows, hashes, rows, hashes, np.zeros(0, bool)
    digits = np.concatenate([[0], np.cumsum(DIGIT[data])])
    plain = digits[ends] == digits[starts]
    breaks = np.concatenate([[0], np.cumsum(data == 0x0A)])
    number = breaks[starts] - breaks[bounds[rows]]
    first = np.flatnonzero(np.concatenate([[True], (rows[1:] != rows[:-1]) | (number[1:] != number[:-1])]))
    sizes = np.diff(np.append(first, len(starts)))
    line = np.repeat(np.arange(len(first)), sizes)
    place = np.arange(len(starts)) - first[line]
    terms = bytetext.mix(np.where(plain, hashes, ANY) + place.astype(np.uint64) * ANY)
    leaf = bytetext.mix(np.add.reduceat(np.where(place < LEADING, terms, np.uint64(0)), first) + sizes.astype(np.uint64))
    return rows[first], number[first], leaf, line, bytetext.mix(terms + leaf[line]), plain


def leaves(text: Column) -> Column:
    """The leaf of each line that has words."""
    @F.arrow_udf(LEAVES)
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            parts = [pa.nulls(0, pa.list_(pa.struct([("line", pa.int32()), ("leaf", pa.int64())])))]
            for first, end, data, bounds in bytetext.pieces(texts):
                rows, number, leaf, *_ = parse(data, bounds)
                parts.append(_listed(rows, end - first, line=pa.array(number, pa.int32()), leaf=pa.array(leaf.view(np.int64))))
            yield pa.concat_arrays(parts)
    return find(text)


def words_of_lines(text: Column, frequent: np.ndarray) -> Column:
    """The keys of the words without digits, for each line whose leaf may be in the filter ``frequent``."""
    @F.arrow_udf(WORDS)
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        passes = filters.opened(frequent)
        for texts in batches:
            parts = [pa.nulls(0, pa.list_(pa.struct([("line", pa.int32()), ("leaf", pa.int64()), ("words", pa.list_(pa.int64()))])))]
            for first, end, data, bounds in bytetext.pieces(texts):
                rows, number, leaf, line, keys, plain = parse(data, bounds)
                wanted = passes[filters.places(leaf)]
                of = plain & wanted[line] if len(line) else plain
                words = bytetext.lists(keys[of].view(np.int64), np.bincount(line[of], minlength=len(leaf))[wanted], pa.int64())
                parts.append(_listed(rows[wanted], end - first, line=pa.array(number[wanted], pa.int32()), leaf=pa.array(leaf[wanted].view(np.int64)), words=words))
            yield pa.concat_arrays(parts)
    return find(text)


def _listed(rows: np.ndarray, count: int, **columns: pa.Array) -> pa.Array:
    """Structs in order of row, as one list for each row."""
    offsets = np.concatenate([[0], np.cumsum(np.bincount(rows, minlength=count))]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), bytetext.columns(**columns))


def recurring_lines(docs: DataFrame, text: str = "text", documents: int = DOCUMENTS) -> DataFrame:
    """The lines to drop: ``row`` (a hash of the text) and ``line``, from 0."""
    row = F.xxhash64(docs[text]).alias("row")
    parsed = saved(docs.select(row, F.inline(leaves(docs[text]))), "line-leaves")
    frequent = parsed.groupBy("leaf").agg(F.count_distinct("row").alias("texts")).where(F.col("texts") >= documents)
    passes = filters.filter_of(frequent.select(F.col("leaf").alias("key")))
    # Copies of a text have the same lines, which count once.
    lines = saved(docs.select(row, F.inline(words_of_lines(docs[text], passes))).dropDuplicates(["row", "line"]), "frequent-lines")

    words = lines.select("row", "line", "leaf", F.size("words").alias("size"), F.explode("words").alias("word"))
    often = saved(words.groupBy("word").agg(F.count("*").alias("lines")).where(F.col("lines") >= documents), "fixed-words")
    fixed = with_facts(words, often, "word", "lines").where(F.col("lines").isNotNull())
    shapes = fixed.groupBy("row", "line", "leaf", "size").agg(F.bit_xor("word").alias("words"), F.count("*").alias("fixed"))
    templates = saved(shapes.where(F.col("fixed") >= FIXED * F.col("size") - 1e-9).select("row", "line", F.xxhash64("leaf", "size", "words", "fixed").alias("template")), "line-templates")
    shared = saved(templates.groupBy("template").agg(F.count("*").alias("lines"), F.count_distinct("row").alias("texts"), F.min(F.struct("row", "line")).alias("first"))
                   .where(F.col("texts") >= documents), "recurring-templates")
    return with_facts(templates, shared, "template", "lines").where(F.struct("row", "line") != F.col("first")).select("row", "line")


def drop_recurring_lines(docs: DataFrame, text: str = "text", documents: int = DOCUMENTS) -> DataFrame:
    """The documents without lines whose template ``documents`` different texts share.

    The columns are those of ``docs`` and ``dropped_lines``, the numbers of the lines taken
    out, from 0 (it replaces a column of that name). The other lines stay as they were.
    NULL stays NULL; lines without words, or with digits in all of them, always stay. Equal
    texts count once and are treated alike, repeated rows among them; a text is known by a
    64-bit hash.
    """
    columns = [c for c in docs.columns if c != "dropped_lines"]
    row = F.xxhash64(docs[text]).alias("row")
    lost = saved(recurring_lines(docs, text, documents).groupBy("row").agg(F.sort_array(F.collect_set("line")).alias("dropped")), "dropped-lines")
    copies = docs.select(row).groupBy("row").agg(F.count("*").alias("copies"))
    dropped = saved(lost.join(copies, "row"), "dropped-lines")

    # Only texts that may lose lines are joined; the others stay where they are.
    changed = filters.maybe_in(F.col("row"), filters.filter_of(dropped.select(F.col("row").alias("key"))))
    own = docs.select(row, F.struct(*[docs[c] for c in columns]).alias("own")).withColumn("changed", changed)
    # Shuffled at every size: the lists of a large corpus are too many to broadcast.
    joined = with_facts(own.where("changed"), dropped.hint("merge"), "row", "copies").select("own", "dropped")
    both = joined.unionByName(own.where("not changed").select("own", F.lit(None).cast("array<int>").alias("dropped")))
    body = F.col("own")[text]
    kept = F.array_join(F.filter(F.split(body, "\n"), lambda x, i: ~F.array_contains("dropped", i)), "\n")
    return both.select(*[F.when(F.col("dropped").isNull(), body).otherwise(kept).alias(c) if c == text else F.col("own")[c].alias(c) for c in columns],
                       F.coalesce("dropped", F.array().cast("array<int>")).alias("dropped_lines"))


def documents_without_boilerplate(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its text without recurring lines, and the numbers of the lines dropped."""
    return drop_recurring_lines(read_table(spark, root, "documents").select("doc_id", "text"))
