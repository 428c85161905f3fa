"""Benchmark passages inside documents, found by winnowed fingerprints.

Two texts share a passage if they share a window of ``WINDOW`` words (a shorter benchmark
item is one window of its own length). Winnowing keeps, for each window, only the least
hash of the word groups in it: a shared window has the same least hash on both sides, so
no shared passage is missed, while few windows of other texts agree.

Documents are read once. A filter of fixed size holds the benchmark's fingerprints and
goes to every task, so the broadcast does not grow with the benchmark; a fuller filter
only lets more windows through to the join. Windows that pass are joined with the
benchmark's on fingerprint and whole-window hash, then merged into the words they cover.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import bytetext, filters
from ledgerline.llm.skew import with_facts, with_row_numbers, without_rows
from ledgerline.session import saved
from ledgerline.tables import read_table

WINDOW = 10

WINDOWS = "array<struct<start int, words int, print long, window long>>"


def windows(hashes: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The fingerprint and the hash of each window of so many words."""
    group = (words + 1) // 2
    groups, span = bytetext.gram_hashes(hashes, group), words - group + 1
    least = groups[:len(groups) - span + 1].copy()
    for k in range(1, span):
        np.minimum(least, groups[k:len(groups) - span + 1 + k], out=least)
    return least, bytetext.gram_hashes(hashes, words)


def _row_windows(texts: pa.Array, lengths: list[int], passes: np.ndarray | None, whole: int | None) -> pa.Array:
    """The windows of each text, those of ``lengths`` words that pass the filter.

    With ``whole``, a text of fewer words is one window instead.
    """
    parts = [pa.nulls(0, pa.struct([("n_words", pa.int64()), ("found", pa.list_(FOUND))]))]
    for first, end, data, bounds in bytetext.pieces(texts):
        starts, ends, before = bytetext.spans(data, bounds, bytetext.LETTERS)
        hashes, rows, counts = bytetext.span_hashes(data, starts, ends, bytetext.FOLDED), bytetext.row_of(before), np.diff(before)
        found = []
        for words in (lengths if whole is None else sorted({min(whole, int(n)) for n in counts if n})):
            if len(hashes) < words:
                continue
            prints, of_window = windows(hashes, words)
            fits = rows[:len(prints)] == rows[words - 1:]
            if whole is not None and words < whole:
                fits &= counts[rows[:len(prints)]] == words
            if passes is not None:
                fits &= passes[filters.places(prints)]
            at = np.flatnonzero(fits)
            found.append((rows[at], at - before[rows[at]], np.full(len(at), words), prints[at].view(np.int64), of_window[at].view(np.int64)))
        row, start, words, prints, of_window = map(np.concatenate, zip(*found)) if found else [np.zeros(0, np.int64)] * 5
        order = np.argsort(row, kind="stable")
        flat = pa.StructArray.from_arrays([pa.array(x[order], t.type) for x, t in zip((start, words, prints, of_window), FOUND)], fields=list(FOUND))
        offsets = np.concatenate([[0], np.cumsum(np.bincount(row, minlength=end - first))]).astype(np.int32)
        parts.append(bytetext.columns(n_words=pa.array(counts, pa.int64()), found=pa.ListArray.from_arrays(pa.array(offsets), flat)))
    return pa.concat_arrays(parts)


FOUND = pa.struct([("start", pa.int32()), ("words", pa.int32()), ("print", pa.int64()), ("window", pa.int64())])


def _windows_of(text: Column, lengths: list[int], passes: np.ndarray | None = None, whole: int | None = None) -> Column:
    @F.arrow_udf(f"n_words long, found {WINDOWS}")
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = None if passes is None else filters.opened(passes)
        for texts in batches:
            yield _row_windows(texts, lengths, table, whole)
    return find(text)


def find_contamination(docs: DataFrame, benchmark: DataFrame, id: str = "doc_id", text: str = "text", item: str = "item_id",
                       item_text: str = "text", window: int = WINDOW) -> DataFrame:
    """One row per document: its ``id``, ``n_words``, ``hits`` and ``items``.

    ``hits`` are the stretches of words (``start`` and ``end``, in order and apart) that lie
    in a benchmark window; ``items`` are the ids of the items concerned, as sorted text.
    Words are digits, ASCII letters in either case, and all of non-ASCII text. NULL has no
    words; repeated rows stay; items without an id count as hits but are not listed.
    """
    items = saved(benchmark.select(benchmark[item].cast("string").alias("item"), _windows_of(benchmark[item_text], [], whole=window).alias("w"))
                  .select("item", F.inline("w.found")), "benchmark-windows")
    lengths = [r[0] for r in items.select("words").distinct().collect()]  # at most ``window`` numbers
    rows = saved(docs.select(docs[id].alias("id"), F.monotonically_increasing_id().alias("row"), _windows_of(docs[text], lengths, filters.filter_of(items.select(F.col("print").alias("key")))).alias("w"))
                 .select("id", "row", "w.*"), "document-windows")
    key = F.xxhash64("words", "print", "window").alias("key")
    found = rows.select("row", F.inline("found")).select("row", "start", "words", key)
    copies = found.groupBy("key").agg(F.count("*").alias("copies"))
    known = saved(items.groupBy(key).agg(F.collect_set("item").alias("items")).join(copies, "key"), "shared-windows")
    shared = with_facts(found, known, "key", "copies").where(F.col("copies").isNotNull())
    merged = shared.groupBy("row").agg(F.sort_array(F.collect_set(F.struct("start", (F.col("start") + F.col("words")).alias("end")))).alias("hits"),
                                       F.collect_set("items").alias("items"))
    merged = merged.select("row", _joined(F.col("hits")).alias("hits"), F.array_sort(F.array_distinct(F.flatten("items"))).alias("items"))
    none = F.array().cast("array<struct<start int, end int>>")
    return rows.select("id", "row", "n_words").join(merged, "row", "left").select(
        F.col("id").alias(id), "n_words", F.coalesce("hits", none).alias("hits"), F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """The documents without a benchmark passage, with their columns as they were.

    Rows are told apart by their place in the table: each stays or goes for its own text, whatever
    its id. NULL and empty texts stay.
    """
    numbered = with_row_numbers(docs)
    own = numbered.select("row", F.col(f"document.{text}").alias("text"))
    return without_rows(numbered, find_contamination(own, benchmark, "row").where(F.size("hits") > 0))


def _joined(hits: Column) -> Column:
    """Sorted stretches with those that touch or overlap made one."""
    def add(done: Column, x: Column) -> Column:
        last = F.element_at(done, -1)
        grown = F.struct(last["start"].alias("start"), F.greatest(last["end"], x["end"]).alias("end"))
        touches = (F.size(done) > 0) & (F.try_element_at(done, F.lit(-1))["end"] >= x["start"])
        return F.when(touches, F.concat(F.slice(done, 1, F.size(done) - 1), F.array(grown))).otherwise(F.concat(done, F.array(x)))
    return F.aggregate(hits, F.array().cast("array<struct<start int, end int>>"), add)


def contamination_report(spark: SparkSession, root: str) -> DataFrame:
    """Per document: how many of its words lie in benchmark passages, and of which items."""
    found = find_contamination(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    n_hit = F.aggregate("hits", F.lit(0), lambda n, x: n + x["end"] - x["start"]).cast("long")
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))
