"""Near-duplicate documents by min-hashing with darts.

A text is a set of five-word shingles. All weigh the same, however often they are repeated,
so marks measure the same likeness as the shingles themselves. Every shingle owns a strip of the plane as wide as its weight, in which a hash of
the shingle throws the same darts for every text. Each dart belongs to one of ``MARKS``
coordinates and has a rank; a text's mark at a coordinate is the dart of least rank among
its strips. Two texts agree at a coordinate as often as their weights overlap. A text needs
only the darts of its lowest ranks, so sketching costs little more than reading it.

Bands of marks are joined to find candidates: first each row with the one before it in its
band, then with all that are not yet in its class. Where a band holds many rows, as texts on
one template do, only those are paired whose rarest shingles allow them to be similar. Marks
decide clear cases, the shingles of both texts decide the others, and linked texts form
classes. Exact copies stand for one text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType

from ledgerline.llm import bytetext, filters
from ledgerline.llm.groups import components, joined, neighbours
from ledgerline.llm.skew import with_facts, with_row_numbers, without_rows
from ledgerline.session import saved
from ledgerline.tables import read_table

SHINGLE = 5
SIMILARITY = 0.8
MARKS = 256
#: Marks in a band. Of pairs at the least similarity, 99.7 % share one of the 32 bands.
BAND = 8
#: Rows of a band that are paired all with all; rare shingles tell the pairs of larger bands.
CROWD = 33
#: Shares of equal marks, four standard deviations off, from which a pair is clear.
CLEAR = (0.7, 0.9)

#: Darts that give each coordinate one with near certainty; a text that lacks some throws more.
DARTS = MARKS * np.log(MARKS) + 2 * MARKS
LEVELS = 14


def _poisson(mean: float) -> np.ndarray:
    """The cumulative chances of 0, 1, 2, ... darts in a cell."""
    k = np.arange(1, int(mean + 12 * np.sqrt(mean) + 20))
    return np.cumsum(np.exp(np.concatenate([[0], np.cumsum(np.log(mean / k))]) - mean))


#: Ranks are cut into cells from 0 to 1, 1 to 2, 2 to 4, 4 to 8, ...
CELLS = [(0.0, 1.0), *[(2.0**k, 2.0**k) for k in range(LEVELS - 1)]]
CHANCES = [_poisson(width) for _, width in CELLS]


def shingles(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of each distinct shingle; a shorter text is one shingle."""
    starts, ends, before = bytetext.spans(data, bounds, bytetext.NOT_SPACE)
    hashes, counts = bytetext.span_hashes(data, starts, ends, bytetext.FOLDED), np.diff(before)
    rows, found = [], []
    of_word = bytetext.row_of(before)
    for size in range(1, SHINGLE + 1):
        if len(hashes) < size:
            break
        within = of_word[:len(of_word) - size + 1] == of_word[size - 1:]
        if size < SHINGLE:
            within &= counts[of_word[:len(within)]] == size
        rows.append(of_word[:len(within)][within])
        found.append(bytetext.gram_hashes(hashes, size)[within])
    row, hash = (np.concatenate(rows), np.concatenate(found)) if rows else (np.zeros(0, np.int64), np.zeros(0, np.uint64))
    order = np.lexsort((hash, row))
    row, hash = row[order], hash[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (hash[1:] != hash[:-1])
    return row[new], hash[new]


def marks(row: np.ndarray, hash: np.ndarray, weight: np.ndarray, rows: int) -> np.ndarray:
    """The marks of each row, as 24-bit numbers; rows without shingles have none, written as -1."""
    least = np.full(rows * MARKS, np.iinfo(np.int64).max)
    total = np.bincount(row, weight, rows)
    # Cells that a row needs: enough for its darts, then one more for as long as a mark is missing.
    need = np.where(total > 0, np.ceil(np.log2(np.maximum(1, DARTS / np.maximum(total, 1e-9)))) + 1, 0).astype(int)
    for level in range(LEVELS):
        if level:
            lacking = (least.reshape(rows, MARKS) == np.iinfo(np.int64).max).any(1) & (total > 0)
            need = np.where(lacking, np.maximum(need, level + 1), need)
        active = need[row] > level
        if not active.any():
            break
        low, width = CELLS[level]
        r, h, w = row[active], hash[active], weight[active]
        strips = np.ceil(w).astype(int)
        of = np.repeat(np.arange(len(r)), strips)
        strip = np.arange(len(of)) - np.repeat(np.cumsum(strips) - strips, strips)
        cell = bytetext.mix(h[of] + (strip * LEVELS + level).astype(np.uint64) * np.uint64(0xD1342543DE82EF95))
        darts = np.searchsorted(CHANCES[level], (cell >> np.uint64(11)).astype(float) / 2**53)
        thrown = np.repeat(np.arange(len(of)), darts)
        number = np.arange(len(thrown)) - np.repeat(np.cumsum(darts) - darts, darts)
        dart = bytetext.mix(cell[thrown] + number.astype(np.uint64))
        inside = strip[thrown] + ((dart >> np.uint64(8)) & np.uint64(0xFFFF)).astype(float) / 2**16 < w[of[thrown]]
        dart, thrown = dart[inside], thrown[inside]
        rank = low + width * ((dart >> np.uint64(24)) & np.uint64(0xFFFFFFFF)).astype(float) / 2**32
        key = (rank * 2**25).astype(np.int64) << 24 | (bytetext.mix(dart) >> np.uint64(40)).astype(np.int64)
        np.minimum.at(least, r[of[thrown]] * MARKS + (dart & np.uint64(MARKS - 1)).astype(np.int64), key)
    return np.where(least == np.iinfo(np.int64).max, -1, least & 0xFFFFFF).reshape(rows, MARKS)


def sketched(text: Column) -> Column:
    """The bands of each text, and its marks cut to a byte each; texts without words have neither."""
    @F.arrow_udf("bands array<long>, marks binary")
    def sketch(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            parts = [pa.nulls(0, pa.struct([("bands", pa.list_(pa.int64())), ("marks", pa.binary())]))]
            for first, end, data, bounds in bytetext.pieces(texts):
                row, hash = shingles(data, bounds)
                found = marks(row, hash, np.ones(len(hash)), end - first)
                some = np.bincount(row, minlength=end - first) > 0
                bands = np.zeros((end - first, MARKS // BAND), np.uint64)
                for k in range(BAND):
                    bands = bytetext.mix(bands + found[:, k::BAND].astype(np.uint64))
                bands = bytetext.mix(bands + np.arange(MARKS // BAND, dtype=np.uint64))
                short = found.astype(np.uint8)
                parts.append(bytetext.columns(bands=bytetext.lists(bands[some].ravel().view(np.int64), some * (MARKS // BAND), pa.int64()),
                                              marks=pa.array([x.tobytes() if ok else None for x, ok in zip(short, some)], pa.binary())))
            yield pa.concat_arrays(parts)
    return sketch(text)


@F.arrow_udf(DoubleType())
def equal_marks(a: pa.Array, b: pa.Array) -> pa.Array:
    """The share of equal marks."""
    x, y = (np.frombuffer(b"".join(c.to_pylist()), np.uint8).reshape(-1, MARKS) for c in (a, b))
    return pa.array((x == y).mean(1))


@F.arrow_udf(DoubleType())
def overlap(a: pa.Array, b: pa.Array) -> pa.Array:
    """The share of two texts' distinct shingles that both have."""
    out = []
    for x, y in zip(a, b, strict=True):
        both = pa.array([x.as_py(), y.as_py()], pa.large_string())
        _, _, data, bounds = next(bytetext.pieces(both, 1 << 62))
        row, hash = shingles(data, bounds)
        total = len(np.unique(hash))
        out.append((len(hash) - total) / total if total else 0.0)
    return pa.array(out, pa.float64())


@F.arrow_udf(ArrayType(LongType()))
def distinct_shingles(texts: pa.Array) -> pa.Array:
    """The hashes of each text's distinct shingles."""
    parts = [pa.nulls(0, pa.list_(pa.int64()))]
    for first, end, data, bounds in bytetext.pieces(texts):
        row, hash = shingles(data, bounds)
        parts.append(bytetext.lists(hash.view(np.int64), np.bincount(row, minlength=end - first), pa.int64()))
    return pa.concat_arrays(parts)


def texts_of(wanted: DataFrame, docs: DataFrame, text: str) -> DataFrame:
    """The ``text`` of each ``key`` that is wanted."""
    own = docs.select(F.md5(docs[text]).alias("key"), docs[text].alias("text"))
    own = own.where(filters.maybe_in(F.xxhash64("key"), filters.filter_of(wanted.select(F.xxhash64("key").alias("key")))))
    return saved(own.groupBy("key").agg(F.first("text").alias("text")).join(wanted, "key"), "compared-texts")


def sharing_rare_shingles(rows: DataFrame, docs: DataFrame, text: str, similarity: float) -> DataFrame:
    """All pairs (``a``, ``b``) of ``rows`` with unlike ``label`` that may be similar, and few others.

    Each text's shingles are put in one order, the rarest first. What two texts share comes
    at or after the first shingle they share, so a similar pair has that one early in both.
    """
    sets = saved(texts_of(rows.select(F.col("text_key").alias("key")).distinct(), docs, text).join(rows.withColumnRenamed("text_key", "key"), "key")
                 .select("row", "label", distinct_shingles("text").alias("shingles")), "shingle-sets")
    own = sets.select("row", "label", F.size("shingles").alias("size"), F.explode("shingles").alias("shingle"))
    often = saved(own.groupBy("shingle").agg(F.count("*").alias("rows"), (F.min("label") < F.max("label")).alias("mixed")), "shingle-rows")
    order = Window.partitionBy("row").orderBy("rows", "shingle")
    placed = with_facts(own, often, "shingle", "rows").withColumn("left", F.col("size") + 1 - F.row_number().over(order))
    early = saved(placed.where(F.col("mixed") & (F.col("left") >= similarity * F.col("size") - 1e-6)).select("shingle", "row", "label", "size", "left"), "rare-shingles")
    # The shared part of two similar texts, as a share of both their sizes.
    least = similarity / (1 + similarity)
    a, b = early.where(F.col("left") >= 2 * least * F.col("size") - 1e-6).alias("a"), early.alias("b")
    pairs = a.join(b, (F.col("a.shingle") == F.col("b.shingle")) & (F.col("a.label") != F.col("b.label"))
                   & (F.struct("a.size", "a.row") < F.struct("b.size", "b.row"))
                   & (F.least("a.left", "b.left") >= least * (F.col("a.size") + F.col("b.size")) - 1e-6))
    return pairs.select(F.least("a.row", "b.row").alias("a"), F.greatest("a.row", "b.row").alias("b")).distinct()


def similar(pairs: DataFrame, rows: DataFrame, docs: DataFrame, text: str, similarity: float) -> DataFrame:
    """The pairs (``a``, ``b``) of row numbers whose texts are similar enough."""
    of = lambda side: rows.select(F.col("row").alias(side), F.col("marks").alias(f"{side}_marks"), F.col("text_key").alias(f"{side}_key"))
    likely = saved(pairs.join(of("a"), "a").join(of("b"), "b").withColumn("equal", equal_marks("a_marks", "b_marks"))
                   .where(F.col("equal") >= CLEAR[0] - SIMILARITY + similarity).select("a", "b", "a_key", "b_key", "equal"), "likely-pairs")
    clear = F.col("equal") >= CLEAR[1] - SIMILARITY + similarity
    unsure = likely.where(~clear)
    wanted = unsure.select(F.col("a_key").alias("key")).unionByName(unsure.select(F.col("b_key").alias("key"))).distinct()
    known = texts_of(wanted, docs, text)
    of = lambda side: known.select(F.col("key").alias(f"{side}_key"), F.col("text").alias(f"{side}_text"))
    sure = unsure.join(of("a"), "a_key").join(of("b"), "b_key").where(overlap("a_text", "b_text") >= similarity)
    return saved(likely.where(clear).select("a", "b").unionByName(sure.select("a", "b")), "similar-pairs")


def near_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """One row per document: its ``id``, ``class_id``, the class's ``members``, and whether it is the one to keep.

    Texts are linked if they are equal, or if at least ``similarity`` of their distinct
    five-word shingles are common to both; linked texts form a class, named after its least
    id. Case does not count. Texts without words are alike only if equal, and NULL is like
    nothing. Repeated rows are copies of each other.
    """
    own = docs.select(docs[id].alias("id"), docs[text].alias("text"), F.monotonically_increasing_id().alias("row"))
    return _classes(own, similarity).select(F.col("id").alias(id), "class_id", "members", "keep")


def _classes(docs: DataFrame, similarity: float) -> DataFrame:
    """The classes of documents given as ``id``, ``text`` and the number of the ``row``."""
    text = "text"
    key = F.coalesce(F.md5(docs[text]), F.concat(F.lit("row "), docs["row"]))
    rows = saved(docs.select("id", "row", key.alias("text_key"), sketched(docs[text]).alias("s"))
                 .select("id", "row", "text_key", "s.*"), "sketches")
    texts = saved(rows.groupBy("text_key").agg(F.min("row").alias("row"), F.count("*").alias("copies")), "distinct-texts")
    bands = saved(rows.join(texts.select("row"), "row").select(F.explode("bands").alias("key"), "row"), "bands")
    near = saved(neighbours(bands, 1), "band-pairs")
    # Every row that shares a band is in a pair with the one before or after it.
    sharing = saved(near.select(F.col("a_key").alias("key"), F.col("a").alias("row")).unionByName(near.select(F.col("a_key").alias("key"), F.col("b").alias("row"))).distinct(), "shared-bands")
    tested = near.select("a", "b").distinct()
    labels = components(similar(tested, rows, docs, text, similarity))
    tagged = saved(sharing.join(labels, "row", "left").select("key", "row", F.coalesce("label", "row").alias("label")), "labelled-bands")
    sizes = saved(tagged.groupBy("key").agg(F.count("*").alias("rows"), (F.min("label") < F.max("label")).alias("mixed")), "band-sizes")
    mixed = saved(with_facts(tagged, sizes, "key", "rows").where("mixed").select("key", "row", "label", "rows"), "mixed-bands")
    crowded = saved(mixed.where(F.col("rows") > CROWD).select("row", "label").distinct().join(rows.select("row", "text_key"), "row"), "crowded-rows")
    within = neighbours(mixed.where(F.col("rows") <= CROWD), CROWD - 1).select("a", "b")
    apart = saved(within.unionByName(sharing_rare_shingles(crowded, docs, text, similarity)).distinct().join(tested, ["a", "b"], "left_anti"), "pairs-apart")
    labels = joined(labels, similar(apart, rows, docs, text, similarity))

    facts = saved(texts.join(labels, "row", "left").select("text_key", "copies", F.coalesce("label", "row").alias("label")), "text-classes")
    labelled = saved(with_facts(rows.select("id", "row", "text_key"), facts, "text_key", "copies").select("id", "row", "label"), "classes")
    classes = saved(labelled.groupBy("label").agg(F.count("*").alias("members"), F.min(F.struct("id", "row")).alias("first")), "classes")
    return with_facts(labelled, classes, "label", "members").select(
        "row", "id", F.col("first.id").alias("class_id"), "members", (F.col("row") == F.col("first.row")).alias("keep"))


def keep_one(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents with one row left of each class, with their columns as they were.

    Rows are told apart by their place in the table, so rows that share an id, or have none,
    are judged each for itself. Of repeated rows one stays. NULL texts are like nothing and stay.
    """
    numbered = with_row_numbers(docs)
    own = numbered.select(F.col(f"document.{id}").alias("id"), F.col(f"document.{text}").alias("text"), "row")
    return without_rows(numbered, _classes(own, SIMILARITY).where("not keep"))


def near_duplicate_classes(spark: SparkSession, root: str) -> DataFrame:
    """Per document: the class of near-duplicates it belongs to and whether it stays for its class."""
    return near_duplicates(read_table(spark, root, "documents"))
