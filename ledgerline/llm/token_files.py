"""Token ids of a corpus in files, packed in blocks with patched frame of reference.

The ids of all documents form one long sequence in order of document id. A folder holds

* ``ids``: Parquet files in that order with a row per document: its id, ``start`` (ids before it in
  its file's part), ``n_tokens``, ``packed`` (its blocks) and ``blocks`` (where each block starts
  in ``packed``);
* ``parts``: how many ids come before each part.

A block holds ``BLOCK`` ids, the last one of a document what is left. Its bytes are the least
id (4 bytes), a width in bits and the number of exceptions (a byte each), then each id's
distance from the least one in so many bits, lowest bit first. The width is that of the
distance at the share ``SHARE``, so a few rare ids don't widen a block: larger distances are
exceptions, listed at the end by place (a byte each) and distance (4 bytes each). Numbers are
little-endian.

Each task sorts, encodes and packs one part of the documents and adds up the starts in it, so
nothing is counted in one place but a row per part.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType

from ledgerline.llm import bytetext
from ledgerline.llm.tokens import gather
from ledgerline.session import fresh_dir
from ledgerline.tables import read_table

VOCABULARY = "word_bpe_49k.json"
#: The id after each document.
END = 1
BLOCK, SHARE = 128, 0.9
HEAD = 6
#: Distinct words that a worker remembers; it starts afresh beyond that.
REMEMBERED = 2_000_000
#: Ids that are unpacked together, if no document has more.
TOGETHER = 500_000


class Encoder:
    """Encodes texts word by word, each distinct word once.

    For vocabularies that drop white space: no token or rule then looks across it. What is
    known lies in flat arrays: the words' hashes in order, and where each one's ids are.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.forget()

    def forget(self) -> None:
        self.words = np.zeros(0, np.uint64)
        self.places, self.sizes = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.array([END], np.uint32)

    def learn(self, hashes: np.ndarray, words: list[str]) -> None:
        """Adds new words, given in order of their hashes."""
        found = [x.ids for x in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        sizes = np.array([len(x) for x in found], np.int64)
        at = np.searchsorted(self.words, hashes)
        self.words = np.insert(self.words, at, hashes)
        self.places = np.insert(self.places, at, len(self.ids) + np.cumsum(sizes) - sizes)
        self.sizes = np.insert(self.sizes, at, sizes)
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(found), np.uint32, sizes.sum())])

    def encode(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of some texts in one array, each text's with END after them, and their number per text."""
        starts, ends, before = bytetext.spans(data, bounds, bytetext.NOT_SPACE)
        distinct, sample, inverse = np.unique(bytetext.span_hashes(data, starts, ends), return_index=True, return_inverse=True)
        if len(self.words) > REMEMBERED:
            self.forget()
        new = np.searchsorted(self.words, distinct, "right") == np.searchsorted(self.words, distinct)
        if new.any():
            raw = data.tobytes()
            self.learn(distinct[new], [raw[a:b].decode() for a, b in zip(starts[sample[new]].tolist(), ends[sample[new]].tolist(), strict=True)])
        at = np.searchsorted(self.words, distinct)
        # The end id is one more word, after the last of each text.
        order = np.insert(inverse, before[1:], len(distinct))
        sizes = np.append(self.sizes[at], 1)[order]
        after = np.cumsum(sizes)[before[1:] + np.arange(len(before) - 1)]
        return gather(self.ids, np.append(self.places[at], 0)[order], sizes), np.diff(after, prepend=0)


@cache
def encoder_of(path: str) -> Encoder:
    """One encoder for each Python worker, which keeps what it has learnt from one task to the next."""
    return Encoder(path)


def _lengths(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of blocks of each document, and the number of ids of each block."""
    blocks = -(-counts // BLOCK)
    lengths = np.full(blocks.sum(), BLOCK)
    some = counts > 0
    lengths[np.cumsum(blocks)[some] - 1] = (counts[some] - 1) % BLOCK + 1
    return blocks, lengths


def pack(ids: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of all blocks of some documents, where each block starts, and each document's number of blocks."""
    blocks, lengths = _lengths(counts)
    if not len(ids):
        return np.zeros(0, np.uint8), np.zeros(0, np.int64), blocks
    valid = np.arange(BLOCK) < lengths[:, None]
    low = np.minimum.reduceat(ids, np.cumsum(lengths) - lengths)
    far = np.full(valid.shape, np.iinfo(np.int64).max)
    far[valid] = ids.astype(np.int64) - np.repeat(low, lengths)
    usual = np.sort(far, axis=1)[np.arange(len(far)), ((lengths - 1) * SHARE).astype(int)]
    width = np.frexp(usual.astype(float))[1].astype(np.int64)
    outside = valid & (far >> width[:, None] > 0)
    exceptions, inside = outside.sum(1), (lengths * width + 7) // 8
    sizes = HEAD + inside + 5 * exceptions
    starts = np.cumsum(sizes) - sizes
    out = np.zeros(sizes.sum(), np.uint8)
    out[starts[:, None] + np.arange(4)] = low.astype("<u4").view(np.uint8).reshape(-1, 4)
    out[starts + 4], out[starts + 5] = width, exceptions
    for w in np.unique(width[width > 0]).tolist():
        of = np.flatnonzero(width == w)
        bits = (np.where(valid[of], far[of], 0)[:, :, None] >> np.arange(w) & 1).astype(np.uint8)
        packed = np.packbits(bits.reshape(len(of), -1), axis=1, bitorder="little")
        used = np.arange(packed.shape[1]) < inside[of, None]
        out[(starts[of, None] + HEAD + np.arange(packed.shape[1]))[used]] = packed[used]
    block, place = np.nonzero(outside)
    nth = np.arange(len(block)) - np.repeat(np.cumsum(exceptions) - exceptions, exceptions)
    at = (starts + HEAD + inside)[block]
    out[at + nth] = place
    out[(at + exceptions[block] + 4 * nth)[:, None] + np.arange(4)] = far[block, place].astype("<u4").view(np.uint8).reshape(-1, 4)
    return out, starts, blocks


def unpack(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The ids of the blocks that start at some places and hold so many ids each."""
    head = data[starts[:, None] + np.arange(HEAD)] if len(starts) else np.zeros((0, HEAD), np.uint8)
    low = head[:, :4].copy().view("<u4").astype(np.int64).ravel()
    width, exceptions = head[:, 4].astype(np.int64), head[:, 5].astype(np.int64)
    inside = (lengths * width + 7) // 8
    far = np.zeros((len(starts), BLOCK), np.int64)
    for w in np.unique(width[width > 0]).tolist():
        of = np.flatnonzero(width == w)
        place = starts[of, None] + HEAD + np.arange(BLOCK * w // 8)
        bits = np.unpackbits(data[np.minimum(place, len(data) - 1)], axis=1, bitorder="little")
        far[of] = bits.reshape(len(of), BLOCK, w) @ (1 << np.arange(w))
    block = np.repeat(np.arange(len(starts)), exceptions)
    nth = np.arange(len(block)) - np.repeat(np.cumsum(exceptions) - exceptions, exceptions)
    at = (starts + HEAD + inside)[block]
    listed = data[(at + exceptions[block] + 4 * nth)[:, None] + np.arange(4)]
    far[block, data[at + nth]] = listed.copy().view("<u4").ravel()
    return (far + low[:, None])[np.arange(BLOCK) < lengths[:, None]].astype(np.uint32)


def packed_rows(texts: pa.Array, encoder: Encoder) -> Iterator[tuple[int, int, np.ndarray, pa.Array, pa.Array]]:
    """First and end row of some texts, their numbers of ids, their packed bytes and where their blocks start."""
    for first, end, data, bounds in bytetext.pieces(texts):
        ids, counts = encoder.encode(data, bounds)
        packed, starts, blocks = pack(ids, counts)
        own = np.cumsum(blocks) - blocks  # every text has a block, as it has an end id
        ends = np.append(starts[own[1:]], len(packed))
        yield (first, end, counts, pa.array([packed[a:b].tobytes() for a, b in zip(starts[own], ends, strict=True)], pa.binary()),
               bytetext.lists((starts - np.repeat(starts[own], blocks)).astype(np.int32), blocks, pa.int32()))


def write_token_files(docs: DataFrame, folder: str, vocabulary: str, id: str = "doc_id", text: str = "text") -> None:
    """Encodes the documents and writes their ids to a new ``folder``, in ascending order of ``id``.

    NULL ids come first; documents with one id stand in any order that repeats. NULL and empty
    texts have only the end id. Special tokens are found in texts but not added to them.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, before = encoder_of(vocabulary), 0
        for batch in batches:
            for first, end, counts, packed, blocks in packed_rows(batch.column(1), encoder):
                after = before + np.cumsum(counts)
                yield pa.RecordBatch.from_arrays([batch.column(0)[first:end], pa.array(after - counts), pa.array(counts), packed, blocks],
                                                 names=["id", "start", "n_tokens", "packed", "blocks"])
                before = int(after[-1])

    order = [F.col("id"), F.xxhash64("text")]
    rows = docs.select(docs[id].alias("id"), docs[text].alias("text")).repartitionByRange(*order).sortWithinPartitions(*order)
    kind = docs.schema[id].dataType.simpleString()
    placed = rows.mapInArrow(encode, f"id {kind}, start long, n_tokens long, packed binary, blocks array<int>").select(F.spark_partition_id().alias("part"), "*")
    placed.write.parquet(f"{folder}/ids")
    spark = docs.sparkSession
    parts = spark.read.parquet(f"{folder}/ids").groupBy("part").agg(F.sum("n_tokens").alias("ids"))
    before = F.coalesce(F.sum("ids").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts.select("part", before.alias("before")).write.parquet(f"{folder}/parts")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of a folder: ``id``, ``start`` in the whole sequence, ``n_tokens``, ``packed`` and ``blocks``."""
    parts = spark.read.parquet(f"{folder}/parts")
    return spark.read.parquet(f"{folder}/ids").join(parts, "part").select("id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "packed", "blocks")


def _unpacked(packed: pa.Array, blocks: pa.Array, counts: np.ndarray) -> Iterator[np.ndarray]:
    """The ids of each document, unpacked for some documents at a time."""
    at = 0
    while at < len(packed):
        end = max(at + 1, int(np.searchsorted(np.cumsum(counts[at:]), TOGETHER, "right")) + at)
        some, starts = packed[at:end].cast(pa.large_binary()), blocks[at:end]
        places = np.frombuffer(some.buffers()[1], np.int64)[some.offset:some.offset + len(some) + 1]
        number, lengths = _lengths(counts[at:end])
        ids = unpack(np.frombuffer(some.buffers()[2], np.uint8), starts.flatten().to_numpy() + np.repeat(places[:-1], number), lengths)
        yield from np.split(ids, np.cumsum(counts[at:end])[:-1])
        at = end


@F.arrow_udf(ArrayType(IntegerType()))
def token_ids(packed: pa.Array, blocks: pa.Array, n_tokens: pa.Array) -> pa.Array:
    """The ids of each document."""
    counts = n_tokens.to_numpy()
    return bytetext.lists(np.concatenate([np.zeros(0, np.uint32), *_unpacked(packed, blocks, counts)]).astype(np.int32), counts, pa.int32())


@F.arrow_udf(LongType())
def ids_crc32(packed: pa.Array, blocks: pa.Array, n_tokens: pa.Array) -> pa.Array:
    """The checksum of each document's ids as little-endian unsigned 32-bit integers."""
    return pa.array([zlib.crc32(x.astype("<u4").tobytes()) for x in _unpacked(packed, blocks, n_tokens.to_numpy())], pa.int64())


def tokens_between(spark: SparkSession, folder: str, first: int, end: int) -> DataFrame:
    """The stretch of the whole sequence from ``first`` up to ``end``: a row per document in it, with ``start`` and ``ids``.

    Only the blocks that the stretch touches are unpacked.
    """
    @F.arrow_udf("start long, ids array<int>")
    def cut(start: pa.Array, packed: pa.Array, blocks: pa.Array, n_tokens: pa.Array) -> pa.Array:
        places, lists = [], []
        for s, data, at, n in zip(start.to_pylist(), packed, blocks, n_tokens.to_pylist(), strict=True):
            low, high = max(first - s, 0), min(end - s, n)
            some = slice(low // BLOCK, -(-high // BLOCK))
            ids = unpack(np.frombuffer(data.as_buffer(), np.uint8), at.values.to_numpy().astype(np.int64)[some], _lengths(np.array([n]))[1][some])
            places.append(s + low)
            lists.append(ids[low % BLOCK:low % BLOCK + high - low].astype(np.int32))
        return bytetext.columns(start=pa.array(places, pa.int64()), ids=pa.array(lists, pa.list_(pa.int32())))

    rows = read_token_files(spark, folder).where((F.col("start") < end) & (F.col("start") + F.col("n_tokens") > first))
    return rows.select("id", cut("start", "packed", "blocks", "n_tokens").alias("c")).select("id", "c.*")


def document_token_files(spark: SparkSession, root: str) -> DataFrame:
    """Writes the documents' token ids to files, and lists what the files hold per document."""
    folder = fresh_dir(spark, "token-files")
    write_token_files(read_table(spark, root, "documents"), folder, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    return read_token_files(spark, folder).select(F.col("id").alias("doc_id"), "start", "n_tokens", ids_crc32("packed", "blocks", "n_tokens").alias("ids_crc32"))
