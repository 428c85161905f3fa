"""Byte-level BPE encoding and decoding of whole texts.

The ``tokenizers`` library encodes each distinct word once per worker; the ids of a text
are then gathered from its words with numpy. A text may be cut before any white space
that follows a character other than white space, because no match of the split pattern
crosses such a place and none looks beyond it. Where the character before might be
white space outside ASCII, the text is left in one part.

Decoding reverses the byte table of the vocabulary. Ids can end inside a character, so
bytes are joined first and turned into text last.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import bytetext
from ledgerline.tables import read_table

VOCABULARY = "byte_bpe_50k.json"
#: Distinct words that a worker remembers; it starts afresh beyond that.
REMEMBERED = 400_000


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def byte_characters() -> dict[str, int]:
    """The printable character by which byte-level vocabularies write each byte."""
    plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


class Codec:
    """Encodes and decodes columns of texts with one vocabulary file."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.forget()
        table = byte_characters()
        pieces = self.tokenizer.get_vocab()
        spelled = [b""] * (max(pieces.values()) + 1)
        for piece, k in pieces.items():
            spelled[k] = bytes(table[c] for c in piece) if all(c in table for c in piece) else piece.encode()
        self.lengths = np.array([len(x) for x in spelled], np.int64)
        self.places = np.cumsum(self.lengths) - self.lengths
        self.spelled = np.frombuffer(b"".join(spelled), np.uint8)

    def forget(self) -> None:
        """Starts without known words. They are kept in arrays, as an object for each would take many times the memory."""
        self.keys, self.ids = np.zeros(0, np.uint64), np.zeros(0, np.uint32)
        self.starts, self.sizes = np.zeros(0, np.int64), np.zeros(0, np.int64)

    @staticmethod
    def parts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Where texts may be cut without a change of their ids; the rows' bounds are among these places."""
        cut = np.zeros(len(data) + 1, bool)
        if len(data) > 1:
            before, lead = data[:-1], np.concatenate([[0], data[:-2]])
            safe = (bytetext.NOT_SPACE[before] & (before < 0x80)) | ((before >= 0x80) & (lead >= 0xC3) & (lead < 0xE0))
            # Control characters 0x1C to 0x1F count as white space in some Unicode tables.
            safe &= (before < 0x1C) | (before > 0x1F)
            cut[1:-1] = bytetext.SPACE[data[1:]] & safe
        cut[bounds] = True
        return np.flatnonzero(cut)

    def encode(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of some rows in one array, and the number of ids of each row."""
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(bounds) - 1, np.int64)
        places = self.parts(data, bounds)
        starts, ends = places[:-1], places[1:]
        distinct, sample, inverse = np.unique(bytetext.span_hashes(data, starts, ends), return_index=True, return_inverse=True)
        if len(self.keys) > REMEMBERED:
            self.forget()
        at = np.searchsorted(self.keys, distinct)
        new = np.ones(len(distinct), bool)
        within = at < len(self.keys)
        new[within] = self.keys[at[within]] != distinct[within]
        if new.any():
            self.learn(distinct[new], data, starts[sample[new]], ends[sample[new]])
            at = np.searchsorted(self.keys, distinct)
        word = at[inverse]
        ids = gather(self.ids, self.starts[word], self.sizes[word])
        before = np.concatenate([[0], np.cumsum(self.sizes[word])])
        return ids, np.diff(before[np.searchsorted(starts, bounds)])

    def learn(self, keys: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        """Encodes new words, joined into long texts wherever that leaves their ids as they are. ``keys`` ascend."""
        sizes = ends - starts
        joined, after = gather(data, starts, sizes), np.cumsum(sizes)
        within = self.parts(joined, np.array([0, len(joined)]))
        apart = np.concatenate([[0], np.setdiff1d(after, within[:-1])])
        raw = joined.tobytes()
        texts = [raw[a:b].decode() for a, b in zip(apart[:-1], apart[1:], strict=True)]
        ids = np.concatenate([np.array(x.ids, np.uint32) for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)])
        edges = np.concatenate([[0], np.searchsorted(np.cumsum(self.lengths[ids]), after, "right")])
        at = np.searchsorted(self.keys, keys)
        self.starts = np.insert(self.starts, at, edges[:-1] + len(self.ids))
        self.sizes = np.insert(self.sizes, at, np.diff(edges))
        self.keys = np.insert(self.keys, at, keys)
        self.ids = np.concatenate([self.ids, ids])

    def decode(self, ids: np.ndarray) -> np.ndarray:
        """The bytes that some ids stand for."""
        return gather(self.spelled, self.places[ids], self.lengths[ids])

    def offsets(self, ids: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First character and end character of each token of one text.

        A token that holds part of a character's bytes covers that character.
        """
        character = np.cumsum((data & 0xC0) != 0x80)  # of each byte, counted from 1
        ends = np.cumsum(self.lengths[ids])
        return character[ends - self.lengths[ids]] - 1, character[ends - 1]


def gather(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The slices of ``values`` at ``starts``, joined."""
    before = np.cumsum(sizes) - sizes
    return values[np.repeat(starts - before, sizes) + np.arange(sizes.sum())]


def encoded(text: Column, vocabulary: str) -> Column:
    """A struct of ``ids``, and of ``starts`` and ``ends`` in characters; NULL counts as an empty text."""
    @F.arrow_udf("ids array<int>, starts array<int>, ends array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = Codec(vocabulary)
        for texts in batches:
            parts = []
            for _, _, data, bounds in bytetext.pieces(texts):
                ids, counts = codec.encode(data, bounds)
                after = np.cumsum(counts)
                starts, ends = np.zeros(len(ids), np.int32), np.zeros(len(ids), np.int32)
                for a, b, low, high in zip(after - counts, after, bounds[:-1], bounds[1:], strict=True):
                    if a < b:
                        starts[a:b], ends[a:b] = codec.offsets(ids[a:b], data[low:high])
                parts.append(bytetext.columns(ids=bytetext.lists(ids.astype(np.int32), counts, pa.int32()),
                                              starts=bytetext.lists(starts, counts, pa.int32()), ends=bytetext.lists(ends, counts, pa.int32())))
            yield pa.concat_arrays(parts) if parts else pa.nulls(0, pa.struct(dict.fromkeys(("ids", "starts", "ends"), pa.list_(pa.int32()))))
    return encode(text)


def token_ids(text: Column, vocabulary: str) -> Column:
    """The ids of each text, without offsets; NULL counts as an empty text."""
    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = Codec(vocabulary)
        for texts in batches:
            found = [pa.nulls(0, pa.list_(pa.int32()))]
            for _, _, data, bounds in bytetext.pieces(texts):
                ids, counts = codec.encode(data, bounds)
                found.append(bytetext.lists(ids.astype(np.int32), counts, pa.int32()))
            yield pa.concat_arrays(found)
    return encode(text)


def checked_ids(text: Column, vocabulary: str) -> Column:
    """A struct of each text's ``ids`` and whether they decode to it (``round_trip``); NULL counts as an empty text.

    One worker does both, so a task holds one vocabulary and one copy of its texts.
    """
    @F.arrow_udf("ids array<int>, round_trip boolean")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = Codec(vocabulary)
        for texts in batches:
            parts = [pa.nulls(0, pa.struct([("ids", pa.list_(pa.int32())), ("round_trip", pa.bool_())]))]
            for _, _, data, bounds in bytetext.pieces(texts):
                ids, counts = codec.encode(data, bounds)
                after = np.cumsum(counts)
                same = [np.array_equal(codec.decode(ids[a:b]), data[low:high]) for a, b, low, high in zip(after - counts, after, bounds[:-1], bounds[1:], strict=True)]
                parts.append(bytetext.columns(ids=bytetext.lists(ids.astype(np.int32), counts, pa.int32()), round_trip=pa.array(same, pa.bool_())))
            yield pa.concat_arrays(parts)
    return encode(text)


def decoded(ids: Column, vocabulary: str) -> Column:
    """The text of each list of ids. Bytes that are no whole character become U+FFFD; NULL stays NULL."""
    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = Codec(vocabulary)
        for lists in batches:
            ids, places, known = lists.values.to_numpy(zero_copy_only=False), lists.offsets.to_numpy(), lists.is_valid().to_pylist()
            yield pa.array([codec.decode(ids[a:b]).tobytes().decode(errors="replace") if ok else None
                            for a, b, ok in zip(places[:-1], places[1:], known, strict=True)], pa.string())
    return decode(ids)


def round_trip(text: Column, vocabulary: str) -> Column:
    """Encodes each text, decodes its ids, and gives the count and digests of both."""
    @F.arrow_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def check(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = Codec(vocabulary)
        for texts in batches:
            counts, of_ids, of_bytes = [], [], []
            for _, _, data, bounds in bytetext.pieces(texts):
                ids, sizes = codec.encode(data, bounds)
                for part in np.split(ids, np.cumsum(sizes)[:-1]):
                    counts.append(len(part))
                    of_ids.append(hashlib.sha256(part.astype("<u4").tobytes()).hexdigest())
                    of_bytes.append(hashlib.sha256(codec.decode(part).tobytes()).hexdigest())
            yield bytetext.columns(n_tokens=pa.array(counts, pa.int64()), ids_sha256=pa.array(of_ids, pa.string()), decoded_sha256=pa.array(of_bytes, pa.string()))
    return check(text)


def encode_documents(docs: DataFrame, vocabulary: str, text: str = "text") -> DataFrame:
    """The documents with their token ids and each token's first and end character.

    Adds ``ids``, ``starts`` and ``ends``, which replace columns of the same names. NULL
    and empty texts have no tokens; repeated rows stay.
    """
    kept = [c for c in docs.columns if c not in ("ids", "starts", "ends")]
    return docs.select(F.struct(*[docs[c] for c in kept]).alias("document"), encoded(docs[text], vocabulary).alias("tokens")).select("document.*", "tokens.*")


def token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its number of tokens, and digests of its ids and of the bytes they decode to."""
    docs = read_table(spark, root, "documents")
    return docs.select("doc_id", round_trip(docs["text"], default_vocabulary()).alias("_t")).select("doc_id", "_t.*")
