"""Token counts under a unigram vocabulary, without the tokens themselves.

An Aho-Corasick automaton finds every piece of the vocabulary in a word; dynamic
programming carries the best score up to each character and the number of pieces on that
path. Counts equal those of the ``tokenizers`` library's unigram model with a Metaspace
split and byte fallback, ties included: of paths with equal scores the one whose last
piece starts first wins, and a character is unknown only if no piece is that character.

A space (or U+2581, which stands for it) starts a word, and a text starts with one. As
words are scored apart, each distinct word is worked out once per worker.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import bytetext
from ledgerline.tables import read_table

MARK = "▁"
#: An unknown character scores this much less than the worst piece.
UNKNOWN_PENALTY = 10.0
REMEMBERED = 1_000_000
VOCABULARY = "piece_bpe_32k.model"


def zipf_vocabulary(path: str) -> list[tuple[str, float]]:
    """The pieces of a SentencePiece model file with log-probabilities by Zipf's law.

    A file of merges lists its pieces from frequent to rare but gives no probabilities;
    the n-th piece then has a share in proportion to 1 / n.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    size = model.get_piece_size()
    total = math.log(sum(1 / n for n in range(1, size + 1)))
    return [(model.id_to_piece(k), -math.log(k + 1) - total) for k in range(size)]


class Counter:
    """Counts pieces of words with one vocabulary of (piece, score)."""

    def __init__(self, vocabulary: list[tuple[str, float]]):
        import ahocorasick

        self.automaton = ahocorasick.Automaton()
        for piece, score in vocabulary:
            if piece:
                self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.unknown = min(score for _, score in vocabulary) - UNKNOWN_PENALTY
        pieces = {piece for piece, _ in vocabulary}
        self.bytes = all(f"<0x{b:02X}>" in pieces for b in range(256))
        self.known: dict[int, int] = {}

    def count(self, word: str) -> int:
        """Pieces on the word's best path.

        Without byte fallback, unknown characters in a row count as one piece.
        """
        score, count, unknown = [0.0], [0], [False]
        found = self.automaton.iter(word)
        match = next(found, None)
        for end, character in enumerate(word):
            best, pieces, single = None, 0, False
            while match is not None and match[0] == end:
                size, value = match[1]
                value += score[end + 1 - size]
                if best is None or value > best:
                    best, pieces = value, count[end + 1 - size] + 1
                single |= size == 1
                match = next(found, None)
            last = False
            if not single and (best is None or score[end] + self.unknown > best):
                best, last = score[end] + self.unknown, True
                pieces = count[end] + (len(character.encode()) if self.bytes else not unknown[end])
            score.append(best)
            count.append(pieces)
            unknown.append(last)
        return count[-1]

    def totals(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """The number of pieces of each row."""
        if not len(data):
            return np.zeros(len(bounds) - 1, np.int64)
        cut = np.zeros(len(data) + 1, bool)
        cut[:-1] = data == 0x20
        cut[:-3] |= (data[:-2] == 0xE2) & (data[1:-1] == 0x96) & (data[2:] == 0x81)
        cut[bounds] = True
        places = np.flatnonzero(cut)
        starts, ends = places[:-1], places[1:]
        distinct, sample, inverse = np.unique(bytetext.span_hashes(data, starts, ends), return_index=True, return_inverse=True)
        if len(self.known) > REMEMBERED:
            self.known.clear()
        keys, raw = distinct.tolist(), data.tobytes()
        for k, key in enumerate(keys):
            if key not in self.known:
                word = raw[starts[sample[k]]:ends[sample[k]]].decode()
                self.known[key] = self.count(MARK + (word[1:] if word[0] in (" ", MARK) else word))
        counts = np.array([self.known[key] for key in keys], np.int64)[inverse]
        before = np.concatenate([[0], np.cumsum(counts)])
        return np.diff(before[np.searchsorted(starts, bounds)])


def piece_counts(text: Column, path: str) -> Column:
    """The number of pieces of each text; NULL and empty texts have none."""
    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = Counter(zipf_vocabulary(path))
        for texts in batches:
            found = [counter.totals(data, bounds) for _, _, data, bounds in bytetext.pieces(texts)]
            yield pa.array(np.concatenate([np.zeros(0, np.int64), *found]), pa.int64())
    return count(text)


def document_piece_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per document: how many pieces of the unigram vocabulary its whole text takes."""
    docs = read_table(spark, root, "documents")
    return docs.select("doc_id", piece_counts(docs["text"], os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)).alias("n_pieces"))
