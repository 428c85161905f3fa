"""Sparse linear classifiers over hashed words: features, training and scores.

Texts become hashed features inside tasks. Training takes a bounded sample of labelled
texts (``SAMPLE`` rows unless told otherwise), so the driver holds no more however large
the corpus is; every text is then scored where it lies.

The trainer makes follow-the-regularised-leader updates with a step size for each
feature: the first penalty keeps weights at exactly 0 until a feature has proved useful,
which leaves a small model.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm import bytetext

SAMPLE = 10_000
BITS = 18

#: Turns the bytes and bounds of some rows into flat features: row, feature and value. A
#: feature's value is the sum over its repeats in a row, or 1 if ``values`` is None.
Features = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray | None]]


@dataclass
class Leader:
    """Follow-the-regularised-leader logistic regression; feature ``2**BITS`` is the constant."""

    alpha: float = 0.3
    beta: float = 1.0
    l1: float = 1.0
    l2: float = 1.0
    z: np.ndarray = field(default_factory=lambda: np.zeros(2**BITS + 1))
    n: np.ndarray = field(default_factory=lambda: np.zeros(2**BITS + 1))

    def weights(self, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        z, n = self.z[at], self.n[at]
        return np.where(np.abs(z) <= self.l1, 0.0, (np.sign(z) * self.l1 - z) / ((self.beta + np.sqrt(n)) / self.alpha + self.l2))

    def step(self, at: np.ndarray, gradient: np.ndarray) -> None:
        """One update with the gradient of some distinct features."""
        n = self.n[at]
        after = n + gradient**2
        self.z[at] += gradient - (np.sqrt(after) - np.sqrt(n)) / self.alpha * self.weights(at)
        self.n[at] = after

    def learn(self, at: np.ndarray, values: np.ndarray, label: int) -> None:
        """One update with a text of distinct features."""
        self.step(at, (sigmoid(self.weights(at) @ values) - label) * values)


def sigmoid(x: np.ndarray | float) -> np.ndarray | float:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def distinct(rows: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each feature of each row once."""
    keys = np.unique(rows.astype(np.int64) << BITS | at)
    return keys >> BITS, keys & (2**BITS - 1)


def scores(text: Column, features: Features, weights: np.ndarray) -> Column:
    """The probability of label 1 for each text, by a sparse dot product; NULL counts as an empty text."""
    used = np.flatnonzero(weights[:-1])
    kept, constant = weights[used], weights[-1]

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = np.zeros(2**BITS)
        table[used] = kept
        for texts in batches:
            found = [np.zeros(0)]
            for first, end, data, bounds in bytetext.pieces(texts):
                rows, at, values = features(data, bounds)
                if values is None:
                    useful = table[at] != 0
                    rows, at = distinct(rows[useful], at[useful])
                found.append(sigmoid(constant + np.bincount(rows, table[at] if values is None else table[at] * values, end - first)))
            yield pa.array(np.concatenate(found), pa.float64())
    return score(text)


def labelled_sample(docs: DataFrame, labels: DataFrame, id: str, label: str, text: str, rows: int = SAMPLE) -> DataFrame:
    """The text and label of at most ``rows`` labelled documents, chosen by a hash of their id.

    Rows without a label are left out.
    """
    known = labels.where(labels[label].isNotNull()).select(labels[id].alias("_id"), labels[label].cast("int").alias("label"))
    chosen = F.broadcast(known.orderBy(F.xxhash64("_id"), "_id", "label").limit(rows))
    return docs.select(docs[id].alias("_id"), docs[text].alias("text")).join(chosen, "_id")


def collected(sample: DataFrame, features: Features) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Features, values and label of each sampled text, in an order that does not depend on the partitions.

    Values of a repeated feature are added up, and the constant comes last.
    """
    @F.arrow_udf("at array<int>, value array<float>")
    def hashed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            parts = [pa.nulls(0, pa.struct([("at", pa.list_(pa.int32())), ("value", pa.list_(pa.float32()))]))]
            for first, end, data, bounds in bytetext.pieces(texts):
                rows, at, values = features(data, bounds)
                keys, inverse = np.unique(rows.astype(np.int64) << BITS | at, return_inverse=True)
                sums = np.ones(len(keys)) if values is None else np.bincount(inverse, values, len(keys))
                counts = np.bincount(keys >> BITS, minlength=end - first)
                parts.append(bytetext.columns(at=bytetext.lists((keys & (2**BITS - 1)).astype(np.int32), counts, pa.int32()),
                                              value=bytetext.lists(sums.astype(np.float32), counts, pa.float32())))
            yield pa.concat_arrays(parts)

    table = sample.select("_id", "label", hashed("text").alias("x")).select("_id", "label", "x.*").toArrow().combine_chunks().sort_by([("_id", "ascending"), ("label", "ascending")])
    labels = table["label"].to_pylist()
    at, values = table["at"].combine_chunks(), table["value"].combine_chunks()
    for k in np.random.default_rng(7).permutation(len(labels)):
        yield np.append(at[k].values.to_numpy(), 2**BITS), np.append(values[k].values.to_numpy(), 1.0), labels[k]


def in_fold(id: Column, folds: int, fold: int) -> Column:
    """Whether a row's id, written as text, falls into one of ``folds`` parts; a NULL id is in none."""
    return F.coalesce(F.crc32(id.cast("string")) % folds == fold, F.lit(False))
