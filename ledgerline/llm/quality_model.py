"""A quality classifier on hashed word n-grams.

Words and runs of other characters are separate tokens, in the case in which they stand,
so shouting, table rules and stray symbols are features as much as words are. Single
tokens and pairs are hashed, and all tokens that repeat one of the two before them share a
feature. A feature's value is its share of the text, and the score is the logistic of a
sparse dot product.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import bytetext, linear
from ledgerline.tables import read_table

#: Class 1: digits, letters and non-ASCII text; class 2: other characters but white space.
TOKENS = np.where(bytetext.LETTERS, 1, np.where(bytetext.SPACE, 0, 2)).astype(np.uint8)
#: Shares are small numbers; a feature that makes up this part of a text has the value 1.
UNIT = 0.05
REPEATED = 0
EPOCHS = 3
FOLDS, HELD_OUT = 3, 1


def ngram_features(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Single tokens and pairs of neighbours of each row, each with its share of the row's tokens."""
    starts, ends, first = bytetext.spans(data, bounds, TOKENS)
    hashes, rows = bytetext.span_hashes(data, starts, ends), bytetext.row_of(first)
    within = rows[1:] == rows[:-1]
    pairs = bytetext.gram_hashes(hashes, 2)[within[:len(hashes)]] if len(hashes) > 1 else hashes[:0]
    again = np.concatenate([rows[k:][(hashes[k:] == hashes[:-k]) & (rows[k:] == rows[:-k])] for k in (1, 2)])
    all_rows = np.concatenate([rows, rows[1:][within], again])
    at = np.concatenate([hashes, pairs, np.full(len(again), REPEATED, np.uint64)]) & np.uint64(2**linear.BITS - 1)
    return all_rows, at.astype(np.int64), 1 / (UNIT * np.diff(first)[all_rows])


def train(docs: DataFrame, labels: DataFrame, id: str = "doc_id", label: str = "quality", text: str = "text", sample: int = linear.SAMPLE) -> np.ndarray:
    """Weights learnt from at most ``sample`` labelled texts; without any, every score is 0.5."""
    texts = list(linear.collected(linear.labelled_sample(docs, labels, id, label, text, sample), ngram_features))
    model = linear.Leader()
    for _ in range(EPOCHS):
        for at, values, good in texts:
            model.learn(at, values, good)
    return model.weights()


def quality(text: Column, weights: np.ndarray) -> Column:
    """How likely each text is a good one, from 0 to 1; NULL and empty texts get the score of no words."""
    return linear.scores(text, ngram_features, weights)


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its quality score, the predicted label, and whether training held it out."""
    docs, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    weights = train(docs, labels.where(~linear.in_fold(labels["doc_id"], FOLDS, HELD_OUT)))
    scored = docs.select("doc_id", linear.in_fold(docs["doc_id"], FOLDS, HELD_OUT).alias("held_out"), quality(docs["text"], weights).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
