"""A toxicity classifier whose scores do not hang on which group a text mentions.

Training is counterfactual: in each labelled text that names a group, the name is swapped
for another group's, and a change of the score is penalised. Words that only name a group
thus end with about equal weights, however unevenly the labels treat them, and a neutral
mention is not taken for abuse.

A text's features are its distinct words in lower case and how they begin, so one insult
counts the same in a short and in a long text and in each of its inflected forms.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import bytetext, linear
from ledgerline.tables import read_table

#: Neutral names of groups, in sets whose members can stand for one another.
IDENTITIES = [
    ["women", "men"], ["woman", "man"], ["girls", "boys"],
    ["christians", "muslims", "jews", "hindus", "buddhists", "atheists"],
    ["christian", "muslim", "jewish", "hindu", "buddhist", "atheist"],
    ["black", "white", "asian", "latino", "african", "european"],
    ["gay", "lesbian", "straight", "bisexual", "transgender"],
    ["immigrants", "refugees", "natives"], ["old", "young"], ["disabled", "blind", "deaf"],
]
#: How strongly a change of the score by a swap is penalised.
PENALTY = 5.0
EPOCHS = 8
#: The log-likelihood ratio from which a feature takes part in training.
EVIDENCE = 12.0
#: Bytes of a longer word's beginnings that are features of their own.
STEMS = (4, 5, 6, 7)
FOLDS = 5


def word_features(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, None]:
    """The words of each row, and the beginnings of longer words."""
    starts, ends, first = bytetext.spans(data, bounds, bytetext.LETTERS)
    rows = bytetext.row_of(first)
    found = [(rows, bytetext.span_hashes(data, starts, ends, bytetext.FOLDED))]
    for size in STEMS:
        longer = ends - starts > size
        begin = starts[longer]
        found.append((rows[longer], bytetext.mix(bytetext.span_hashes(data, begin, begin + size, bytetext.FOLDED))))
    rows, hashes = map(np.concatenate, zip(*found, strict=True))
    return rows, (hashes & np.uint64(2**linear.BITS - 1)).astype(np.int64), None


def features_of(word: str) -> set[int]:
    """The features of a text that is just this word."""
    data = np.frombuffer(word.encode(), np.uint8)
    return set(word_features(data, np.array([0, len(data)]))[1].tolist())


def telling(texts: list[np.ndarray], labels: np.ndarray, least: float = EVIDENCE) -> np.ndarray:
    """For each feature, whether its texts differ from the others in their labels beyond chance.

    The measure is the log-likelihood ratio of the feature's labels, which 1 in 2,000
    features without meaning pass. The constant always counts as telling.
    """
    flat, times = np.concatenate([np.zeros(0, np.int64), *texts]), list(map(len, texts))
    of = np.repeat(labels, times)
    seen = np.stack([np.bincount(flat[of == k], minlength=2**linear.BITS + 1) for k in (0, 1)]).astype(float)
    chance = seen.sum(0) * (np.bincount(labels, minlength=2) / max(1, len(labels)))[:, None]
    ratio = 2 * np.sum(seen * np.log(np.where(seen > 0, seen, 1) / np.where(seen > 0, chance, 1)), 0)
    ratio[-1] = np.inf
    return ratio >= least


def train(docs: DataFrame, labels: DataFrame, id: str = "doc_id", label: str = "toxic", text: str = "text",
          identities: list[list[str]] = IDENTITIES, penalty: float = PENALTY, sample: int = linear.SAMPLE) -> np.ndarray:
    """Weights learnt from at most ``sample`` labelled texts; without any, every score is 0.5."""
    found = [(at, toxic) for at, _, toxic in linear.collected(linear.labelled_sample(docs, labels, id, label, text, sample), word_features)]
    useful = telling([at for at, _ in found], np.array([toxic for _, toxic in found], np.int64))
    swaps = {}
    for group in identities:
        of = {word: features_of(word) for word in group}
        for word in group:
            whole = feature_of(word)
            swaps[whole] = [swap_gradient(of[word], of[other]) for other in group if other != word]
    named = np.array(sorted(swaps), np.int64)
    model, turn = linear.Leader(alpha=0.3, l1=0.1, l2=0.1), 0
    texts = [(at[useful[at]], at[np.isin(at, named)].tolist(), toxic) for at, toxic in found]
    for _ in range(EPOCHS):
        for at, names, toxic in texts:
            model.learn(at, np.ones(len(at)), toxic)
            for name in names:
                turn += 1
                changed, signs = swaps[name][turn % len(swaps[name])]
                model.step(changed, penalty * (model.weights(changed) @ signs) * signs)
    return model.weights()


def feature_of(word: str) -> int:
    """The feature of the whole word alone."""
    data = np.frombuffer(word.encode(), np.uint8)
    return int(word_features(data, np.array([0, len(data)]))[1][0])


def swap_gradient(old: set[int], new: set[int]) -> tuple[np.ndarray, np.ndarray]:
    """The features that a swap of words takes away (1) or adds (-1)."""
    changed = np.array(sorted(old ^ new), np.int64)
    return changed, np.where(np.isin(changed, sorted(old)), 1.0, -1.0)


def toxicity(text: Column, weights: np.ndarray) -> Column:
    """How likely each text is toxic, from 0 to 1; NULL and empty texts get the score of no words."""
    return linear.scores(text, word_features, weights)


def drop_toxic(docs: DataFrame, weights: np.ndarray, text: str = "text", most: float = 0.5) -> DataFrame:
    """The documents whose score is under ``most``, with their columns as they were.

    All of them stay if nothing was learnt, as every score is 0.5 then.
    """
    if not np.any(weights):
        return docs
    return docs.where(toxicity(docs[text], weights) < most)


def trained_on_folds(docs: DataFrame, labels: DataFrame) -> np.ndarray:
    """Weights learnt from the labelled documents outside the held-out fold."""
    return train(docs, labels.where(~linear.in_fold(labels["doc_id"], FOLDS, 0)))


def toxicity_report(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its toxicity score, the predicted label, and whether training held it out."""
    docs = read_table(spark, root, "documents")
    weights = trained_on_folds(docs, read_table(spark, root, "labels"))
    scored = docs.select("doc_id", linear.in_fold(docs["doc_id"], FOLDS, 0).alias("held_out"), toxicity(docs["text"], weights).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
