"""Cleans a corpus for training: each stage works on what the stage before it kept.

A stage is a name and a function of (spark, docs, sf_dir), where ``sf_dir`` holds the
tables ``labels`` and ``benchmark``. All stages but the last return the columns of
``documents``; ``n_chars`` follows the text where a stage changes it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import contamination, line_templates, near_duplicates, tokens, toxicity
from ledgerline.session import saved
from ledgerline.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier, trained on the labelled ones among them, does not reject."""
    weights = toxicity.trained_on_folds(docs, read_table(spark, sf_dir, "labels"))
    return toxicity.drop_toxic(docs, weights)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without recurring lines; one that had nothing else goes, as its lines stand in another."""
    left = line_templates.drop_recurring_lines(docs)
    emptied = (F.size("dropped_lines") > 0) & ~F.col("text").rlike(r"[^\x20\x09-\x0D]")
    changed = F.size("dropped_lines") > 0
    return left.where(~emptied).select(*[
        F.when(changed, F.length("text").cast(docs.schema[c].dataType)).otherwise(F.col(c)).alias(c) if c == "n_chars" else F.col(c) for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near-duplicates."""
    return near_duplicates.keep_one(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    return contamination.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's token ids, and whether they decode to its text."""
    encoded = docs.select("doc_id", tokens.checked_ids(docs["text"], tokens.default_vocabulary()).alias("t"))
    return encoded.select("doc_id", "t.ids", F.size("t.ids").cast("long").alias("n_tokens"), "t.round_trip")


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_boilerplate),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; what each returns is written before the next one reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name)
    return docs
