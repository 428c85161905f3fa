"""Contamination against a search of every window in every document."""

import hashlib
import os
import random
import re

import pytest

from ledgerline.llm import contamination

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(text, items):
    words, hit, found = words_of(text), set(), set()
    at = {}
    for size in {min(10, len(w)) for w in items.values() if w}:
        for k in range(len(words) - size + 1):
            at.setdefault(tuple(words[k:k + size]), []).append(k)
    for item, own in items.items():
        size = min(10, len(own))
        for k in range(len(own) - size + 1) if own else ():
            for start in at.get(tuple(own[k:k + size]), ()):
                hit.update(range(start, start + size))
                found.add(str(item))
    listed = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
    return len(words), len(hit), len(found), listed, bool(hit)


def check(spark, docs, benchmark, tmp_path):
    spark.createDataFrame(docs, "doc_id long, text string, item string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(benchmark, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    items = {k: words_of(t) for k, t in benchmark}
    got = {r[0]: tuple(r[1:]) for r in contamination.contamination_report(spark, str(tmp_path)).collect()}
    assert got == {k: expected(t, items) for k, t, _ in docs}


def test_short_items_edges_and_repeats(spark, tmp_path):
    passage = "One two THREE four five six seven eight nine ten eleven twelve"
    benchmark = [(1, passage), (2, passage), (10, "tiny"), (3, "été Noël naïve"), (4, None), (5, ""), (6, " !?. ")]
    docs = [None, "", "?!", "tiny", "a Tiny b tiny", passage, passage.replace(" ", "--"), passage + " " + passage, "x " * 5000 + passage,
            "two three four five six seven eight nine ten", "two three four five six seven eight nine ten eleven", "ÉTÉ Noël naïve", "été Noël naïve!"]
    check(spark, [(k, t, "own") for k, t in enumerate(docs)] + [(90 + k, passage, None) for k in range(30)], benchmark, tmp_path)


def test_random_texts_of_few_words(spark, tmp_path):
    rng = random.Random(3)
    text = lambda most: " ".join(rng.choices("ab", k=rng.randint(0, most)))
    check(spark, [(k, text(60), "") for k in range(150)], [(k, text(14)) for k in range(12)], tmp_path)


def test_no_rows(spark, tmp_path):
    check(spark, [], [(1, "a b")], tmp_path / "docs")
    check(spark, [(1, "a b", "")], [], tmp_path / "items")


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_documents(spark, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    items = {r.item_id: words_of(r.text) for r in spark.read.parquet(f"{root}/benchmark.parquet").collect()}
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{root}/documents.parquet").collect()}
    got = {r[0]: tuple(r[1:]) for r in contamination.contamination_report(spark, root).collect()}
    assert got == {k: expected(t, items) for k, t in texts.items()}
    assert any(x[-1] for x in got.values())
