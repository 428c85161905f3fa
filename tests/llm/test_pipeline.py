"""Every stage of the corpus pipeline, and all of them in a row."""

import random

import pytest

import corpus_pipeline
from ledgerline.llm import tokens

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(rng, words):
    return " ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(words))


def documents(spark, texts, ids=None):
    rows = [(k, t, "en", "own", None if t is None else len(t)) for k, t in zip(ids or range(len(texts)), texts, strict=True)]
    return spark.createDataFrame(rows, COLUMNS).repartition(3)


@pytest.fixture()
def folder(spark, tmp_path):
    """A folder with a made-up benchmark and no labels."""
    spark.createDataFrame([(1, prose(random.Random(1), 30)), (None, prose(random.Random(2), 12))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    return str(tmp_path)


def texts(df):
    return sorted((r.text for r in df.collect()), key=str)


def test_one_of_each_class_stays_whatever_the_ids(spark, folder):
    rng = random.Random(3)
    a, b, c = (prose(rng, 60) for _ in range(3))
    near = b + " and one more"
    for ids in ([1, 1, 2, 3, 4, 5, 6], [None] * 7, [1] * 7):
        left = corpus_pipeline.drop_near_duplicates(spark, documents(spark, [a, a, b, near, c, None, None], ids), folder)
        got = texts(left)
        assert len(got) == 5 and got.count(None) == 2 and {a, c} <= set(got) and len({b, near} & set(got)) == 1


def test_clean_documents_without_an_id_stay(spark, folder):
    rng = random.Random(4)
    clean, leaked = prose(rng, 50), prose(rng, 9) + " " + prose(random.Random(1), 30)
    left = corpus_pipeline.drop_contaminated(spark, documents(spark, [clean, leaked, None, "", clean], [None, None, None, None, 7]), folder)
    assert texts(left) == texts(documents(spark, [clean, None, "", clean])) and left.columns == ["doc_id", "text", "lang", "source", "n_chars"]


def test_documents_of_boilerplate_alone_go(spark, folder):
    rng = random.Random(5)
    notice = "All rights to this text stay with their owner"
    left = corpus_pipeline.drop_boilerplate(spark, documents(spark, [f"{prose(rng, 20)}\n{notice}" for _ in range(20)] + [notice, notice, None, ""]), folder).collect()
    assert sum(notice in (r.text or "") for r in left) <= 2 and 22 <= len(left) <= 24
    assert all(r.n_chars == (None if r.text is None else len(r.text)) for r in left)


def test_all_stages_in_a_row(spark, folder):
    rng = random.Random(6)
    own = [prose(rng, 40) for _ in range(20)]
    documents(spark, own + own[:5] + [None, "", prose(random.Random(1), 30)], [None, *range(27)]).write.parquet(f"{folder}/documents.parquet")
    got = corpus_pipeline.run(spark, folder).collect()
    assert all(r.round_trip for r in got)
    codec = tokens.Codec(tokens.default_vocabulary())
    decoded = sorted(codec.tokenizer.decode(r.ids) for r in got)
    assert decoded == sorted(["", "", *own])


def test_no_documents(spark, folder):
    documents(spark, []).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).collect() == []
