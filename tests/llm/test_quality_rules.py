"""Quality measures against a plain word-by-word count."""

import os
import re

import pytest

from ledgerline.llm import quality_rules as rules

ODD = [
    None, "", " \n\t ", "one", "a b c d e a b c d e", "x x x x x x x x x x x x", "a b c d e f a b c d e f g", "l1\nl1\n\nl1 \nl2",
    "été où là # $ | <b> * &", "a b c d\x0ba b c d\x0ca b c d", "w " * 3000, "é" * 5000, "the of and " * 9, "a\r\nb\r\na\r\n",
]


def expected(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
    inside = {k + i for k, w in enumerate(windows) if windows.count(w) > 1 for i in range(5)} if len(words) < 4000 else None
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside))


def measures(row):
    return row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words


def test_measures_of_odd_texts(spark):
    docs = spark.createDataFrame([(k, t, "mine") for k, t in enumerate(ODD)], "id long, text string, n_words string")
    got = {r.id: r for r in rules.judge_quality(docs).collect()}
    for k, text in enumerate(ODD):
        assert measures(got[k]) == expected(text), text
    assert got[0].failed_rules[0] == "length"


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_measures_of_documents(spark, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{root}/documents.parquet").collect()}
    short = {k: t for k, t in texts.items() if len(t or "") < 4000}  # the plain count is quadratic
    got = {r.doc_id: r for r in rules.quality_report(spark, root).collect()}
    assert got.keys() == texts.keys()
    for k, text in short.items():
        assert measures(got[k]) == expected(text)
        assert got[k].base_failed == (got[k].n_words < 10 or 100 * got[k].n_repeat_words > 20 * got[k].n_words)
        assert not (got[k].base_failed and got[k].kept)


def test_empty_table_and_rule_table(spark):
    empty = spark.createDataFrame([], "text string")
    assert rules.judge_quality(empty).count() == 0
    one = spark.createDataFrame([("a b c",)], "text string")
    judged = rules.judge_quality(one, rules=[rules.Rule("few", "n_words", most=2), rules.Rule("fine", "n_words", least=1)]).first()
    assert judged.failed_rules == ["few"]


def test_columns_of_any_name_stay(spark):
    docs = spark.createDataFrame([("some words here", 1, 2, 3)], "text string, _words int, _lines int, word_list int")
    row = rules.judge_quality(docs).first()
    assert (row["_words"], row["_lines"], row.word_list, row.n_words) == (1, 2, 3, 3)
