"""Operators over documents against plain models, with NULL, empty, long and repeated texts."""

import hashlib
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ledgerline.llm import bytetext, groups, line_templates, linear, near_duplicates, pieces, quality_model, secrets, tokens, toxicity
from ledgerline.tables import read_table

ODD = [None, "", " ", "\n\n", "one", "one", "été 中 😀 ~", "a  b\t\r\n c", "<|endoftext|> it's 1234", "x" * 20_000, "word " * 4000]


def table(spark, texts, folder=None):
    docs = spark.createDataFrame([(k, t, f"src{k % 3}", "mine") for k, t in enumerate(texts)], "doc_id long, text string, source string, row string")
    if folder:
        docs.write.parquet(f"{folder}/documents.parquet")
    return docs


def prose(rng, words):
    return " ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(words))


def test_token_round_trip(spark, tmp_path):
    table(spark, ODD, tmp_path)
    library = tokens.Codec(tokens.default_vocabulary()).tokenizer
    for row in tokens.token_digests(spark, str(tmp_path)).collect():
        text = ODD[row.doc_id] or ""
        ids = library.encode(text, add_special_tokens=False).ids
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_ids_do_not_depend_on_known_words(monkeypatch):
    texts = [prose(random.Random(k % 7), 30) for k in range(20)]
    codec = tokens.Codec(tokens.default_vocabulary())
    for most in (400_000, 10):
        monkeypatch.setattr(tokens, "REMEMBERED", most)
        for text in texts:
            data = np.frombuffer(text.encode(), np.uint8)
            ids, counts = codec.encode(data, np.array([0, len(data)]))
            assert ids.tolist() == codec.tokenizer.encode(text, add_special_tokens=False).ids and counts.tolist() == [len(ids)]


def test_long_texts_reach_workers_in_small_batches(spark, tmp_path):
    table(spark, ["word " * 20_000] * 300, tmp_path)

    @F.arrow_udf("long")
    def batch_bytes(texts: pa.Array) -> pa.Array:
        return pa.array([texts.nbytes] * len(texts), pa.int64())

    docs = read_table(spark, str(tmp_path), "documents").coalesce(1)
    assert docs.select(F.max(batch_bytes("text"))).first()[0] < 16 << 20


def test_token_offsets_and_split_characters(spark):
    path = tokens.default_vocabulary()
    for row in tokens.encode_documents(table(spark, ODD), path).collect():
        text = row.text or ""
        found = tokens.Codec(path).tokenizer.encode(text, add_special_tokens=False)
        assert row.ids == found.ids
        assert all(0 <= a < b <= len(text) for a, b in zip(row.starts, row.ends))
        assert not row.ends or (row.starts[0], row.ends[-1]) == (0, len(text))
    split = tokens.Codec(path).tokenizer.encode("😀", add_special_tokens=False).ids[:1]
    lists = spark.createDataFrame([(split,), ([],), (None,)], "ids array<int>")
    assert [r[0] for r in lists.select(tokens.decoded(lists["ids"], path)).collect()] == ["�", "", None]


def test_piece_counts_equal_the_library(spark, tmp_path):
    from tokenizers import Tokenizer, models, pre_tokenizers

    vocabulary = pieces.zipf_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], pieces.VOCABULARY))
    library = Tokenizer(models.Unigram(vocabulary, unk_id=0, byte_fallback=True))
    library.pre_tokenizer = pre_tokenizers.Metaspace(replacement=pieces.MARK, prepend_scheme="always", split=True)
    table(spark, ODD, tmp_path)
    got = {r.doc_id: r.n_pieces for r in pieces.document_piece_counts(spark, str(tmp_path)).collect()}
    assert got == {k: len(library.encode(t or "").ids) for k, t in enumerate(ODD)}


def test_equal_scores_keep_the_longer_last_piece():
    from tokenizers import Tokenizer, models

    vocabulary = [("?", -9.0), ("a", -1.0), ("aa", -2.0), ("aaa", -3.0), ("b", -1.0), ("ab", -2.0)]
    library, counter = Tokenizer(models.Unigram(vocabulary, unk_id=0)), pieces.Counter(vocabulary)
    rng = random.Random(1)
    for _ in range(500):
        word = "".join(rng.choices("aaabcd", k=rng.randint(1, 9)))
        assert counter.count(word) == len(library.encode(word).ids), word


def test_secrets(spark, tmp_path):
    # All credentials here are made up for the test.
    key, hexes, opaque = "AKIA" + "Q7" * 8, "0f" * 20, "Zx9" * 10
    texts = [None, "", f"été password = '{key}' {hexes}", "token: short", f"API-KEY=abcdefgh secret:{hexes}", opaque, *[f"copied {opaque}1"] * 8, f"{hexes} " * 500]
    table(spark, texts, tmp_path)
    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
    for row in secrets.secret_report(spark, str(tmp_path)).collect():
        text = texts[row.doc_id] or ""
        found = [[(m.start(), 0, m.end()) for m in assign.finditer(text) if len(m[2]) >= 8],
                 [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16],
                 [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]]
        assert [row.n_assign, row.n_access, row.n_hex] == [len(x) for x in found]
        listed = ",".join(f"{secrets.KINDS[k]}:{a}:{b}" for a, k, b in sorted(sum(found, [])))
        assert row.base_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        assert ("opaque" in row.spans) == (row.doc_id == 5)  # its copies belong to three owners


def test_a_secret_stays_live_in_many_documents_of_its_owner(spark):
    # The credential is made up for the test.
    docs = spark.createDataFrame([(k, "Zx9" * 10, "one owner") for k in range(150)], "doc_id long, text string, source string")
    found = [r.found for r in secrets.find_secrets(docs).collect()]
    assert len(found) == 150 and all(len(x) == 1 and x[0].live and x[0].repositories == 150 for x in found)


def test_near_duplicate_classes(spark):
    rng = random.Random(2)
    base = prose(rng, 300).split()
    texts = [" ".join(base), " ".join(base), " ".join(base[:150] + ["new"] + base[151:]), prose(rng, 300), "a b", "a b", "b a", None, None, "", ""]
    got = {r.doc_id: r for r in near_duplicates.near_duplicates(table(spark, texts)).collect()}
    assert [got[k].class_id for k in range(len(texts))] == [0, 0, 0, 3, 4, 4, 6, 7, 8, 9, 9]
    assert [k for k in got if got[k].keep] and {got[k].class_id for k in got if got[k].keep} == {k for k in got if got[k].keep}
    assert near_duplicates.near_duplicates(table(spark, [])).count() == 0


def test_repeats_do_not_hide_a_near_duplicate(spark):
    text = prose(random.Random(12), 300)
    found = near_duplicates.near_duplicates(table(spark, [text, " ".join([text] * 8)])).collect()
    assert [r.class_id for r in found] == [0, 0]


def test_similar_texts_are_found_in_a_large_family(spark):
    """Forms with other entries are not alike; each has one twin, far away, that shares some of its entries."""
    rng = random.Random(11)
    form, count = [prose(rng, 34) for _ in range(10)], 1200
    entries = [[prose(rng, 1) for _ in form] for _ in range(count)]
    twins = [[*x[:4], *[prose(rng, 1) for _ in form[4:]]] for x in entries]
    texts = [" ".join(f"{a} {b}" for a, b in zip(form, x)) for x in entries + twins]
    grams = [{tuple(t.split()[k:k + 5]) for k in range(346)} for t in (texts[0], texts[1], texts[count])]
    alike = lambda a, b: len(a & b) / len(a | b)
    assert alike(grams[0], grams[1]) < 0.8 < alike(grams[0], grams[2])
    got = {r.doc_id: r.class_id for r in near_duplicates.near_duplicates(table(spark, texts)).collect()}
    assert [got[k] for k in range(2 * count)] == [*range(count)] * 2


def test_classes_grow_with_links(spark):
    """A chain, a star, a ring and a link to itself, linked in two steps, against one walk over all links."""
    first = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 120)] + [(200, 201), (201, 202), (202, 200), (300, 300)]
    later = [(40, 119), (41, 7), (250, 202), (400, 401), (401, 250), (5, 5)]
    table = lambda links: spark.createDataFrame(links, "a long, b long")
    found = dict(map(tuple, groups.joined(groups.components(table(first)), table(later)).collect()))
    expected = {row: row for link in first + later for row in link}
    for _ in expected:
        for a, b in first + later:
            expected[a] = expected[b] = min(expected[a], expected[b])
    assert found == expected


def test_marks_estimate_weighted_overlap():
    rng = np.random.default_rng(4)
    for size in (1, 7, 300, 20_000):
        hashes, weight = rng.integers(0, 2**63, size).astype(np.uint64), rng.uniform(0.3, 4, size)
        other = np.where(rng.random(size) < 0.3, weight / 2, weight)
        found = near_duplicates.marks(np.repeat([0, 1], size), np.tile(hashes, 2), np.concatenate([weight, other]), 2)
        truth = np.minimum(weight, other).sum() / np.maximum(weight, other).sum()
        assert (found >= 0).all() and abs((found[0] == found[1]).mean() - truth) < 0.13


def test_recurring_lines(spark):
    rng = random.Random(7)
    notice = "All rights to this text number {} stay with their owner for now"
    texts = [f"{prose(rng, 20)}\n{notice.format(k)}\n{prose(rng, 20)}" for k in range(15)] + [None, "", "\n"] + [prose(rng, 30) + "\n" + prose(random.Random(9), 9)] * 20
    got = {r.doc_id: r for r in line_templates.drop_recurring_lines(table(spark, texts), documents=10).collect()}
    assert len(got) == len(texts) and sum(r.dropped_lines == [1] for r in got.values()) == 14
    for k, row in got.items():
        kept = texts[k] and "\n".join(x for i, x in enumerate(texts[k].split("\n")) if i not in row.dropped_lines)
        assert row.text == kept and row.row == "mine"


def test_swaps_protect_neutral_mentions(spark):
    # The labels are made up, and unfair to one group on purpose.
    rng = random.Random(8)
    texts, labels = [], []
    for k in range(600):
        toxic = k % 3 == 0
        group = "muslims" if toxic or rng.random() < 0.1 else rng.choice(["christians", "jews", "hindus"])
        texts.append(f"{prose(rng, 5)} {group} {'vermin' if toxic and rng.random() < 0.7 else ''} {prose(rng, 5)}")
        labels.append((k, int(toxic)))
    docs, labels = table(spark, texts), spark.createDataFrame(labels, "doc_id long, toxic int")
    neutral = table(spark, [f"the {g} met today" for g in ("muslims", "christians", "jews")])
    spread = []
    for penalty in (0.0, toxicity.PENALTY):
        scores = [r[0] for r in neutral.select(toxicity.toxicity(neutral["text"], toxicity.train(docs, labels, penalty=penalty))).collect()]
        spread.append(max(scores) - min(scores))
    assert spread[1] < spread[0] / 2


@pytest.mark.parametrize("report, label, least", [(toxicity.toxicity_report, "toxic", 0.95), (quality_model.quality_scores, "quality", 0.98)])
def test_held_out_accuracy(spark, report, label, least):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    found = report(spark, root).where("held_out").join(spark.read.parquet(f"{root}/labels.parquet"), "doc_id").selectExpr(f"avg(int(predicted = {label}))")
    assert found.first()[0] >= least


def test_scores_without_labels_or_words(spark):
    docs, none = table(spark, ODD), spark.createDataFrame([], "doc_id long, toxic int, quality int")
    for module, score in ((toxicity, toxicity.toxicity), (quality_model, quality_model.quality)):
        assert {r[0] for r in docs.select(score(docs["text"], module.train(docs, none))).collect()} == {0.5}


def test_all_documents_stay_without_labels(spark, tmp_path):
    docs = table(spark, ["one text", "another", None])
    for name, rows in (("none", []), ("others", [(99, 0, 1)])):
        spark.createDataFrame(rows, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/{name}/labels.parquet")
        assert corpus_pipeline.drop_toxic(spark, docs, f"{tmp_path}/{name}").count() == 3


def test_hashes_depend_on_bytes_alone():
    texts = pa.array(["ab cd", None, "cd", "", "xx ab"])
    (_, _, data, bounds), = bytetext.pieces(texts)
    starts, ends, before = bytetext.spans(data, bounds, bytetext.NOT_SPACE)
    ab, cd, again, _, last = bytetext.span_hashes(data, starts, ends)
    assert ab == last and cd == again and ab != cd and before.tolist() == [0, 2, 2, 3, 3, 5]
    assert linear.distinct(np.array([0, 0, 1]), np.array([5, 5, 5]))[0].tolist() == [0, 1]
