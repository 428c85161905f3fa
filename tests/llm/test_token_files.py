"""Token files against the library's own ids, and packed blocks against the ids that went in."""

import os
import random
import zlib

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerline.llm import token_files

ODD = [None, "", " \n", "one", "one", "It's Été 中 😀 ~ Σας", "a  b\t\r\n c\x1cd é", "<|endoftext|> x<|endoftext|> 12345", "x" * 20_000, "word Word " * 4000]


@settings(max_examples=150, deadline=None)
@given(st.lists(st.lists(st.one_of(st.integers(0, 300), st.integers(0, 2**32 - 1)), max_size=400), max_size=5))
def test_packed_blocks_round_trip(lists):
    ids, counts = np.array([x for ids in lists for x in ids], np.uint32), np.array([len(x) for x in lists], np.int64)
    packed, starts, blocks = token_files.pack(ids, counts)
    assert blocks.sum() == len(starts)
    assert token_files.unpack(packed, starts, token_files._lengths(counts)[1]).tolist() == ids.tolist()


def test_rare_ids_do_not_widen_a_block():
    ids = np.array([5] * 120 + [40_000] * 8, np.uint32)
    packed, _, _ = token_files.pack(ids, np.array([128]))
    assert len(packed) == token_files.HEAD + 8 * 5


def test_files_hold_the_librarys_ids(spark, tmp_path):
    rng = random.Random(3)
    texts = ODD + ["".join(rng.choices("abcde '.1É́\n", k=rng.randrange(300))) for _ in range(200)]
    keys = [None, 7, 7, *range(10, 7 + len(texts))]
    rng.shuffle(keys)
    docs = spark.createDataFrame([(k, t, 1, 2) for k, t in zip(keys, texts, strict=True)], "doc_id long, text string, start long, part long").repartition(6)
    path = os.path.join(os.environ["TOKENIZER_DIR"], token_files.VOCABULARY)
    token_files.write_token_files(docs, f"{tmp_path}/files", path)
    library = token_files.Encoder(path).tokenizer
    want = {}
    for key, text in zip(keys, texts, strict=True):
        want.setdefault(key, []).append([*library.encode(text or "", add_special_tokens=False).ids, token_files.END])
    rows = token_files.read_token_files(spark, f"{tmp_path}/files")
    got = rows.select("id", "start", "n_tokens", token_files.token_ids("packed", "blocks", "n_tokens").alias("ids"),
                      token_files.ids_crc32("packed", "blocks", "n_tokens").alias("crc")).orderBy("start").collect()
    assert [r.id for r in got] == sorted(keys, key=lambda k: (k is not None, k))
    sequence = []
    for r in got:
        assert r.start == len(sequence) and r.n_tokens == len(r.ids)
        assert r.crc == zlib.crc32(np.array(r.ids, "<u4").tobytes())
        want[r.id].remove(r.ids)
        sequence += r.ids
    assert not any(want.values())
    for first, end in [(0, 1), (300, 4000), (len(sequence) - 5, len(sequence) + 9), (0, len(sequence))]:
        found = token_files.tokens_between(spark, f"{tmp_path}/files", first, end).orderBy("start").collect()
        assert [x for r in found for x in r.ids] == sequence[first:end]


def test_no_documents(spark, tmp_path):
    none = spark.createDataFrame([], "doc_id long, text string")
    token_files.write_token_files(none, f"{tmp_path}/files", os.path.join(os.environ["TOKENIZER_DIR"], token_files.VOCABULARY))
    assert token_files.read_token_files(spark, f"{tmp_path}/files").collect() == []
