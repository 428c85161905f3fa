"""The manifest against a plain recursive model."""

import hashlib
import random

import pytest

from ledgerline.llm import manifest


def joint(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def field(x):
    return "-" if x is None else f"{len(str(x).encode())}:{x}"


def levels(nodes):
    """All levels of a tree, the leaves first."""
    found = [nodes]
    while len(found[-1]) > 1:
        found.append([joint(*found[-1][k:k + 8]) for k in range(0, len(found[-1]), 8)])
    return found


def others(tree, place):
    """The digests beside a leaf and its ancestors, level by level."""
    for nodes in tree[:-1]:
        first = place // 8 * 8
        yield from (x for k, x in enumerate(nodes[first:first + 8], first) if k != place)
        place //= 8


@pytest.mark.parametrize("sizes", [{"de": 1}, {None: 1, "": 9, "en": 8, "z": 64}, {"en": 5000, "é": 3, "de": 513, None: 65}, {f"g{k}": 1 for k in range(30)}])
def test_manifest_equals_the_model(spark, sizes):
    rng = random.Random(1)
    groups = [g for g, n in sizes.items() for _ in range(n)]
    rng.shuffle(groups)
    rows = [(k, g, rng.choice([None, "", "Text É", f"own {k}"]), "x") for k, g in enumerate(groups)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string, proof string").repartition(5)
    found = manifest.verified_manifest(docs, manifest.leaf_digest("doc_id", "text"), manifest.leaf_digest("doc_id", docs["lang"]))
    got = {r.doc_id: r for r in found.collect()}
    assert len(got) == len(rows)
    names = sorted(sizes, key=lambda g: (g is not None, (g or "").encode()))
    own = {g: [r for r in rows if r[1] == g] for g in names}
    trees = {g: levels([joint(field(r[0]), field(r[2])) for r in own[g]]) for g in names}
    upper = levels([trees[g][-1][0] for g in names])
    for k, g in enumerate(names):
        for place, (id, lang, text, _) in enumerate(own[g]):
            r = got[id]
            assert (r.leaf, r.subroot, r.root) == (trees[g][0][place], trees[g][-1][0], upper[-1][0])
            assert r.proof_sha256 == joint(*others(trees[g], place), *others(upper, k))
            assert manifest.folded(r.leaf, r.proof) == r.root
            assert r.verified == (r.folded_root == r.root) == (text == lang)


def test_repeated_rows_and_missing_ids(spark):
    docs = spark.createDataFrame([(None, "en", "a"), (None, "en", None), (1, "en", "b"), (1, "en", "b")], "doc_id long, lang string, text string")
    leaf = manifest.leaf_digest("doc_id", "text")
    got = manifest.verified_manifest(docs, leaf, leaf).collect()
    assert len(got) == 4 and all(r.verified for r in got) and len({r.root for r in got}) == 1


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, lang string, text string")
    assert manifest.verified_manifest(docs, manifest.leaf_digest("text"), manifest.leaf_digest("text")).collect() == []
