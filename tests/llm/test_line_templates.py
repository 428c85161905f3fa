"""Recurring lines against a plain model, and the kinds of boilerplate that must go."""

import random
from collections import Counter, defaultdict

from ledgerline.llm import line_templates


def prose(rng, words):
    return " ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(words))


def dropped(spark, texts):
    docs = spark.createDataFrame([(k, t, "own") for k, t in enumerate(texts)], "doc_id long, text string, row string")
    got = {r.doc_id: r for r in line_templates.drop_recurring_lines(docs).collect()}
    assert len(got) == len(texts) and all(r.row == "own" for r in got.values())
    for k, r in got.items():
        assert r.text == (texts[k] and "\n".join(x for i, x in enumerate(texts[k].split("\n")) if i not in r.dropped_lines))
    return [got[k].dropped_lines for k in range(len(texts))]


def model(texts, least=10):
    """How many lines of each template go, from plain counts over distinct texts."""
    lines = []
    for text in {t for t in texts if t}:
        for k, line in enumerate(text.split("\n")):
            words = ["#" if any(c in "0123456789" for c in w) else w for w in line.split()]
            if words:
                lines.append((text, k, (len(words), *words[:2]), words))
    reached = defaultdict(set)
    for text, _, leaf, _ in lines:
        reached[leaf].add(text)
    lines = [x for x in lines if len(reached[x[2]]) >= least]
    counts = Counter((leaf, p, w) for _, _, leaf, words in lines for p, w in enumerate(words) if w != "#")
    held = defaultdict(list)
    for text, k, leaf, words in lines:
        plain = [w != "#" for w in words]
        fixed = [w if ok and counts[leaf, p, w] >= least else "" for p, (w, ok) in enumerate(zip(words, plain))]
        if any(fixed) and 3 * sum(map(bool, fixed)) >= 2 * sum(plain):
            held[leaf, tuple(fixed)].append((text, k))
    return {key: got for key, got in held.items() if len({t for t, _ in got}) >= least}


def test_lines_equal_the_model(spark):
    rng = random.Random(4)
    names = ["Ann", "Bob", "Cy", "Dee"]
    kinds = [lambda: f"posted by {rng.choice(names)} {prose(rng, 1)} on day {rng.randrange(99)} for all", lambda: "Read more", lambda: prose(rng, 4),
             lambda: f"{rng.randrange(99)} 12", lambda: f"the {rng.choice(names)} of {rng.choice(names)} went {rng.choice('abc')} way", lambda: " "]
    texts = ["\n".join(rng.choice(kinds)() for _ in range(rng.randrange(1, 7))) for _ in range(150)] + [None, "", "\n"]
    texts += texts[:40]
    going = dropped(spark, texts)
    want = model(texts)
    assert len(want) > 4
    found = defaultdict(list)
    for text, lost in zip(texts, going):
        found[text] = lost
    of = {at: key for key, got in want.items() for at in got}
    assert all((text, k) in of for text, lost in found.items() for k in lost)
    assert Counter(of[text, k] for text, lost in found.items() for k in lost) == {key: len(got) - 1 for key, got in want.items()}


def test_names_short_lines_and_notices_longer_than_the_text(spark):
    # Made-up comments and notices.
    rng = random.Random(7)
    named = [f"{prose(rng, 20)}\nThis comment was posted by {prose(rng, 1)} {prose(rng, 1)} in our public forum for members" for _ in range(60)]
    assert sum(x == [1] for x in dropped(spark, named)) == 59
    short = [f"{prose(rng, 20)}\nShare\nWritten by {prose(rng, 1)}" for _ in range(30)]
    assert Counter(k for x in dropped(spark, short) for k in x) == {1: 29, 2: 29}
    notice = "\n".join(prose(rng, 12) for _ in range(20))
    assert sum(x == list(range(1, 21)) for x in dropped(spark, [f"{prose(rng, 10)}\n{notice}" for _ in range(30)])) == 29
    assert dropped(spark, [f"{prose(rng, 10)}\n{prose(rng, 5)}" for _ in range(40)]) == [[]] * 40


def test_copies_long_texts_and_no_documents(spark):
    copied = prose(random.Random(1), 30) + "\n" + prose(random.Random(2), 9)
    assert dropped(spark, [copied] * 50 + ["word " * 100_000, "x" * 300_000]) == [[]] * 52
    assert line_templates.drop_recurring_lines(spark.createDataFrame([], "doc_id long, text string")).collect() == []
