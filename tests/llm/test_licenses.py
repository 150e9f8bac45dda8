"""Licence notices against a plain scan of all positions."""

import random
import re

from eventide.llm import licenses

ODD = [(900, None), (901, ""), (902, " \n\t "), (903, "license"), (903, "license"), (None, "MIT license")]


def words(text):
    return re.findall(r"[0-9a-z\x80-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_phrases_are_found_wherever_they_stand(spark):
    rng = random.Random(4)
    parts = ["mit", "MIT", "License", "license.", "apache", "general public", "Public", "é", "x", "\n"]
    rows = [*ODD, *((i, " ".join(rng.choices(parts, k=rng.randrange(40)))) for i in range(200)), (300, "mit license " * 3000)]
    expected = []
    for i, text in rows:
        w = words(text)
        expected.append((i, len(w), sorted(
            (k, label) for label, phrase in licenses.PHRASES for p in [words(phrase)]
            for k in range(len(w)) if w[k:k + len(p)] == p)))
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id LONG, text STRING, id STRING")
    got = licenses.find_licenses(docs, licenses.PHRASES).collect()
    assert sorted(((r.doc_id, r.n_words, [(s.start, s.label) for s in r.spans]) for r in got), key=str) == sorted(expected, key=str)
    assert licenses.find_licenses(docs.limit(0), licenses.PHRASES).count() == 0


def test_changed_notices_are_one_span(spark):
    notice = licenses.NOTICES[0][1]
    given = words(notice)
    changed = [*given[:20], "kindly", *given[20:40], *given[42:]]
    texts = ["a b " + notice + " c", " ".join(["x"] * 7 + changed), " ".join(given[:15]), (notice + " and ") * 2, " ".join(reversed(given))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id INT, text STRING")
    got = {r.doc_id: [(s.start, s.end, s.label) for s in r.spans] for r in licenses.find_licenses(docs, licenses.NOTICES).collect()}
    n = len(given)
    assert got == {0: [(2, 2 + n, "mit")], 1: [(7, 6 + n, "mit")], 2: [], 3: [(0, n, "mit"), (n + 1, 2 * n + 1, "mit")], 4: []}
