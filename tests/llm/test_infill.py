"""Fill-in-the-middle examples against a plain version."""

import hashlib
import random
import re

import numpy as np

from eventide.llm import infill

ODD = [(1, None), (2, ""), (3, "one"), (3, "one"), (None, "a b"), (5, "x <M> y"), (6, "é😀 it's\r\n\x00 ok"), (7, "a" * 5000 + "  " + "b" * 3000)]


def plain_version(doc_id, text, number=1):
    text = text or ""
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"{number}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return doc_id, number, len(units), "plain", None, None, text
    p, m, s = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    form, out = ("spm", f"<S>{s}<P>{p}<M>{m}") if h[3] % 100 < 20 else ("psm", f"<P>{p}<S>{s}<M>{m}")
    return doc_id, number, len(units), form, len(p), len(m), out


def test_parts_and_restored_texts(spark):
    rng = random.Random(1)
    rows = [*ODD, *((i, "".join(rng.choices(["word", " ", "é", "<", "P>", "\n", "Z"], k=rng.randrange(60)))) for i in range(10, 150))]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id LONG, text STRING, id STRING")
    made = infill.fill_in_middle(docs, passes=(1, 2))
    got = made.withColumn("text", infill.restore(made.output, made.form)).collect()
    assert sorted((tuple(r[:7]) for r in got), key=str) == sorted((plain_version(*r, p) for r in rows for p in (1, 2)), key=str)
    assert sorted(r.text for r in got) == sorted((t or "") for _, t in rows for _ in (1, 2))
    assert {r.form for r in got} == {"plain", "psm", "spm"}
    assert infill.fill_in_middle(docs.limit(0)).count() == 0


def test_index_is_exact_and_small():
    rng = np.random.default_rng(1)
    words = np.cumsum(rng.integers(1, 12, 50_000))
    for offsets in (np.array([0]), np.array([0, 10 ** 6, 10 ** 6 + 1]), words, np.concatenate([words, words[-1] + 10 ** 7 + words * 40])):
        index = infill.RankIndex(offsets)
        assert (index[np.arange(len(offsets))] == offsets).all()
    assert len(infill.RankIndex(words).first) < 500
