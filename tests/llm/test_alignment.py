"""Aligned tokenizers against a plain comparison of all byte ranges."""

import hashlib
import os
import random
from collections import Counter

from eventide.llm import alignment


def plain_version(texts, folder):
    import sentencepiece
    from tokenizers import Tokenizer
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))

    def ranges(ids, sizes):
        ends = [sum(sizes[:i + 1]) for i in range(len(ids))]
        return [(i, e - n, e) for i, n, e in zip(ids, sizes, ends)]

    found = []
    for text in texts:
        a = first.encode(" " + text, add_special_tokens=False) if text else None
        b = second.encode(text, out_type=str) if text else []
        pieces = [bytes([int(p[3:5], 16)]) if len(p) == 6 and p.startswith("<0x") else p.replace("▁", " ").encode() for p in b]
        if not text or b"".join(pieces) != (" " + text).encode():
            found.append((0, 0, 0, "", []))
            continue
        # Each character of a token's text stands for one byte.
        a = ranges(a.ids, [len(t) for t in a.tokens])
        assert a[-1][2] == len((" " + text).encode())
        b = ranges(second.encode(text), [len(p) for p in pieces])
        cuts = sorted({e for *_, e in a} & {e for *_, e in b})
        groups = ["|".join(",".join(str(i) for i, s, e in side if low <= s and e <= high) for side in (a, b))
                  for low, high in zip([0, *cuts], cuts)]
        links = [(i, j) for i, s, e in a for j, t, f in b if s < f and t < e]
        found.append((len(a), len(b), len(groups), hashlib.sha256(";".join(groups).encode()).hexdigest(), links))
    held = Counter(p for *_, links in found for p in set(links))
    most = Counter()
    for (i, _), n in held.items():
        most[i] = max(most[i], n)
    return [(*f[:3], len(f[4]), sum(held[p] == most[p[0]] for p in f[4]), sum(held[p] for p in f[4]), f[3]) for f in found]


def test_alignment_matches_all_byte_ranges(spark):
    folder, rng = os.environ["TOKENIZER_DIR"], random.Random(2)
    parts = ["the ", "tokenizer", " aligned", "é", "今日は", "😀", "  ", "\n", "12345", "<s>", "<|endoftext|>", "<0x41>", "\t", "don't "]
    texts = [None, "", "same", "same", " ", "a▁b", "\x00", "x" * 3000]
    texts += ["".join(rng.choices(parts, k=rng.randrange(1, 40))) for _ in range(80)]
    rows = [(None if i == 2 else i, t, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id LONG, text STRING, id STRING")
    paths = [os.path.join(folder, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    got = [tuple(r) for r in alignment.align_tokenizers(docs, *paths).collect()]
    assert sorted(got, key=str) == sorted(((i, *p) for (i, *_), p in zip(rows, plain_version(texts, folder))), key=str)
    assert alignment.align_tokenizers(docs.limit(0), *paths).count() == 0
