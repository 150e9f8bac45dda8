"""Corpus operators against brute force, on small rows made up for the tests."""

import os
import random
import re
import time

from pyspark.sql import functions as F

from eventide.llm import (contamination, fingerprints, mixing, near_duplicates, personal_data, perspectives, secrets,
                          token_counts, toxicity, url_filter)

WORDS = [f"w{i}" for i in range(400)]
#: Null and empty texts, white space, a repeated row, a missing id.
ODD = [(900, None), (901, ""), (902, " \n\t "), (903, "one"), (903, "one"), (None, "one two")]


def docs(spark, rows):
    """Documents with a column whose name clashes with the operators' own."""
    return spark.createDataFrame([(*r, "x") for r in rows], "doc_id LONG, text STRING, id STRING")


def near_copies():
    """Texts with groups of exact and near copies, one of them large."""
    rng, rows = random.Random(3), []
    for group, size in ((0, 60), (1, 5), (2, 1), (3, 1)):
        base = rng.choices(WORDS, k=80)
        for _ in range(size):
            words = base[:]
            for _ in range(rng.choice((0, 0, 1, 2, 4))):
                words[rng.randrange(80)] = rng.choice(WORDS)
            rows.append((len(rows), " ".join(words)))
    return rows


def test_near_duplicate_groups_match_all_pairs(spark):
    rows = near_copies() + ODD
    sets = [set(near_duplicates.shingle_set(t, 3).tolist()) for _, t in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 85 * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    least = {}
    for (i, _), g in zip(rows, group):
        least[g] = min((x for x in (least.get(g), i) if x is not None), default=None)
    expected = sorted(((i, len(s), least[g] if s else i) for (i, _), s, g in zip(rows, sets, group)), key=str)
    found = near_duplicates.near_duplicate_groups(docs(spark, rows), words=3, percent=85).collect()
    assert sorted(((r.doc_id, r.n_shingles, r.component_id) for r in found), key=str) == expected
    assert near_duplicates.near_duplicate_groups(docs(spark, []), words=3, percent=85).count() == 0


def test_shingle_sets_tell_all_runs_of_words_apart():
    rng = random.Random(8)
    texts = ["", " ", "a", "a a", "a a a", "a a a a", "b a", "a b", *(" ".join(rng.choices("aBcé", k=rng.randrange(9))) for _ in range(300))]
    plain, hashed = {}, {}
    for text in texts:
        w = text.replace("B", "b").split()
        key = frozenset(tuple(w[i:i + 3]) for i in range(max(1, len(w) - 2) if w else 0))
        found = tuple(near_duplicates.shingle_set(text, 3).tolist())
        assert len(found) == len(key) and plain.setdefault(key, found) == found and hashed.setdefault(found, key) == key


def test_different_documents_may_share_an_id(spark):
    a, b, c = (" ".join(WORDS[k:k + 40]) for k in (0, 100, 200))
    rows = [(1, a), (2, a), (2, b), (2, c), (2, c), (2, c + " end"), *ODD]
    kept = [(r.doc_id, r.text) for r in near_duplicates.keep_one_per_group(docs(spark, rows)).collect()]
    assert {(1, a), (2, b)} <= set(kept) and (2, a) not in kept
    assert len([t for _, t in kept if t and t.startswith(c)]) == 1 and len(kept) == 3 + 5


def test_contamination_matches_a_scan_of_all_windows(spark):
    rng = random.Random(5)
    items = [(i, " ".join(rng.choices(WORDS, k=n))) for i, n in enumerate((30, 12, 10, 4, 1, 0))] + [(7, None)]
    rows = [(i, " ".join(rng.choices(WORDS, k=60))) for i in range(20)]
    rows += [(30, "Start, " + items[0][1].upper() + "! end"), (31, " ".join(items[1][1].split()[1:]) + " é"),
             (32, "é " + items[3][1]), (33, items[2][1] + " " + items[2][1])] + ODD
    words = lambda t: re.findall(r"[0-9a-z\x80-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    windows = [(i, w[k:k + 10]) for i, t in items for w in [words(t)] for k in range(max(1, len(w) - 9)) if w]
    expected = []
    for i, t in rows:
        w, hit, found = words(t), set(), set()
        for item, x in windows:
            for k in range(len(w) - len(x) + 1):
                if w[k:k + len(x)] == x:
                    hit |= set(range(k, k + len(x)))
                    found.add(str(item))
        expected.append((i, len(w), len(hit), ",".join(sorted(found))))
    benchmark = spark.createDataFrame(items, "item_id LONG, text STRING")
    got = contamination.find_contamination(docs(spark, rows), benchmark).collect()
    assert sorted(((r.doc_id, r.n_words, sum(s.end - s.start for s in r.spans), ",".join(r["items"])) for r in got),
                  key=str) == sorted(expected, key=str)

    clean = contamination.decontaminate(docs(spark, rows), benchmark)
    assert clean.columns == ["doc_id", "text", "id"] and clean.count() == sum(not e[2] for e in expected)
    cut = {r.doc_id: r.text for r in contamination.decontaminate(docs(spark, rows), benchmark, spans_only=True).collect()}
    assert cut[30].startswith("Start") and items[0][1].split()[3].upper() not in cut[30].split()


def test_secrets_match_their_expressions(spark):
    # Credentials made up for the test.
    texts = ['token = "abc123def"', "PASSWORD:x password=short1", "id AKIA" + "A1" * 8 + ", " + "0af" * 9,
             "secret=token:abcdef é😀 api-key: 1 apikey='zzzzzz'", "ghp_" + "a" * 36, "no secret here"]
    rows = list(enumerate(texts)) + ODD
    rules = {k: secrets.RULES[k] for k in secrets.RULES}
    expected = []
    for i, t in rows:
        found = [(m.start(), n, m.end(), kind) for n, (kind, p) in enumerate(rules.items())
                 for m in re.finditer(p, t or "") if kind != "assign" or len(m[2]) >= 6]
        expected.append((i, sorted(found)))
    got = [(r.doc_id, [tuple(s) for s in r.spans]) for r in secrets.find_secrets(docs(spark, rows)).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)


def test_trigram_queries():
    assert secrets.trigram_query("[0-9a-f]{24,}") == []
    assert secrets.trigram_query("AKIA[A-Z0-9]+") == [{frozenset({"aki", "kia"})}]


def test_pseudonyms_keep_format_and_links(spark):
    # Personal data made up for the test.
    text = "a.b@mail.example.com +1 (456) 555-2186 4111111111111111 16.120.181.235 2021-02-28 4111111111111112"
    rows = personal_data.pseudonymise(docs(spark, [(1, text), (2, "x " + text), *ODD]), "key").collect()
    one, two = (next(r.text for r in rows if r.doc_id == i) for i in (1, 2))
    assert two == "x " + one
    assert not set(text.split()[:1] + text.split()[3:7]) & set(one.split())
    assert one.endswith(" 4111111111111112")  # no valid card number
    assert re.fullmatch(r"user-\w{16}@example\.com \+1 \(\d{3}\) \d{3}-\d{4} 4\d{15} [\d.]+ \d{4}-\d\d-\d\d \d{16}", one)
    assert sorted((r.text for r in rows if r.doc_id not in (1, 2)), key=str) == sorted((t for _, t in ODD), key=str)


def test_all_forms_of_dates_and_phone_numbers_are_replaced_and_linked(spark):
    # Dates and phone numbers made up for the test. Those of one line are the same.
    same = [["2021-02-28", "2021-02-28T10:15", "28.02.2021", "02/28/2021", "28/02/2021", "28.2.2021", "2021/02/28"],
            ["2021-03-04", "04.03.2021", "03/04/2021", "4.3.2021", "4-3-2021", "3/4/2021"],
            ["+15551234567", "5551234567", "15551234567", "(555) 123-4567", "+1 555 123 4567", "1-555-123-4567"],
            ["+44 20 7946 0958", "+442079460958", "020 7946 0958", "+44 (0)20 7946 0958", "0044 20 7946 0958",
             "(020) 7946 0958", "02079460958"],
            ["+33 6 12 34 56 78", "06 12 34 56 78", "0612345678", "06.12.34.56.78"], ["+49 30 1234567", "030/1234567"]]
    forms = [(k, form) for k, line in enumerate(same) for form in line]
    got = personal_data.pseudonymise(docs(spark, [(i, f"on {f} 12 x") for i, (_, f) in enumerate(forms)]), "key")
    new = {forms[r.doc_id]: r.text[3:-5] for r in got.collect()}
    shape = lambda text: re.sub(r"\d", "0", text)
    assert [f for (_, f), t in new.items() if f == t or (shape(f) != shape(t) and not re.search(r"\b\d[./-]", f))] == []

    def plain(k, form, text):
        if k > 1:
            return re.sub(r"^(00|\+)?(1(?=\d{10}$)|44|33|49)?0?", "", re.sub(r"[^\d+]", "", text))
        a, b, c = map(int, re.findall(r"\d+", text)[:3])
        day_first = form[2:3] != "/" and form[1:2] != "/" or form.startswith("28/")
        return (a, b, c) if a > 31 else (c, b, a) if day_first else (c, a, b)

    assert [len({plain(*f, t) for f, t in new.items() if f[0] == k}) for k in range(len(same))] == [1] * len(same)
    period = personal_data.pseudonymise(docs(spark, [(1, "01.02.2021-28.02.2021 31.02.2021")]), "key").first().text
    assert "2021-" not in period and "28.02.2021" not in period and period.endswith(" 31.02.2021")


def test_every_day_gets_a_day_of_its_own(spark):
    days = spark.range(146097).select(F.date_add(F.lit("1800-01-01").cast("date"), F.col("id").cast("int")).alias("d"))
    moved = days.select("d", personal_data._other_day(F.col("d"), "k").alias("e"))
    assert moved.agg(F.count_distinct("e"), F.year(F.min("e")), F.year(F.max("e"))).first()[:] == (146097, 1800, 2199)
    assert moved.where((F.day("d") <= 12) != (F.day("e") <= 12)).count() == 0


def test_permutation_is_one_to_one(spark):
    moved = spark.range(189 * 7).select(personal_data.permute(F.col("id"), 189, 7, "k").alias("x"))
    assert sorted(r.x for r in moved.collect()) == list(range(189 * 7))


def test_fingerprints_estimate_and_merge(spark):
    rows = near_copies()[:12] + ODD
    prints = docs(spark, rows).select("doc_id", "text", fingerprints.fingerprint(F.col("text")).alias("p"))
    found = [(r.text, r.p) for r in prints.collect()]
    assert len({tuple(p) for t, p in found if t == "one"}) == 1 and all(p == [] for t, p in found if not (t or "").strip())
    merged = fingerprints.merge(prints.withColumn("g", F.lit(1)), "p", "g").first()
    assert merged.p == sorted({h for _, p in found for h in p})[:fingerprints.K]
    a = prints.where("doc_id = 0").select(F.col("p").alias("a")).crossJoin(prints.where("doc_id = 903").limit(1).select("p"))
    assert tuple(a.select(fingerprints.resemblance(F.col("a"), F.col("a")), fingerprints.resemblance(F.col("a"), F.col("p"))).first()) == (1.0, 0.0)


def test_mixing_shows_everything_and_repeats_small_sources(spark):
    rows = [(i, "a b c d", "big") for i in range(300)] + [(1000 + i, "a b c d", "small") for i in range(30)]
    rows += [(i, t, None) for i, t in ODD]
    table = spark.createDataFrame(rows, "doc_id LONG, text STRING, source STRING")
    mixed = mixing.mix_sources(table, repeats=1.5, block_tokens=200)
    seen = {r.source: r.n for r in mixed.groupBy("source").agg(F.count("*").alias("n")).collect()}
    # The smallest source (four tokens, without a name) sets the exponent: it may repeat 1.5 times.
    tokens = {"big": 1200, "small": 120, None: 4}
    passes = mixing.passes_by_source(tokens, mixing.bisect_exponent(
        lambda e: max(mixing.passes_by_source(tokens, e).values()) <= 1.5))
    assert seen["big"] == 300 and abs(seen["small"] - 30 * passes["small"]) <= 1 and seen[None] >= len(ODD)
    assert mixed.select("doc_id").distinct().count() == table.select("doc_id").distinct().count()
    assert mixing.mix_sources(table.limit(0)).count() == 0
    assert mixing.mix_sources(mixed.where("mix_pass = 0"), repeats=1.5, block_tokens=200).columns == mixed.columns


def test_mixing_counts_texts_without_blanks_in_full(spark):
    rows = [(i, "a b c d " * 10, "spaced") for i in range(40)] + [(100 + i, "今日は天気" * 40, "unspaced") for i in range(40)]
    table = spark.createDataFrame(rows, "doc_id LONG, text STRING, source STRING")
    seen = {r.source: r["count"] for r in mixing.mix_sources(table).groupBy("source").count().collect()}
    assert seen["unspaced"] == 40 and seen["spaced"] > 60


def test_each_speaker_becomes_the_assistant(spark):
    # A conversation made up for the test.
    turns = [(1, 0, "system", "rules"), (1, 1, "ann", "hi"), (1, 2, "bob", "héllo"), (1, 2, "bob", "héllo"), (1, 3, "ann", None),
             (2, 0, "system", "alone"), (3, None, None, "x")]
    got = perspectives.rotate_perspectives(spark.createDataFrame(turns, "conv_id LONG, turn INT, role STRING, text STRING"))
    rows = {r.perspective: r for r in got.collect()}
    assert set(rows) == {"ann", "bob"}
    said = {who: [r.text[s.start:s.end] for s in r["mask"]] for who, r in rows.items()}
    assert said == {"ann": ["hi<|end|>\n", "<|end|>\n"], "bob": ["héllo<|end|>\n"]}
    assert rows["ann"].text.startswith("<|system|>\nrules<|end|>\n<|assistant|>\nhi") and "<|user:bob|>" in rows["ann"].text


def test_every_speaker_sees_every_part_of_a_long_conversation(spark):
    # A conversation made up for the test: cy speaks once.
    said = [(1, k, "cy" if k == 700 else ("ann", "bob")[k % 2], f"turn {k}") for k in range(1200)]
    turns = spark.createDataFrame([*said, (None, 0, "dee", "alone")], "conv_id LONG, turn INT, role STRING, text STRING")
    got = perspectives.rotate_perspectives(turns).collect()
    assert sorted((r.part, r.perspective) for r in got if r.conv_id) == [(p, s) for p in range(3) for s in ("ann", "bob", "cy")]
    for speaker in ("ann", "bob", "cy"):
        parts = [r for r in sorted(got, key=lambda r: r.part) if r.conv_id and r.perspective == speaker]
        assert [t.split("<")[0] for r in parts for t in r.text.split("|>\n")[1:] if t.startswith("turn")] == [t for *_, t in said]
        learnt = [r.text[s.start:s.end].split("<")[0] for r in parts for s in r["mask"]]
        assert learnt == [t for _, _, who, t in said if who == speaker]
    assert [r.perspective for r in got if r.conv_id is None] == ["dee"]


def test_texts_with_many_matches_take_time_in_proportion(spark):
    # Digests made up for the test.
    def seconds(n):
        table = docs(spark, [(1, "é " + ", ".join(["0af" * 9] * n))])
        start = time.monotonic()
        spans = secrets.find_secrets(table).first().spans
        assert len(spans) == n and (spans[-1].start, spans[-1].end) == (2 + 29 * (n - 1), 2 + 29 * n - 2)
        return time.monotonic() - start

    seconds(10)
    assert seconds(100_000) < 30 + 4 * seconds(25_000)


def test_token_counts_in_chunks_equal_those_of_the_library(spark):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    whole, encoding, rng = Tokenizer.from_file(path), token_counts.load_encoding(path), random.Random(1)
    lengths = lambda t: token_counts.np.array([len(b) for b in encoding.decode_tokens_bytes(
        encoding.encode(t, allowed_special="all"))], int)
    parts = ["ab", "é", "  ", "\n", " ", "don't", "12", "<|endoftext|>", "😀", "x" * 70, "ing ", "!?"]
    for _ in range(100):
        text = "".join(rng.choices(parts, k=rng.randrange(200)))
        assert token_counts.count_tokens(text, lengths, 60, 12) == len(whole.encode(text, add_special_tokens=False))
    got = token_counts.token_counts(docs(spark, ODD), path).collect()
    assert {r.doc_id: r.n_tokens for r in got}[901] == 0 and len(got) == len(ODD)


def test_toxicity_sees_through_disguises(spark):
    # Insults and labels made up for the test.
    rng = random.Random(2)
    rows = [(i, " ".join(rng.choices(WORDS, k=30) + ["zorglub"] * (i % 5 == 0))) for i in range(200)]
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i, _ in rows], "doc_id LONG, toxic INT")
    model = toxicity.learn_toxicity(docs(spark, rows), labels)
    tests = docs(spark, [(1, "w1 w2 z0rg1ub w3"), (1, "w1 w2 ZОRGLUB"), (2, "w1 w2 w3"), *ODD])
    scores = toxicity.with_toxicity(tests, model).select("doc_id", "score").collect()
    assert all((r.score >= 0.3) == (r.doc_id == 1) for r in scores)


def test_url_rules(spark):
    urls = ["http://a.example.com/en/1", "https://WWW.example.com/en/x?y", "http://b.net/es/", "http://b.net/de/#/es/",
            "http://com", "no url", None, "x://net.org/fr/", "http://c.com/?q://net/es/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id LONG, url STRING")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(pages).collect()}
    assert got == {0: ("a.example.com", "/en/1", "example.com/en/", "block"),
                   1: ("www.example.com", "/en/x", "www.example.com/en/", "allow"), 2: ("b.net", "/es/", "net/es/", "block"),
                   3: ("b.net", "/de/", None, "allow"), 4: ("com", "", None, "allow"), 5: ("", "", None, "allow"),
                   6: ("", "", None, "allow"), 7: ("net.org", "/fr/", None, "allow"), 8: ("c.com", "/", "com/", "allow")}
