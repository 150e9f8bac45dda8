"""Secrets in documents, found by regular expressions behind a trigram index.

From each rule's expression follows which trigrams a match must hold: a Boolean
query over trigrams (Cox, *Regular Expression Matching with a Trigram Index*,
2012). The index lists the texts that hold each trigram of any rule. Intersecting
the lists leaves a few candidates per rule, and only those are searched. Rules
that force no trigram, such as a run of hexadecimal digits, search every text.
"""

from __future__ import annotations

from itertools import product
from re import _constants as sre
from re import _parser

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.common import ascii_lower, broadcast_if_small, cut_lineage, spans_of
from eventide.sources.tables import read_table

ASSIGNMENT = (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
              r"([A-Za-z0-9+/_.=-]+)")
#: Kinds of secrets, in the order in which spans with one start are listed.
RULES = {
    "assign": ASSIGNMENT,
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"[0-9a-f]{24,}",
    "private_key": r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----",
    "github": r"gh[pousr]_[A-Za-z0-9]{36,}",
    "google": r"AIza[0-9A-Za-z_-]{35}",
    "slack": r"xox[abprs]-[0-9A-Za-z-]{10,}",
    "stripe": r"[rs]k_live_[0-9A-Za-z]{16,}",
    "web_token": r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+",
}
BASE = ("assign", "access", "hex")
#: Alternatives followed while deriving a query; beyond them a part forces nothing.
MAX_STRINGS = 64
MAX_BROADCAST = 1_000_000


def _strings(op, arg) -> set[str] | None:
    """All strings that a part of an expression matches, lower-cased; None if too many."""
    if op is sre.LITERAL:
        return {chr(arg).lower()}
    if op is sre.IN:
        found = [_strings(*x) for x in arg]
        return None if None in found else set().union(*found)
    if op is sre.SUBPATTERN:
        return _sequence(arg[-1])
    if op is sre.BRANCH:
        found = [_sequence(x) for x in arg[1]]
        return None if None in found else set().union(*found)
    if op is sre.MAX_REPEAT and arg[1] == 1:
        found = _sequence(arg[2])
        return found and (found | {""} if arg[0] == 0 else found)
    return None


def _sequence(parts) -> set[str] | None:
    strings = {""}
    for part in parts:
        found = _strings(*part)
        if found is None or len(strings) * len(found) > MAX_STRINGS:
            return None
        strings = {a + b for a, b in product(strings, found)}
    return strings


def trigram_query(pattern: str) -> list[set[frozenset[str]]]:
    """Which trigrams each match of ``pattern`` holds, lower-cased.

    Of every set in the list at least one member must have all its trigrams in
    the text. An empty list means that nothing is forced.
    """
    query: list[set[frozenset[str]]] = []

    def add(strings: set[str]) -> None:
        found = {frozenset(s[i:i + 3] for i in range(len(s) - 2)) for s in strings}
        if all(found):
            query.append({a for a in found if not any(b < a for b in found)})

    def walk(parts) -> None:
        strings = {""}
        for op, arg in parts:
            found = _strings(op, arg)
            if found is not None and len(strings) * len(found) <= MAX_STRINGS:
                strings = {a + b for a, b in product(strings, found)}
                continue
            add(strings)
            strings = found or {""}
            if found is None and op is sre.SUBPATTERN:
                walk(arg[-1])
        add(strings)

    walk(_parser.parse(pattern))
    return query


def _candidates(texts: DataFrame, rules: dict[str, str]) -> DataFrame:
    """Hashes of the texts that pass a rule's trigram query, with the kinds they pass."""
    terms = [(kind, part, option, trigram, len(trigrams))
             for kind, pattern in rules.items()
             for part, options in enumerate(trigram_query(pattern))
             for option, trigrams in enumerate(sorted(options, key=sorted))
             for trigram in trigrams]
    parts = {kind: len(trigram_query(pattern)) for kind, pattern in rules.items()}
    terms = texts.sparkSession.createDataFrame(
        [(*t, parts[t[0]]) for t in terms],
        "kind string, part int, option int, trigram string, trigrams int, parts int")
    listed = F.array(*[F.lit(t) for t in sorted({t for p in rules.values() for part in trigram_query(p)
                                                 for option in part for t in option})])
    lower = texts.select(F.xxhash64("text").alias("candidate"), ascii_lower(F.col("text")).alias("lower"))
    postings = lower.select("candidate", F.explode(F.filter(
        listed, lambda t: F.contains(F.col("lower"), t))).alias("trigram")).distinct()
    return (postings.join(F.broadcast(terms), "trigram")  # a few rows for each rule
            .groupBy("candidate", "kind", "part", "option").agg(
                F.count("*").alias("n"), F.any_value("trigrams").alias("trigrams"),
                F.any_value("parts").alias("parts"))
            .where("n = trigrams").groupBy("candidate", "kind").agg(
                F.countDistinct("part").alias("n"), F.any_value("parts").alias("parts"))
            .where("n = parts").groupBy("candidate").agg(F.collect_set("kind").alias("kinds")))


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 rules: dict[str, str] = RULES) -> DataFrame:
    """One row per document row: the id and spans (start, end, kind), sorted.

    Positions count code points from 0, ends are exclusive. Each kind's matches
    are leftmost and do not overlap; those of different kinds may. An assigned
    value needs six characters. Spans with one start come in the order of
    ``rules``. Null and empty texts have none.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    indexed = {kind: p for kind, p in rules.items() if trigram_query(p)}
    candidates = broadcast_if_small(cut_lineage(_candidates(docs, indexed)), MAX_BROADCAST)
    found = docs.join(candidates, F.xxhash64("text") == F.col("candidate"), "left")

    spans = []
    for order, (kind, pattern) in enumerate(rules.items()):
        matches = spans_of(F.col("text"), pattern)
        if pattern == ASSIGNMENT:
            matches = F.filter(matches, lambda m: F.length(F.regexp_extract(m["value"], ASSIGNMENT, 2)) >= 6)
        if kind in indexed:
            matches = F.when(F.array_contains("kinds", kind), matches)
        spans.append(F.coalesce(F.transform(matches, _named(order, kind)), F.array()))
    return found.select(F.col("id").alias(id_col), F.array_sort(F.concat(*spans)).alias("spans"))


def _named(order: int, kind: str):
    return lambda m: F.struct(m["start"].alias("start"), F.lit(order).alias("order"), m["end"].alias("end"),
                              F.lit(kind).alias("kind"))


def _count(kind: str) -> Column:
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document, how many secrets of each common kind it holds and where all are."""
    found = find_secrets(read_table(spark, sf_dir, "documents", ["doc_id", "text"]))
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE))
    return found.select("doc_id", *map(_count, BASE), F.sha2(_listed(base), 256).alias("base_sha256"),
                        _listed(F.col("spans")).alias("spans"))
