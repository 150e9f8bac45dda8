"""Toxicity scores from a weighted lexicon, matched by an Aho-Corasick automaton.

Texts are folded first: letters in disguise (homoglyphs, digits and signs used
as letters) become plain ones, so ``1d10t`` is read as ``idiot``. The lexicon holds
beginnings of words that labelled toxic texts have far more often than others.
All terms are matched in one pass over a text; their weights are summed, set
against the text's length and turned into a probability. Terms inside an
exception phrase don't count.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.llm.common import cut_lineage, ship_with_tasks
from eventide.sources.tables import read_table

ship_with_tasks(__name__)

#: Cyrillic and Greek letters that look like Latin ones, and digits and signs read as letters.
HOMOGLYPHS = dict(zip("аеорсухіјѕԁһвкмтнαοενικρτυ", "aeopcyxijsdhbkmthaoevikptu"))
SUBSTITUTES = dict(zip("013457@$", "oieastas"))
#: Harmless phrases that hold a term.
EXCEPTIONS = ("trash can", "trash bag", "trash bin", "clown fish", "idiot proof", "pond scum", "scum line",
              "stupid question", "worthless stock")
#: Labelled texts to learn from, at most.
SAMPLE = 10_000
#: Beginnings of words considered, in letters; whole words always are.
BEGINNINGS = (4, 5, 6)
#: A term's least share of the toxic texts (but 3 texts), and how many times that in others it must be.
SUPPORT, RATIO = 0.005, 10.0
THRESHOLD = 0.3

_FOLD = {c: " " for c in range(128) if not chr(c).isalnum()}
_FOLD |= {ord(a): b for a, b in (HOMOGLYPHS | SUBSTITUTES).items()}


def fold(text: str | None) -> str:
    """Lower-case plain letters, words separated and enclosed by blanks."""
    return f" {(text or '').lower().translate(_FOLD)} "


@F.pandas_udf(T.ArrayType(T.StringType()))
def _terms(texts: pd.Series) -> pd.Series:
    def terms(text: str | None) -> list[str]:
        words = set(fold(text).split())
        return list({f" {w[:n]}" for w in words for n in BEGINNINGS if len(w) > n} | {f" {w} " for w in words})
    return texts.map(terms)


@dataclass
class ToxicityModel:
    """Weights by term, and the two numbers that make a sum a probability."""

    weights: dict[str, float]
    slope: float = 1.0
    offset: float = -3.0

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for term, weight in self.weights.items():
            found.add_word(term, (len(term), weight))
        for phrase in EXCEPTIONS:
            found.add_word(fold(phrase), (len(fold(phrase)), None))
        found.make_automaton()
        return found

    def density(self, text: str | None, automaton: ahocorasick.Automaton) -> float:
        """Weights of a text's terms, the heaviest for each word, over the root of its length."""
        folded = fold(text)
        words: dict[int, float] = {}
        spared: list[tuple[int, int]] = []
        for end, (length, weight) in automaton.iter(folded):
            start = end - length + 1
            if weight is None:
                spared.append((start, end))
            else:
                words[start] = max(words.get(start, 0.0), weight)
        total = sum(w for at, w in words.items() if not any(a <= at < b for a, b in spared))
        return total / np.sqrt(10 + folded.count(" ")) if total else 0.0


def learn_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> ToxicityModel:
    """Fit a model to labels (id, ``toxic`` 0 or 1), from at most ``SAMPLE`` texts in the order of a hash.

    Term counts are made by Spark; only the lexicon and one number for each
    sampled text reach the driver. Since a term needs its share of the toxic texts,
    the lexicon has at most ``1 / SUPPORT`` times the terms of such a text. Without toxic texts
    the lexicon is empty and every text scores low.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    ids = (labels.select(F.col(id_col).alias("id"), "toxic").where("toxic IS NOT NULL").dropDuplicates(["id"])
           .join(docs.select("id"), "id", "left_semi").orderBy(F.xxhash64("id")).limit(SAMPLE))
    sample = cut_lineage(docs.join(F.broadcast(cut_lineage(ids)), "id").select("text", "toxic"))
    n_toxic, n_rest = sample.agg(F.count_if(F.col("toxic") == 1), F.count_if(F.col("toxic") == 0)).first()
    toxic = (F.col("toxic_texts") + 0.5) / (n_toxic + 1)
    rest = (F.col("other_texts") + 0.5) / (n_rest + 1)
    counts = (sample.select("toxic", F.explode(_terms("text")).alias("term")).groupBy("term")
              .agg(F.sum(F.col("toxic").cast("long")).alias("toxic_texts"), F.count_if(F.col("toxic") == 0).alias("other_texts"))
              .where((F.col("toxic_texts") >= max(3, SUPPORT * n_toxic)) & (toxic / rest >= RATIO))
              .select("term", F.log(toxic / rest).alias("weight")))
    model = ToxicityModel(dict(map(tuple, counts.collect())))
    scored = sample.select("toxic", _density(model)("text").alias("x")).toPandas()
    model.slope, model.offset = _fit(scored["x"].to_numpy(), scored["toxic"].to_numpy(float))
    return model


def _fit(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Logistic regression on one variable, with a weak penalty that keeps it finite."""
    slope, offset = 1.0, -3.0
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(slope * x + offset, -30, 30)))
        w = p * (1 - p)
        gradient = np.array([(x * (y - p)).sum() - 0.1 * slope, (y - p).sum() - 0.1 * offset])
        hessian = np.array([[(w * x * x).sum() + 0.1, (w * x).sum()], [(w * x).sum(), w.sum() + 0.1]])
        step = np.linalg.solve(hessian, gradient)
        slope, offset = slope + np.clip(step[0], -2, 2), offset + np.clip(step[1], -2, 2)
    return float(slope), float(offset)


def _density(model: ToxicityModel):
    @F.pandas_udf("double")
    def density(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        automaton = model.automaton()
        for texts in batches:
            yield texts.map(lambda t: model.density(t, automaton)).astype("float64")
    return density


def with_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """``docs`` with a score from 0 to 1 for each whole text.

    Null and empty texts hold no term and score like any harmless text. Rows
    are scored one by one, so ids may be null or repeat.
    """
    x = _density(model)(F.col(text_col))
    return docs.withColumn(score_col, 1 / (1 + F.exp(-(model.slope * x + model.offset))))


def held_out(id_col: str = "doc_id"):
    """A quarter of the ids, by checksum, whose labels are never learnt."""
    return F.crc32(F.col(id_col).cast("string")) % 4 == 2


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The toxicity of every document, by a model that never saw the held-out labels."""
    docs = read_table(spark, sf_dir, "documents", ["doc_id", "text"])
    labels = read_table(spark, sf_dir, "labels", ["doc_id", "toxic"])
    model = learn_toxicity(docs, labels.where(~held_out()))
    return with_toxicity(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
