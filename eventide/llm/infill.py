"""Fill-in-the-middle examples: a text in three parts, the middle one last.

A text is cut between its units (runs of the letters A-Z, or single other
characters), at ranks drawn from its id. A learned index finds the offset of a
rank: the offsets of all units lie near a few straight lines, so the index keeps
these and, for each offset, its distance from the line in one byte. It is built
once for each text and answers the cuts of every pass over the corpus.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.common import ship_with_tasks
from eventide.sources.tables import read_table

ship_with_tasks(__name__)

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Percent of texts that stay plain, and percent of the others that start with their suffix.
PLAIN, SUFFIX_FIRST = 10, 20
#: The largest distance of an offset from its line. With rounding it must fit one signed byte.
ERROR = 100


def unit_ends(text: str) -> np.ndarray:
    """Offsets between the units of a text, in code points, from 0 to its length."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = (points | 32) - np.uint32(ord("a")) < 26
    ends = np.ones(len(points) + 1, bool)
    ends[1:-1] = ~(letter[:-1] & letter[1:])
    return np.flatnonzero(ends)


class RankIndex:
    """The offset of each rank in a rising sequence, from line segments and residuals.

    A segment goes on as long as one slope from its first offset passes within
    ``ERROR`` of all others.
    """

    def __init__(self, offsets: np.ndarray):
        first, slope, at = [], [], 0
        while at < len(offsets):
            size = 1024
            while True:
                rise = offsets[at + 1:at + size] - offsets[at]
                steps = np.arange(1, len(rise) + 1)
                least = np.maximum.accumulate((rise - ERROR) / steps)
                most = np.minimum.accumulate((rise + ERROR) / steps)
                fitting = int(np.searchsorted(least > most, True))
                if fitting < len(rise) or at + size >= len(offsets):
                    break
                size *= 2
            first.append(at)
            slope.append((least[fitting - 1] + most[fitting - 1]) / 2 if fitting else 0.0)
            at += fitting + 1
        self.first, self.slope = np.array(first), np.array(slope)
        self.base = offsets[self.first]
        self.residuals = (offsets - self._predict(np.arange(len(offsets)))).astype(np.int8)

    def _predict(self, ranks: np.ndarray) -> np.ndarray:
        segment = np.searchsorted(self.first, ranks, "right") - 1
        return self.base[segment] + np.rint(self.slope[segment] * (ranks - self.first[segment])).astype(np.int64)

    def __len__(self) -> int:
        return len(self.residuals)

    def __getitem__(self, ranks: np.ndarray) -> np.ndarray:
        return self._predict(ranks) + self.residuals[ranks]


def _cut(texts: pd.Series, draws: pd.Series) -> pd.DataFrame:
    """Units of each text, and the offset for each draw."""
    rows = []
    for text, drawn in zip(texts, draws):
        index = RankIndex(unit_ends(text))
        rows.append((len(index) - 1, index[np.asarray(drawn, np.int64) % len(index)]))
    return pd.DataFrame(rows, columns=["n", "cuts"])


def restore(output: Column, form: Column) -> Column:
    """The text of an output of ``fill_in_middle``."""
    def between(start: str, end: str) -> Column:
        return F.substring_index(F.substring_index(output, start, -1), end, 1)

    middle = F.substring_index(output, MIDDLE, -1)
    return (F.when(form == "psm", F.concat(between(PREFIX, SUFFIX), middle, between(SUFFIX, MIDDLE)))
            .when(form == "spm", F.concat(between(PREFIX, MIDDLE), middle, between(SUFFIX, PREFIX)))
            .otherwise(output))


def fill_in_middle(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   passes: tuple[int, ...] = (1,)) -> DataFrame:
    """One row per document row and pass: the id, pass, n, form, prefix_chars, middle_chars and output.

    ``n`` counts the units. ``form`` is psm (prefix, suffix, middle), spm (suffix
    first) or plain: ``output`` is then the text, and the lengths are null. Texts
    that are empty or hold one of the marks stay plain; null counts as empty.
    Equal ids are cut at equal ranks; a null id counts as an empty one. Other
    columns of ``docs`` are not read.
    """
    text, cuts = F.col("text"), F.col("cuts")
    name = F.coalesce(F.col(id_col).cast("string"), F.lit(""))
    digests = F.array(*[F.sha2(F.concat(F.lit(f"{p}:"), name), 256) for p in passes])
    numbers = F.transform(digests, lambda d: F.transform(F.array(*[F.lit(1 + 8 * i) for i in range(4)]), lambda i: F.conv(
        F.substring(d, i, F.lit(8)), 16, 10).cast("long")))
    cutter = F.pandas_udf(_cut, "n long, cuts array<long>")
    drawn = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"),
                        numbers.alias("numbers"))
    cut = drawn.select("id", "text", "numbers", cutter("text", F.flatten(F.transform(
        "numbers", lambda d: F.slice(d, 1, 2)))).alias("cut"))
    each = cut.select("id", "text", "cut.n", F.explode(F.arrays_zip(
        F.array(*map(F.lit, passes)).alias("pass"), F.col("numbers").alias("numbers"),
        F.transform("numbers", lambda _, i: F.slice("cut.cuts", 2 * i + 1, 2)).alias("cuts"))).alias("p"))
    each = each.select("id", "text", "n", "p.pass", "p.numbers", F.array_sort("p.cuts").alias("cuts"))

    marked = F.contains(text, F.lit(PREFIX)) | F.contains(text, F.lit(SUFFIX)) | F.contains(text, F.lit(MIDDLE))
    plain = (text == "") | marked | (F.col("numbers")[2] % 100 >= 100 - PLAIN)
    form = F.when(plain, "plain").when(F.col("numbers")[3] % 100 < SUFFIX_FIRST, "spm").otherwise("psm")
    each = each.withColumn("form", form)
    prefix = F.substring(text, F.lit(1), cuts[0].cast("int"))
    middle = F.substring(text, (cuts[0] + 1).cast("int"), (cuts[1] - cuts[0]).cast("int"))
    suffix = F.substring(text, (cuts[1] + 1).cast("int"), F.length(text))
    output = (F.when(F.col("form") == "plain", text)
              .when(F.col("form") == "psm", F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle))
              .otherwise(F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle)))
    parted = F.col("form") != "plain"
    return each.select(F.col("id").alias(id_col), "pass", "n", "form", F.when(parted, cuts[0]).alias("prefix_chars"),
                       F.when(parted, cuts[1] - cuts[0]).alias("middle_chars"), output.alias("output"))


def infilled_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document as an example of one pass, with digests of its output and of the text rebuilt from that."""
    cut = fill_in_middle(read_table(spark, sf_dir, "documents", ["doc_id", "text"]))
    return cut.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                      F.sha2(restore(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
