"""Bottom-k fingerprints: small summaries of documents that can be compared and merged.

A fingerprint holds the ``K`` smallest hashes of a text's distinct five-word
shingles. From two of them follow the resemblance and containment of the texts,
from one the number of distinct shingles, and the smallest hashes of several
fingerprints are the fingerprint of all parts together. With fewer than ``K``
shingles every figure is exact; beyond, the error of a resemblance is about
``0.5 / sqrt(K)`` at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

K = 64
WORDS = 5
_SPACE = "\t\n\v\f\r"


def fingerprint(text: Column, k: int = K) -> Column:
    """The sorted smallest shingle hashes of ``text``: array<long>.

    Words are separated by ASCII white space. A text of fewer than five words is
    one shingle; null texts and texts without words have an empty fingerprint.
    """
    words = F.array_remove(F.split(F.translate(text, _SPACE, " " * len(_SPACE)), " "), "")
    hashes = F.element_at(F.transform(F.array(F.coalesce(words, F.array())), lambda w: F.when(
        F.size(w) > 0, F.transform(F.sequence(F.lit(1), F.greatest(F.size(w) - (WORDS - 1), F.lit(1))),
                                   lambda i: F.xxhash64(F.slice(w, i, WORDS))))), 1)
    return F.slice(F.sort_array(F.array_distinct(F.coalesce(hashes, F.array().cast("array<long>")))), 1, k)


def resemblance(a: Column, b: Column, k: int = K) -> Column:
    """Estimated Jaccard similarity, 0 to 1. Two empty fingerprints resemble fully."""
    least = F.slice(F.sort_array(F.array_union(a, b)), 1, k)
    return F.when(F.size(least) == 0, 1.0).otherwise(
        F.size(F.array_intersect(least, F.array_intersect(a, b))) / F.size(least))


def distinct_shingles(a: Column, k: int = K) -> Column:
    """Estimated number of distinct shingles; exact below ``k``."""
    share = (F.element_at(a, -1).cast("double") + 2.0 ** 63) / 2.0 ** 64
    return F.when(F.size(a) < k, F.size(a).cast("double")).otherwise((k - 1) / share)


def containment(a: Column, b: Column, k: int = K) -> Column:
    """Estimated share of the shingles of ``a`` that ``b`` has too. An empty ``a`` is contained."""
    alike, n = resemblance(a, b, k), distinct_shingles(a, k)
    shared = alike / (1 + alike) * (n + distinct_shingles(b, k))
    return F.when(F.size(a) == 0, 1.0).otherwise(F.least(shared / n, F.lit(1.0)))


def merge(prints: DataFrame, column: str, *by: str, k: int = K, salts: int = 256) -> DataFrame:
    """One fingerprint for each group of rows, as if their texts' shingles were one set.

    Each group is first merged in ``salts`` parts, so a group with a large share
    of the rows is spread over many tasks.
    """
    def smallest(rows: DataFrame, *keys: str) -> DataFrame:
        union = F.array_distinct(F.flatten(F.collect_set(column)))
        return rows.groupBy(*keys).agg(F.slice(F.sort_array(union), 1, k).alias(column))

    salted = prints.select(*by, column, F.pmod(F.xxhash64(column), F.lit(salts)).alias("_salt"))
    return smallest(smallest(salted, *by, "_salt"), *by)


def as_text(a: Column) -> Column:
    """A fingerprint as a string of 16 hexadecimal digits for each hash."""
    return F.array_join(F.transform(a, lambda h: F.lpad(F.hex(h), 16, "0")), "")
