"""Tokens of two tokenizers aligned over the same texts, by interval coalescing.

Both tokenizers cut a text's bytes into tokens. All tokens are sorted by start,
with the running maximum of their ends: where a token starts at that maximum,
both have a boundary, and a new group begins. Within a group, each token of the
one is linked to those of the other that it overlaps.

The links are stored once. The number of documents that hold each linked pair of
ids is counted over the whole corpus, and then looked up for every document.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.common import broadcast_if_small, cut_lineage, ship_with_tasks
from eventide.llm.token_counts import default_tokenizer, load_encoding
from eventide.session import work_dir
from eventide.sources.tables import read_table

ship_with_tasks(__name__)

#: Pairs of ids that are broadcast at most (about 40 bytes each); more are shuffled.
MAX_BROADCAST = 1_000_000
#: Texts whose links a task holds at a time.
SLICE = 200


def coalesce(starts: np.ndarray, ends: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of tokens by group and tokenizer, and each one's group in that order.

    ``second`` tells the tokens of the second tokenizer. A group begins where a
    token starts at or behind the ends of all before it.
    """
    order = np.lexsort((second, starts))
    reach = np.maximum.accumulate(ends[order])
    group = np.cumsum(np.append(True, starts[order][1:] >= reach[:-1])[:len(order)])
    within = np.lexsort((starts[order], second[order], group))
    return order[within], group[within]


def overlaps(starts_a: np.ndarray, ends_a: np.ndarray, starts_b: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions (a, b) of all pairs of tokens that share a byte."""
    first, behind = np.searchsorted(ends_b, starts_a, "right"), np.searchsorted(starts_b, ends_a, "left")
    count = behind - first
    a = np.repeat(np.arange(len(starts_a)), count)
    return a, np.arange(len(a)) - np.repeat(np.cumsum(count) - count, count) + np.repeat(first, count)


def _marked(size: int) -> np.ndarray:
    """The ids below ``size`` as text, behind each of the marks between tokens."""
    return np.array([mark + str(i) for mark in ",|;" for i in range(size)], object)


def _written(marked: np.ndarray, ids: np.ndarray, second: np.ndarray, group: np.ndarray) -> str:
    """Groups as ``a1,a2|b1;a3|b2,b3``."""
    mark = np.where(np.diff(group, prepend=1), 2, np.diff(second, prepend=0) != 0)
    return "".join(marked[mark * (len(marked) // 3) + ids])[1:]


def _piece_bytes(model: sentencepiece.SentencePieceProcessor) -> list[bytes]:
    return [bytes([int(p[3:-1], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode()
            for i in range(model.vocab_size()) for p in [model.id_to_piece(i)]]


def aligned(text: Column, byte_tokenizer: str, piece_tokenizer: str) -> Column:
    """The alignment of each text as a struct.

    It has n_a, n_b, n_groups, n_links, groups (a digest), and the distinct pairs
    of linked ids (``a << 32 | b``) with how often each is linked. Texts that a
    tokenizer doesn't give back byte by byte have no tokens. The paths hold on
    every machine.
    """
    load = load_encoding.__wrapped__  # the cached form would need this package on executors

    def align(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoding, model = load(byte_tokenizer), sentencepiece.SentencePieceProcessor(model_file=piece_tokenizer)
        pieces = _piece_bytes(model)
        sizes_a = np.zeros(encoding.n_vocab, np.int64)
        for token in encoding.token_byte_values():
            sizes_a[encoding.encode_single_token(token)] = len(token)
        sizes_b = np.array([len(p) for p in pieces])
        marked = _marked(max(len(sizes_a), len(sizes_b)))

        def one(text: str | None) -> tuple:
            target = (" " + text).encode() if text else b""
            a, b = (encoding.encode_to_numpy(" " + text, disallowed_special=()), model.encode(text)) if text else ([], [])
            # The first tokenizer keeps every byte, so its length tells enough.
            if not text or b"".join([pieces[i] for i in b]) != target or sizes_a[a].sum() != len(target):
                return 0, 0, 0, 0, "", [], []
            a, b = a.astype(np.int64), np.array(b)
            ends_a, ends_b = np.cumsum(sizes_a[a]), np.cumsum(sizes_b[b])
            starts_a, starts_b = ends_a - sizes_a[a], ends_b - sizes_b[b]
            ids, second = np.append(a, b), np.repeat([0, 1], [len(a), len(b)])
            order, group = coalesce(np.append(starts_a, starts_b), np.append(ends_a, ends_b), second)
            at_a, at_b = overlaps(starts_a, ends_a, starts_b, ends_b)
            pairs, times = np.unique(a[at_a] << 32 | b[at_b], return_counts=True)
            groups = hashlib.sha256(_written(marked, ids[order], second[order], group).encode()).hexdigest()
            return len(a), len(b), int(group[-1]), len(at_a), groups, pairs, times

        for texts in batches:
            for at in range(0, len(texts), SLICE):
                yield pd.DataFrame([one(t) for t in texts.iloc[at:at + SLICE]], columns=[
                    "n_a", "n_b", "n_groups", "n_links", "groups", "pairs", "times"])

    return F.pandas_udf(align, "n_a long, n_b long, n_groups long, n_links long, groups string, "
                               "pairs array<long>, times array<int>")(text)


def pair_counts(pairs: DataFrame) -> DataFrame:
    """How many rows hold each pair in ``pairs`` (an array column of that name), and whether that is its first id's most."""
    counts = cut_lineage(pairs.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("held"))
                         .withColumn("a", F.shiftright("pair", 32)))
    most = counts.groupBy("a").agg(F.max("held").alias("most"))
    return cut_lineage(counts.join(most, "a").select("pair", "held", (F.col("held") == F.col("most")).alias("best")))


def align_tokenizers(docs: DataFrame, byte_tokenizer: str, piece_tokenizer: str, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """One row per document row: the id and how its two tokenizations relate.

    n_a, n_b, n_groups and n_links count tokens, groups and links; ``groups`` is a
    SHA-256 digest of the ids by group. A pair of ids counts for as many rows as
    hold it linked: count_sum adds these over a row's links, n_best counts the
    links whose pair no other pair of its first id exceeds. Null and empty texts
    have no tokens: zeros and an empty digest. Repeated rows and rows without an
    id are returned each. Other columns of ``docs`` are not read.
    """
    spark = docs.sparkSession
    folder = work_dir(spark, "alignment")
    (docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
                 aligned(F.col(text_col), byte_tokenizer, piece_tokenizer).alias("x"))
     .select("row", "id", "x.*").write.parquet(folder))
    found = spark.read.parquet(folder)
    counts = broadcast_if_small(pair_counts(found), MAX_BROADCAST)
    kept = ["row", "id", "n_a", "n_b", "n_groups", "n_links", "groups"]
    links = found.select(*kept, F.explode_outer(F.arrays_zip("pairs", "times")).alias("link"))
    links = links.select(*kept, "link.pairs", "link.times").join(counts, F.col("pairs") == F.col("pair"), "left")
    total = F.coalesce(F.sum(F.col("times") * F.col("held")), F.lit(0))
    best = F.coalesce(F.sum(F.when(F.col("best"), F.col("times"))), F.lit(0))
    summed = links.groupBy("row").agg(*[F.first(c).alias(c) for c in kept[1:]], best.alias("n_best"), total.alias("count_sum"))
    return summed.select(F.col("id").alias(id_col), *kept[2:6], "n_best", "count_sum", "groups")


def document_alignment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How the tokens of two public vocabularies relate in every document."""
    byte_tokenizer = default_tokenizer()
    piece_tokenizer = os.path.join(os.path.dirname(byte_tokenizer), "piece_bpe_32k.model")
    found = align_tokenizers(read_table(spark, sf_dir, "documents", ["doc_id", "text"]), byte_tokenizer, piece_tokenizer)
    return found.withColumnRenamed("groups", "groups_sha256")
