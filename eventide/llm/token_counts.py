"""Exact token counts of documents of any length.

Texts are encoded by a byte-level BPE vocabulary. A very long text is encoded in
overlapping chunks, so memory stays bounded. Two neighbouring chunks are joined
where both have a token boundary between a word and white space. Such a boundary
is stable: the pattern that cuts a text before the merges never reaches across
it, so the tokens on either side are those of the whole text. Where an overlap
holds no such place, it is widened until it does.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.common import ship_with_tasks
from eventide.sources.tables import read_table

ship_with_tasks(__name__)

#: The pattern by which byte-level BPE files without one of their own cut texts.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK, OVERLAP = 200_000, 1_000
CONTEXT = 1024


@cache
def load_encoding(path: str) -> tiktoken.Encoding:
    """The vocabulary of a byte-level BPE file in the JSON format of ``tokenizers``.

    Its ids follow the order of its merges, so they serve as ranks; counts are
    those of ``tokenizers``, at several times the speed.
    """
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    if spec["model"]["type"] != "BPE" or spec["pre_tokenizer"]["type"] != "ByteLevel" or spec["normalizer"]:
        raise ValueError(f"{path} is not a plain byte-level BPE file")
    # The format writes each byte as a printable character: its own, or one from U+0100 on.
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in plain} | {
        chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(byte_of[c] for c in token): rank
             for token, rank in spec["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


def count_tokens(text: str, token_lengths: Callable[[str], np.ndarray],
                 chunk: int = CHUNK, overlap: int = OVERLAP) -> int:
    """Tokens of ``text``, encoded ``chunk`` characters at a time.

    ``token_lengths`` gives the bytes of each token of a text, in order.
    """
    total = begin = counted = 0  # the chunk begins at begin; tokens before counted are in total
    size, wide = chunk, overlap
    ends = np.cumsum(token_lengths(text[:size]))
    while begin + size < len(text):
        end = begin + size
        if end - wide <= counted:  # no stable boundary in the whole chunk: a longer one
            size, wide = 2 * size, overlap
            ends = np.cumsum(token_lengths(text[begin:begin + size]))
            continue
        start = end - wide
        following = np.cumsum(token_lengths(text[start:start + chunk]))
        for match in re.finditer(r"(?<=\S)(?=\s)", text[start:end]):
            cut = start + match.start()
            here, there = (len(text[a:cut].encode()) for a in (begin, start))
            if here in ends and there in following:
                done = len(text[begin:counted].encode())
                total += int(((ends > done) & (ends <= here)).sum())
                begin, counted, ends, size, wide = start, cut, following, chunk, overlap
                break
        else:
            wide *= 2
    return total + int((ends > len(text[begin:counted].encode())).sum())


def default_tokenizer() -> str:
    """The path of the vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def tokens_in(text: Column, tokenizer: str) -> Column:
    """The number of tokens in ``text``; null and empty texts have none.

    ``tokenizer`` is the path of the vocabulary on every machine. Special
    strings in a text count as one token; none are added.
    """
    load = load_encoding.__wrapped__  # the cached form would need this package on executors

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoding = load(tokenizer)

        def lengths(text: str) -> np.ndarray:
            tokens = encoding.encode(text, allowed_special="all")
            return np.fromiter(map(len, encoding.decode_tokens_bytes(tokens)), np.int64, len(tokens))

        for texts in batches:
            yield pd.Series([len(encoding.encode(t, allowed_special="all")) if len(t) <= CHUNK
                             else count_tokens(t, lengths) for t in texts], dtype="int64")

    return count(F.coalesce(text, F.lit("")))


def token_counts(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document row: the id, n_bytes (UTF-8) and n_tokens, as ``tokens_in`` counts them.

    Null and empty texts have no bytes. Ids may be null or repeat.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(F.col(id_col).alias(id_col), F.octet_length(text).cast("long").alias("n_bytes"),
                       tokens_in(text, tokenizer).alias("n_tokens"))


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokens of every document, and which exceed a context of 1,024."""
    counts = token_counts(read_table(spark, sf_dir, "documents", ["doc_id", "text"]), default_tokenizer())
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT)
