"""Mixing sources towards target weights, by temperature.

A source's weight is its share of all tokens raised to an exponent. At 1 the
mixture is that of the corpus; towards 0 small sources gain. The exponent is
found by bisection, so that no source repeats more often than allowed. The
budget is the least at which every document is seen once. Each pass over a
source is a new permutation, and all passes are dealt evenly over blocks of the
training order, so each block has the target weights.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.common import broadcast_if_small, cut_lineage
from eventide.llm.token_counts import default_tokenizer, tokens_in
from eventide.sources.tables import read_table

#: A source repeats at most this often for one pass over the largest.
REPEATS = 2.0
BLOCK_TOKENS = 1_000_000
#: Parts of a source's permutation whose tokens are counted, to end its last pass on budget.
PARTS = 256
MAX_BROADCAST = 1_000_000


def passes_by_source(tokens: dict[str, int], exponent: float) -> dict[str, float]:
    """How often each source is seen if its weight is its token share to the ``exponent``.

    Scaled so that the source seen least is seen once. Sources without tokens are seen once.
    """
    seen = {s: float(n) ** (exponent - 1) for s, n in tokens.items() if n}
    least = min(seen.values(), default=1.0)
    return {s: seen[s] / least if s in seen else 1.0 for s in tokens}


def bisect_exponent(fits: Callable[[float], bool]) -> float:
    """The smallest exponent from 0 to 1 that ``fits``, which holds at 1 and from some point on."""
    low, high = 0.0, 1.0
    if fits(low):
        return low
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (low, middle) if fits(middle) else (middle, high)
    return high


def _uniform(*parts: Column) -> Column:
    return (F.shiftrightunsigned(F.xxhash64(*parts), 11)).cast("double") / 2.0 ** 53


def mix_sources(docs: DataFrame, repeats: float = REPEATS, block_tokens: int = BLOCK_TOKENS,
                id_col: str = "doc_id", source_col: str = "source", text_col: str = "text",
                seed: int = 7, tokens_col: str | None = None) -> DataFrame:
    """``docs`` with mix_pass, mix_block and mix_order, one row each time a document is seen.

    Reading by (mix_block, mix_order) gives the training order. Every row is
    seen at least once. Rows without a source form a source of their own; empty
    and null texts count no tokens. Rows that repeat an id and text share their
    places. The number of sources must be small: one row for each reaches the driver.
    A corpus mixed before is mixed anew: its three columns are replaced.
    ``tokens_col`` holds each row's token count, if known; otherwise the texts are
    counted by the vocabulary in ``TOKENIZER_DIR``.
    """
    docs = docs.drop("mix_pass", "mix_block", "mix_order")
    counted = F.col(tokens_col) if tokens_col else tokens_in(F.col(text_col), default_tokenizer())
    place = _uniform(F.lit(seed), F.col(id_col), F.xxhash64(text_col))
    keyed = docs.select("*", F.coalesce(F.col(source_col).cast("string"), F.lit("\0")).alias("_source"),
                        place.alias("_place"))
    keyed = keyed.withColumn("_part", F.floor(F.col("_place") * PARTS).cast("int"))
    parts = cut_lineage(keyed.select("_source", "_part", counted.alias("tokens"))
                        .groupBy("_source", "_part").agg(F.sum("tokens").alias("tokens")))
    tokens = {s: n for s, n in parts.groupBy("_source").agg(F.sum("tokens")).collect()}
    exponent = bisect_exponent(lambda e: max(passes_by_source(tokens, e).values(), default=1.0) <= repeats)
    passes = passes_by_source(tokens, exponent)
    blocks = max(1, round(sum(n * passes[s] for s, n in tokens.items()) / block_tokens))

    # Which share of each part belongs to the last, incomplete pass.
    plan = docs.sparkSession.createDataFrame([(s, passes[s], tokens[s]) for s in tokens],
                                             "_source string, _passes double, _tokens long")
    earlier = Window.partitionBy("_source").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("tokens").over(earlier), F.lit(0))
    left = (F.col("_passes") % 1) * F.col("_tokens") - F.col("before")
    cuts = parts.withColumn("before", before).join(F.broadcast(plan), "_source").select(
        "_source", "_part", "_passes",
        F.least(F.greatest(left / F.greatest("tokens", F.lit(1)), F.lit(0.0)), F.lit(1.0)).alias("_cut"))
    cuts = broadcast_if_small(cut_lineage(cuts), MAX_BROADCAST)

    whole = F.floor("_passes").cast("int")
    again = (F.col("_place") * PARTS - F.col("_part") < F.col("_cut")).cast("int")
    seen = keyed.join(cuts, ["_source", "_part"]).withColumn(
        "mix_pass", F.explode(F.sequence(F.lit(0), whole + again - 1)))
    order = _uniform(F.lit(seed + 1), "mix_pass", F.col(id_col), F.xxhash64(text_col))
    # A whole pass takes one share of the training order, the last one what remains.
    at = (F.col("mix_pass") + order * F.least(F.col("_passes") - F.col("mix_pass"), F.lit(1.0))) / F.col("_passes")
    return seen.withColumn("_at", at * blocks).select(
        *[F.col(f"`{c}`") for c in docs.columns], "mix_pass",
        F.floor("_at").cast("long").alias("mix_block"), (F.col("_at") % 1).alias("mix_order"))


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The training order of all documents, small sources repeated up to twice."""
    docs = read_table(spark, sf_dir, "documents", ["doc_id", "source", "text"])
    # Counted once; a digest tells texts apart from there on.
    counted = cut_lineage(docs.select("doc_id", "source", F.xxhash64("text").alias("digest"),
                                      tokens_in(F.col("text"), default_tokenizer()).alias("n_tokens")))
    return mix_sources(counted, text_col="digest", tokens_col="n_tokens").select(
        "doc_id", "source", "n_tokens", "mix_pass", "mix_block", "mix_order")
