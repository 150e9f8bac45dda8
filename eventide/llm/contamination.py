"""Benchmark passages in training documents, by a hash set of word n-grams.

Every run of ten words of a benchmark item is a window; an item of fewer words
is one window. The windows, a small table of known size, are broadcast as a
hash set.

A first pass finds the documents worth a close look. Wherever a window of ``n``
words stands in a text, it covers a whole block of ``(n + 1) // 2`` words that
starts at a multiple of that length. So only every fifth run of a text is looked
up among all runs of the windows. The second pass looks up every position of the
texts found and compares whole windows, so a hit is never a hash collision.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.common import BETWEEN, WORD, bound, broadcast_if_small, cut_lineage, words_of
from eventide.sources.tables import read_table

WINDOW = 10
#: Windows that are broadcast at most (about 100 bytes each); more are shuffled.
MAX_BROADCAST = 1_000_000


def _runs(words: Column, count: Column, length: int = WINDOW, step: int = 1) -> Column:
    """Up to ``length`` words from each ``step``-th of the first ``count`` positions, blank-separated."""
    # A slice taken for each position would copy the whole text each time.
    ahead = F.arrays_zip(*[F.slice(words, k + 1, F.size(words)).alias(f"w{k}") for k in range(length)])
    chosen = F.filter(F.slice(ahead, 1, count), lambda _, i: i % step == 0)
    return F.when(count > 0, F.transform(chosen, lambda w: F.concat_ws(" ", *[w[f"w{k}"] for k in range(length)]))
                  ).otherwise(F.array())


def benchmark_windows(benchmark: DataFrame, item_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """Each distinct window (run, length in words) with the items that have it, as strings."""
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), words_of(F.col(text_col)).alias("words"))
    size = F.size("words")
    positions = F.when(size > WINDOW, size - WINDOW + 1).otherwise(F.least(size, F.lit(1)))
    return (items.select("item", F.least(size, F.lit(WINDOW)).alias("length"),
                         F.explode(_runs(F.col("words"), positions)).alias("run"))
            .groupBy("run", "length").agg(F.collect_set("item").alias("items")))


def _suspects(texts: DataFrame, windows: DataFrame) -> DataFrame:
    """Hashes of the texts (column ``text``) that share a block of words with a window."""
    block = F.floor((F.col("length") + 1) / 2).cast("int")
    lengths = [r[0] for r in windows.select(block).distinct().collect()]  # ten at most
    words = F.split("run", " ")
    known = cut_lineage(windows.select(F.explode(F.transform(  # ten words at most
        F.sequence(F.lit(1), F.size(words) - block + 1),
        lambda i: F.array_join(F.slice(words, i, block), " "))).alias("block")).distinct())
    words = texts.select(F.xxhash64("text").alias("suspect"), words_of(F.col("text")).alias("words"))
    blocks = F.concat(F.array(), *[_runs(F.col("words"), F.size("words"), n, n) for n in lengths])
    return (words.select("suspect", F.explode(blocks).alias("block"))
            .join(broadcast_if_small(known, MAX_BROADCAST), "block", "left_semi")
            .select("suspect").distinct())


def find_contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """One row per document row: the id, n_words, items and spans.

    ``spans`` are the disjoint runs of words that lie in an occurrence of a
    window (start, end; end exclusive), ``items`` the sorted ids of the
    benchmark items found. Null and empty texts have no words. Repeated rows and
    rows without an id are returned each. Items without an id mark words but
    are not listed.
    """
    windows = cut_lineage(benchmark_windows(benchmark))
    full = windows.where(F.col("length") == WINDOW).select("run", F.col("items").alias("full_items"))
    short = windows.where(F.col("length") < WINDOW).select(
        F.substring_index("run", " ", 1).alias("first"), F.concat("run", F.lit(" ")).alias("short_run"),
        F.col("length").alias("short_length"), F.col("items").alias("short_items"))

    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    suspects = broadcast_if_small(cut_lineage(_suspects(docs, windows)), MAX_BROADCAST)
    rows = docs.withColumn("row", F.monotonically_increasing_id())
    words = rows.join(suspects, F.xxhash64("text") == F.col("suspect"), "left").select(
        "row", "id", "suspect", words_of(F.col("text")).alias("words"))
    # Both before the rows are multiplied, so that none of them carries its whole text.
    runs = words.select("row", "id", F.size("words").cast("long").alias("n_words"), _runs(
        F.col("words"), F.when(F.col("suspect").isNotNull(), F.size("words"))).alias("runs"))
    runs = runs.select("row", "id", "n_words", F.posexplode_outer("runs").alias("pos", "run"))
    found = runs.join(broadcast_if_small(full, MAX_BROADCAST), "run", "left").join(
        broadcast_if_small(short, MAX_BROADCAST),
        (F.substring_index("run", " ", 1) == F.col("first"))
        & F.concat("run", F.lit(" ")).startswith(F.col("short_run")), "left")
    # A document's first position stays in any case, so that every row is returned.
    length = F.when(F.col("full_items").isNotNull(), F.lit(WINDOW)).otherwise(F.col("short_length"))
    # A run of fewer than ten words at a text's end equals no full window, which has ten.
    hit = F.when(length.isNotNull(), F.struct(F.col("pos").alias("start"), (F.col("pos") + length).alias("end")))
    found = (found.where(length.isNotNull() | (F.coalesce("pos", F.lit(0)) == 0))
             .groupBy("row", "id").agg(
                 F.any_value("n_words").alias("n_words"), F.collect_set(hit).alias("hits"),
                 F.collect_set("full_items").alias("full"), F.collect_set("short_items").alias("short")))
    items = F.array_sort(F.array_distinct(F.flatten(F.concat("full", "short"))))
    return found.select(F.col("id").alias(id_col), "n_words", items.alias("items"),
                        _merged(F.col("hits")).alias("spans"))


def _merged(hits: Column) -> Column:
    """Overlapping and touching spans as one."""
    # A window has few words, so all words hit are a short list.
    hit = F.sort_array(F.array_distinct(F.flatten(F.transform(hits, lambda s: F.sequence(s["start"], s["end"] - 1)))))

    def spans(at: Column) -> Column:
        starts = F.filter(at, lambda w, i: ~F.get(at, i - 1).eqNullSafe(w - 1))
        ends = F.filter(at, lambda w, i: ~F.get(at, i + 1).eqNullSafe(w + 1))
        return F.transform(F.arrays_zip(starts.alias("start"), ends.alias("last")),
                           lambda s: F.struct(s["start"].alias("start"), (s["last"] + 1).alias("end")))

    return bound(hit, spans)


def decontaminate(docs: DataFrame, benchmark: DataFrame, text_col: str = "text",
                  spans_only: bool = False) -> DataFrame:
    """``docs`` without the documents that hold a benchmark window.

    With ``spans_only`` all documents stay and only the words of benchmark
    windows go, with the separators before them. Texts are recognised by their
    digest, so ids may be null or repeat; columns keep their names and order.
    """
    found = find_contamination(docs.select(F.md5(text_col).alias("digest"), text_col), benchmark, "digest", text_col)
    found = found.where(F.size("spans") > 0).select(
        F.col("digest").alias("_digest"), F.col("spans").alias("_spans")).dropDuplicates(["_digest"])
    keyed = docs.withColumn("_digest", F.md5(text_col))
    if not spans_only:
        return keyed.join(found, "_digest", "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])
    text = F.col(text_col)
    # Cut where a separator follows a word: each piece is a word with the separators before it.
    pieces = F.split(text, f"(?<={WORD})(?={BETWEEN})")
    kept = F.filter(pieces, lambda _, i: ~F.exists("_spans", lambda s: (i >= s["start"]) & (i < s["end"])))
    cleaned = F.when(F.col("_spans").isNull(), text).otherwise(F.array_join(kept, ""))
    joined = keyed.join(found, "_digest", "left")
    return joined.select(*[cleaned.alias(c) if c == text_col else F.col(f"`{c}`") for c in docs.columns])


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document, how many of its words repeat a benchmark item, and which items."""
    found = find_contamination(read_table(spark, sf_dir, "documents", ["doc_id", "text"]),
                               read_table(spark, sf_dir, "benchmark", ["item_id", "text"]))
    n_hit = F.aggregate("spans", F.lit(0), lambda n, s: n + s["end"] - s["start"]).cast("long")
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (n_hit > 0).alias("contaminated"))
