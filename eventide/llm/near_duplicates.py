"""Groups of near-duplicate documents, by a multi-index join of MinHash signatures.

A document is its set of word shingles. Two documents are linked when the
Jaccard similarity of their whole sets reaches the threshold; a group is what
can be reached over links, and its smallest id stays.

1. Documents with equal sets are one node, whatever their number.
2. A node's signature holds ``chunks * CHUNK`` MinHash values of 16 bits. Two
   signatures that differ in at most ``2 * chunks - 1`` values have a chunk
   with at most one difference (pigeonhole), so every chunk is indexed once
   for each value that may be wrong, by the values left. Nodes that meet under
   a key are candidates. This finds every pair under that distance.
3. First each node is compared with the node that meets most others among those
   it meets, then with a few nodes drawn by hash. Confirmed links merge groups, and
   a key whose nodes are all of one group needs no further look. So large groups
   join with few comparisons.
4. The nodes left under a key are compared in blocks inside tasks, which return
   only links that join two groups. No link between groups is missed, and no group
   is expanded into all pairs. A first pass drops nodes by a parity sketch: bit
   ``i`` tells whether an odd number of a node's shingles fall on ``i``. Two sets
   differ in at least as many shingles as their sketches in bits (Mitzenmacher,
   Pagh and Pham, 2014), so no link is dropped.
5. Every link is confirmed on the full shingle sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.common import broadcast_if_small, cut_lineage, ship_with_tasks
from eventide.llm.components import connected_components
from eventide.sources.tables import read_table

ship_with_tasks(__name__)

CHUNK = 5
#: A pair exactly at the threshold is missed with at most this probability.
MISS = 1e-6
#: Bits of a parity sketch.
SKETCH = 1024
#: How a node's partners are chosen in each round: by how many nodes they meet, then by hash.
ROUNDS = [["meets"], [f"xxhash64(node, {i})" for i in range(4)]]
#: Nodes whose ids are broadcast at most (about 50 bytes each); more are shuffled.
MAX_BROADCAST = 1_000_000
#: Texts whose shingles a task holds at a time.
SLICE = 200
#: Nodes that a task compares with as many others at a time.
BLOCK = 500


def chunks_for(similarity: float) -> int:
    """Chunks needed so that some chunk has at most one difference, but for ``MISS``."""
    good = similarity ** CHUNK + CHUNK * similarity ** (CHUNK - 1) * (1 - similarity)
    return max(1, math.ceil(math.log(MISS) / math.log1p(-good))) if good < 1 else 1


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the word shingles of a whole text.

    Words are runs of characters other than ASCII white space, with A-Z
    lower-cased. A text of fewer words is one shingle; no words, no shingles.
    """
    tokens = (text or "").encode("utf-8", "replace").lower().split()
    words = min(words, len(tokens))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, tokens), np.uint64, len(tokens))
    runs = np.full(len(tokens) - words + 1 if tokens else 0, words, np.uint64)
    for i in range(words):  # a multiplication by an odd number and a shift mix each word in
        runs = (runs ^ hashes[i:i + len(runs)]) * np.uint64(0x9E3779B97F4A7C15)
        runs ^= runs >> np.uint64(32)
    return np.unique(runs)


def _digest(hashes: np.ndarray) -> bytes:
    return xxhash.xxh128_digest(hashes.tobytes())


def _signer(words: int, size: int):
    """A column function: a text's shingle count, set digest and signature."""
    rng = np.random.default_rng(7)
    factors = rng.integers(0, 2 ** 63, size, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    offsets = rng.integers(0, 2 ** 63, size, dtype=np.uint64)

    def signature(hashes: np.ndarray) -> np.ndarray:
        least = np.full(size, np.iinfo(np.uint64).max, np.uint64)
        for at in range(0, len(hashes), 8192):  # bounds memory for very long texts
            part = np.multiply.outer(hashes[at:at + 8192], factors) + offsets
            least = np.minimum(least, part.min(axis=0))
        return (least & np.uint64(0xFFFF)).astype(np.int32)

    @F.pandas_udf("n long, node binary, signature array<int>")
    def signed(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            for at in range(0, len(texts), SLICE):
                sets = [shingle_set(text, words) for text in texts.iloc[at:at + SLICE]]
                yield pd.DataFrame({"n": [len(s) for s in sets], "node": [_digest(s) for s in sets],
                                    "signature": [signature(s) for s in sets]})

    return signed


def _keys(signature: Column, chunks: int) -> Column:
    """The index keys: each chunk with each of its values left out in turn."""
    return F.array(*[
        F.xxhash64(F.lit(left_out), *[signature[i] for i in range(c * CHUNK, (c + 1) * CHUNK)
                                      if i != left_out])
        for c in range(chunks) for left_out in range(c * CHUNK, (c + 1) * CHUNK)])


def _parity(hashes: np.ndarray) -> bytes:
    return np.packbits(np.bincount((hashes % np.uint64(SKETCH)).astype(np.int64), minlength=SKETCH) & 1).tobytes()


def _shingle_sets(nodes: DataFrame, docs: DataFrame, words: int) -> DataFrame:
    """The shingle set and parity sketch of each node (columns id, node), from one document that has it."""

    @F.pandas_udf("node binary, shingles array<long>, parity binary")
    def sets(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            for at in range(0, len(texts), SLICE):
                found = [shingle_set(text, words) for text in texts.iloc[at:at + SLICE]]
                yield pd.DataFrame({"node": [_digest(s) for s in found], "shingles": [s.view(np.int64) for s in found],
                                    "parity": [_parity(s) for s in found]})

    wanted = docs.join(broadcast_if_small(nodes, MAX_BROADCAST), "id").select("node", sets("text").alias("s"))
    return cut_lineage(wanted.where("s.node = node").select("node", "s.shingles", "s.parity").dropDuplicates(["node"]))


def _partners(live: DataFrame, ranks: list[str]) -> DataFrame:
    """Pairs (a, b) of each node with the first nodes of other groups that it meets, one for each rank."""
    first = live.groupBy("key").agg(*[F.max(F.struct(F.expr(rank).alias("rank"), "node", "component")).alias(f"first{i}")
                                      for i, rank in enumerate(ranks)])
    other = [F.max(F.when(F.col(f"first{i}.component") != F.col("component"), F.col(f"first{i}"))).alias(f"first{i}")
             for i in range(len(ranks))]
    met = live.join(first, "key").groupBy("node").agg(*other)
    return (met.select("node", F.explode(F.array(*[f"first{i}.node" for i in range(len(ranks))])).alias("other"))
            .where("other IS NOT NULL").select(F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b"))
            .distinct())


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs of nodes (a, b) whose full shingle sets reach the similarity."""
    shared = F.size(F.array_intersect("s", "t"))
    first, second = (sets.select(F.col("node").alias(a), F.col("shingles").alias(s)) for a, s in ("as", "bt"))
    return (pairs.join(first, "a").join(second, "b")
            .where(100 * shared >= percent * (F.size("s") + F.size("t") - shared))
            .select("a", "b"))


def _keys_below(rows: pd.DataFrame) -> np.ndarray:
    """For each row, as bits, which keys below the one of this group its node has."""
    owners, keys = np.repeat(np.arange(len(rows)), rows["keys"].map(len)), np.concatenate(list(rows["keys"]))
    below = keys < rows["key"].iloc[0]
    codes, names = pd.factorize(keys[below])
    has = np.zeros((len(rows), len(names)), bool)
    has[owners[below], codes] = True
    return np.packbits(has, axis=1)


def _near_in_block(percent: int):
    """A function of one group of rows: those whose sketch allows a link to another component.

    A similarity of p percent means (100 + p) * difference <= (100 - p) * (sum of the sizes).
    A pair counts only under the smallest key that both nodes have, so its sets are sent once.
    """

    def near(rows: pd.DataFrame) -> pd.DataFrame:
        parity = np.frombuffer(b"".join(rows["parity"]), np.uint64).reshape(len(rows), -1)
        component, n = rows["component"].factorize()[0], rows["n"].to_numpy()
        left, right = (np.flatnonzero(rows["block"].to_numpy() == rows[side].iloc[0]) for side in ("left", "right"))
        differing = np.bitwise_count(parity[left, None] ^ parity[right]).sum(axis=2, dtype=np.int64)
        may = (100 + percent) * differing <= (100 - percent) * (n[left, None] + n[right])
        may &= component[left, None] != component[right]
        found = np.zeros(len(rows), bool)
        below = _keys_below(rows) if may.any() else None
        for i, partners in zip(left, may):
            if partners.any():
                partners = right[partners]
                partners = partners[~(below[partners] & below[i]).any(axis=1)]
                found[partners] = True
                found[i] |= len(partners) > 0
        return rows.loc[found, ["key", "node", "component", "block", "left", "right"]]

    return near


def _linked_in_block(percent: int):
    """A function of one group of rows: links between its two blocks that join components."""

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        left, right = (rows[rows["block"] == rows[side]] for side in ("left", "right"))
        component = dict(zip(rows["node"], rows["component"].factorize()[0]))
        of_right = np.array([component[n] for n in right["node"]])
        sizes = np.array([len(s) for s in right["shingles"]])
        hashes, owners = np.concatenate(list(right["shingles"])), np.repeat(np.arange(len(right)), sizes)
        order = np.argsort(hashes, kind="stable")
        hashes, owners = hashes[order], owners[order]
        merged = np.arange(len(rows))  # each component's current label
        links = []
        for node, shingles in zip(left["node"], left["shingles"]):
            low, high = np.searchsorted(hashes, shingles, "left"), np.searchsorted(hashes, shingles, "right")
            count = high - low
            at = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + np.repeat(low, count)
            shared = np.bincount(owners[at], minlength=len(right))
            for i in np.flatnonzero(100 * shared >= percent * (len(shingles) + sizes - shared)):
                mine, other = merged[component[node]], merged[of_right[i]]
                if mine != other:
                    merged[merged == other] = mine
                    links.append((node, right["node"].iloc[i]))
        return pd.DataFrame(links, columns=["a", "b"])

    return compare


def _compared(live: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between nodes that share a key but no component, enough to join all groups that belong together."""
    # Nodes that meet under one key often meet under others: equal sets of nodes are compared once.
    keys = live.groupBy("key").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"), F.count("*").alias("size"),
                                   *[F.sum(F.xxhash64("node", F.lit(i)).cast("decimal(20)")).alias(f"sum{i}") for i in (0, 1)])
    keys = keys.groupBy("size", "sum0", "sum1").agg(F.min("key").alias("key"), F.first("blocks").alias("blocks"))
    live = cut_lineage(live.join(keys, "key"))
    sketches = sets.select("node", F.size("shingles").alias("n"), "parity").join(
        live.groupBy("node").agg(F.collect_list("key").alias("keys")), "node")  # a node has chunks * CHUNK keys at most
    placed = (live.withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
              .withColumn("facing", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select("key", "node", "component", "block", F.least("block", "facing").alias("left"),
                      F.greatest("block", "facing").alias("right")))
    near = placed.join(sketches, "node").groupBy(
        "key", "left", "right").applyInPandas(
        _near_in_block(percent), "key long, node binary, component binary, block int, left int, right int")
    return near.join(sets.select("node", "shingles"), "node").groupBy("key", "left", "right").applyInPandas(
        _linked_in_block(percent), "a binary, b binary")


def _between_groups(live: DataFrame, groups: DataFrame) -> DataFrame:
    """The rows under keys where components still meet, with each node's component by ``groups``."""
    live = live.drop("component").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    mixed = (live.groupBy("key").agg(F.min("component").alias("least"), F.max("component").alias("most"))
             .where("least < most").select("key"))
    return cut_lineage(live.join(mixed, "key"))


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          words: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: the id column, n_shingles, component_id and kept.

    ``percent`` is the least Jaccard similarity of linked documents, in
    percent. ``component_id`` is the smallest id of the group; ``kept`` is true
    for rows with that id. Texts that are null or have no words have no
    shingles and form no group: they are kept. Repeated rows are returned each.
    A row without an id is no group's smallest; it is kept only if its group
    has no id at all. Other columns of ``docs`` are not read.
    """
    chunks = chunks_for(percent / 100)
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    signed = cut_lineage(docs.select("id", _signer(words, chunks * CHUNK)("text").alias("s"))
                         .select("id", "s.*"))
    # Any id will do to find a node's text again; those without one are never read back.
    nodes = cut_lineage(signed.where("n > 0 AND id IS NOT NULL").dropDuplicates(["node"]))
    postings = nodes.select("node", F.explode(_keys(F.col("signature"), chunks)).alias("key"))
    shared = postings.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    live = cut_lineage(postings.join(shared, "key"))
    meets = live.groupBy("node").agg(F.sum("size").alias("meets"))
    sets = _shingle_sets(nodes.join(meets, "node").select("id", "node"), docs, words)
    live = cut_lineage(live.drop("size").join(meets, "node").withColumn("component", F.col("node")))

    links = live.select(F.col("node").alias("a"), F.col("node").alias("b")).limit(0)
    for ranks in [*ROUNDS, None]:
        new = _confirmed(_partners(live, ranks), sets, percent) if ranks else _compared(live, sets, percent)
        links = cut_lineage(links.union(new))
        groups = connected_components(links)
        if ranks:
            live = _between_groups(live, groups)

    found = signed.select("id", "n", "node").join(groups, "node", "left").withColumn(
        "component", F.coalesce("component", "node"))
    least = found.where("n > 0").groupBy("component").agg(F.min("id").alias("component_id"))
    component_id = F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("id"))
    return found.join(least, "component", "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("id")).alias("kept"))


def keep_one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with the smallest id of each group of near-duplicates, and of repeated rows one.

    Documents without words are all kept, and so are those without an id.
    Different texts may share an id.
    """
    key = F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("digest"))
    keyed = docs.withColumn("_key", F.when(F.col(id_col).isNotNull(), key))
    kept = near_duplicate_groups(keyed, "_key", text_col, words, percent).where("kept").select("_key").distinct()
    named = keyed.where(F.col("_key").isNotNull()).join(cut_lineage(kept), "_key", "left_semi")
    return named.dropDuplicates(["_key"]).select(*docs.columns).union(docs.where(F.col(id_col).isNull()))


def document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles."""
    return near_duplicate_groups(read_table(spark, sf_dir, "documents", ["doc_id", "text"]),
                                 words=3, percent=85)
