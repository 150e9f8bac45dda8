"""Helpers shared by the corpus operators."""

from __future__ import annotations

import string
import sys
from collections.abc import Callable

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.session import checkpoint_root

#: What stands between words. Words are of digits, letters and everything outside ASCII.
BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
WORD = BETWEEN.replace("[", "[^", 1)
#: Matches whose positions are summed at a time.
BLOCK = 200
_SEPARATORS = "".join(c for c in map(chr, range(128)) if not c.isalnum())


def ship_with_tasks(module: str) -> None:
    """Send a module's functions with the tasks that call them.

    Executors then need the libraries it imports, but not this package.
    """
    cloudpickle.register_pickle_by_value(sys.modules[module])


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder once and go on from there."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and nothing else."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def words_of(text: Column) -> Column:
    """The words of a text, A-Z lower-cased, as an array; null has none."""
    # One blank for each separator, then a split by a plain blank: no regular
    # expression runs over the text, which takes several times as long.
    text = F.translate(text, _SEPARATORS + string.ascii_uppercase, " " * len(_SEPARATORS) + string.ascii_lowercase)
    return F.coalesce(F.array_remove(F.split(text, " "), ""), F.array())


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Ask for a broadcast join with ``df`` only after counting that it is small.

    ``df`` should be cheap to read again (a checkpoint or a stored table).
    Beyond ``max_rows`` the join shuffles both sides instead.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often its lambdas use it."""
    return F.transform(F.array(value), body)[0]


def _running(sizes: Column) -> Column:
    """The sum of all sizes before each one."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("sums"))
    return F.aggregate(sizes, start, lambda acc, n: F.struct(
        (acc["at"] + n).alias("at"), F.concat(acc["sums"], F.array(acc["at"])).alias("sums")), lambda acc: acc["sums"])


def spans_of(text: Column, pattern: str) -> Column:
    """Start, end and text of every match: array<struct<start:int,end:int,value:string>>.

    Matches are leftmost and do not overlap; positions count code points from 0
    and ends are exclusive. ``pattern`` must not match the empty string. The
    text between matches comes from a split by the same pattern, so positions
    are running sums of lengths. Each step of a running sum copies those before
    it, so they are taken within blocks of matches first, then over the blocks.
    """
    pieces = F.filter(F.arrays_zip(F.split(text, pattern, -1).alias("gap"),
                                   F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value")),
                      lambda p: p["value"].isNotNull())

    def placed(block: Column, start: Column) -> Column:
        starts = _running(F.transform(block, lambda p: F.length(p["gap"]) + F.length(p["value"])))
        return F.transform(F.arrays_zip(block.alias("piece"), starts.alias("at")), lambda p: F.struct(
            (start + p["at"] + F.length(p["piece"]["gap"])).alias("start"),
            (start + p["at"] + F.length(p["piece"]["gap"]) + F.length(p["piece"]["value"])).alias("end"),
            p["piece"]["value"].alias("value")))

    def size(block: Column) -> Column:
        return F.aggregate(block, F.lit(0), lambda n, p: n + F.length(p["gap"]) + F.length(p["value"]))

    blocks = bound(pieces, lambda p: F.transform(
        F.sequence(F.lit(0), F.floor((F.size(p) - 1) / BLOCK).cast("int")), lambda i: F.slice(p, i * BLOCK + 1, BLOCK)))
    found = bound(blocks, lambda b: F.flatten(F.transform(
        F.arrays_zip(b.alias("block"), _running(F.transform(b, size)).alias("start")), lambda x: placed(x["block"], x["start"]))))
    return F.when(text.rlike(pattern), found).otherwise(F.array().cast("array<struct<start:int,end:int,value:string>>"))
