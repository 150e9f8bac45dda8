"""Event-time lateness judged in arrival order.

A streaming engine with one watermark for all keys drops or re-fires rows by
the largest event time seen *before* each row arrives. Replaying a stored log
with the same rules needs, for every row, ``M`` = the maximum event time over
all rows earlier in arrival order: a running maximum over a global order.

A window function without ``partitionBy`` would pull the whole log into one
task. Instead :func:`prior_max` runs a parallel prefix scan:

1. range-partition the (narrow) rows by the arrival order into ``blocks``
   contiguous blocks and pin that assignment with a reliable checkpoint
   (range bounds come from sampling, so they must not be recomputed);
2. inside each block, a window partitioned by block gives the running
   maximum over earlier rows of the block;
3. the per-block maxima form a table with one row per block; its exclusive
   prefix maximum is a window over ``blocks`` rows, joined back by broadcast;
   its size is the block count we chose, not the data size;
4. ``M`` is the larger of the two.

Range partitioning splits any dense stretch of arrivals evenly, so no block
grows with the data beyond ``rows / blocks``.

Status rules, with ``e`` the window's exclusive end, ``d`` the delay, ``L``
the allowed lateness and ``W = M - d - offset`` (offset 1 for the
bounded-disorder strategy, 0 for the SQL watermark form): a row is
``dropped`` when ``W >= e - 1 + L``, ``late`` when ``e - 1 <= W < e - 1 + L``,
otherwise ``on_time``. A row with no earlier row is on time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.time import duration_ms, to_col

ON_TIME, LATE, DROPPED = "on_time", "late", "dropped"


def default_blocks(df: DataFrame) -> int:
    """One block per shuffle partition (at least 1)."""
    spark = df.sparkSession
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions", "200")))


def prior_max(df: DataFrame, order: list[str], value: str, out: str = "prior_max",
              *, blocks: int | None = None, unique_order: bool = True,
              include_current: bool = False) -> DataFrame:
    """Add ``out`` = max of ``value`` over rows strictly earlier in ``order``.

    With ``unique_order=False`` rows that tie on ``order`` are peers: none of
    them counts as earlier than another. With ``include_current`` the row's
    own value counts too. Nulls never count. Keep ``df`` narrow: it is
    checkpointed once to pin the block assignment.
    """
    blocks = blocks or default_blocks(df)
    if not unique_order:
        return _prior_max_of_peers(df, order, value, out, blocks, include_current)
    ranged = (df.repartitionByRange(blocks, *order)
                .withColumn("_blk", F.spark_partition_id())
                .checkpoint(eager=True))

    in_block = Window.partitionBy("_blk").orderBy(*order)
    local = F.max(value).over(in_block.rowsBetween(Window.unboundedPreceding, -1))
    scanned = ranged.withColumn("_local", local)

    block_max = ranged.groupBy("_blk").agg(F.max(value).alias("_bmax"))
    before = F.max("_bmax").over(Window.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1))
    prefix = block_max.select("_blk", before.alias("_before"))

    result = scanned.join(F.broadcast(prefix), "_blk", "left")
    m = F.greatest(F.col("_local"), F.col("_before"))
    if include_current:
        m = F.greatest(m, F.col(value))
    return result.withColumn(out, m).drop("_blk", "_local", "_before")


def _prior_max_of_peers(df: DataFrame, order: list[str], value: str, out: str,
                        blocks: int, include_current: bool) -> DataFrame:
    """``prior_max`` when rows may tie on ``order``: peers see only strictly smaller keys.

    Rows are first reduced to one row per key (a map-side combined
    aggregate, so a key holding a large share of the rows costs one row
    per task), the scan runs over the distinct keys, and the result is
    joined back on the key. The join side of a hot key is a single row, so
    adaptive skew handling can split the hot key's rows across tasks.
    """
    keys = [f"_o{i}" for i in range(len(order))]
    per_key = df.groupBy(*[F.col(c).alias(k) for c, k in zip(order, keys)]).agg(
        F.max(value).alias("_kmax"))
    scanned = prior_max(per_key, keys, "_kmax", "_kprior", blocks=blocks).drop("_kmax")
    same_key = [df[c].eqNullSafe(scanned[k]) for c, k in zip(order, keys)]
    m = F.col("_kprior")
    if include_current:
        m = F.greatest(m, df[value])
    return df.join(scanned, same_key, "left").withColumn(out, m).drop(*keys, "_kprior")


def window_end_ms(t_ms: str | Column, size: str | int) -> Column:
    size_ms = duration_ms(size)
    t = to_col(t_ms)
    return t - F.pmod(t, F.lit(size_ms)) + F.lit(size_ms)


def lateness_status(prior: str | Column, t_ms: str | Column, size: str | int,
                    delay: str | int, lateness: str | int = 0, offset: int = 1,
                    late_label: str = LATE, kept_label: str = ON_TIME,
                    dropped_label: str = DROPPED) -> Column:
    """Status of a row with event time ``t_ms`` given the prior maximum ``prior``."""
    m = to_col(prior)
    w = m - F.lit(duration_ms(delay) + offset)
    last = window_end_ms(t_ms, size) - F.lit(1)
    grace = F.lit(duration_ms(lateness))
    return (F.when(to_col(t_ms).isNull(), F.lit(None).cast("string"))
             .when(m.isNull(), F.lit(kept_label))
             .when(w >= last + grace, F.lit(dropped_label))
             .when(w >= last, F.lit(late_label))
             .otherwise(F.lit(kept_label)))


def classify(df: DataFrame, order: list[str], t_ms: str, size: str | int, delay: str | int,
             lateness: str | int = 0, offset: int = 1, *, unique_order: bool = True,
             blocks: int | None = None, status: str = "status", **labels) -> DataFrame:
    """Add ``status`` (on_time / late / dropped) judged in ``order`` of arrival."""
    with_m = prior_max(df, order, t_ms, "_m", blocks=blocks, unique_order=unique_order)
    return with_m.withColumn(
        status, lateness_status("_m", t_ms, size, delay, lateness, offset, **labels)).drop("_m")


def first_closing_arrival(df: DataFrame, order: list[str], t_ms: str, arrival_us: str,
                          windows: DataFrame, size: str | int, delay: str | int,
                          offset: int = 1, *, blocks: int | None = None,
                          running_max: str | None = None) -> DataFrame:
    """For each window start in ``windows``, the first arrival after which it closes.

    A window ``[s, e)`` closes once ``M - d - offset >= e - 1`` with ``M`` the
    running maximum including the current row, i.e. once ``M >= e + d + offset - 1``.
    ``arrival_us`` must not decrease along ``order``. ``windows`` has a
    ``window_start_ms`` column; the result adds ``fired_at_us`` (null if the
    input ends first). ``running_max`` names a column of ``df`` that already
    holds the running maximum including each row, to skip computing it.

    Rows are bucketed by ``k = floor((M - d - offset + 1) / size)``: the window
    ending at ``e`` (a multiple of ``size``) closes at the first row with
    ``k >= e / size``. The earliest arrival per bucket is a small table (one
    row per window-sized slice of event time), and a suffix minimum over it,
    merged with the distinct window ends, answers every window at once.
    """
    size_ms, shift = duration_ms(size), duration_ms(delay) + offset - 1
    if running_max:
        with_m = df.select(arrival_us, F.col(running_max).alias("_m"))
    else:
        with_m = prior_max(df.select(*order, t_ms, arrival_us), order, t_ms, "_m",
                           blocks=blocks, include_current=True)
    buckets = (with_m.where(F.col("_m").isNotNull())
                     .groupBy(F.floor((F.col("_m") - F.lit(shift)) / F.lit(size_ms)).alias("_k"))
                     .agg(F.min(arrival_us).alias("_first")))
    ends = (windows.select(((F.col("window_start_ms") + F.lit(size_ms)) / F.lit(size_ms))
                           .cast("bigint").alias("_k")).distinct())
    # Descending k; a bucket sorts before a window end with the same k.
    merged = (buckets.select(F.col("_k"), F.lit(0).alias("_tag"), (-F.col("_first")).alias("_neg"))
              .unionByName(ends.select("_k", F.lit(1).alias("_tag"),
                                       F.lit(None).cast("bigint").alias("_neg")))
              .select((-F.col("_k")).alias("_rk"), "_tag", "_k", "_neg"))
    scanned = prior_max(merged, ["_rk", "_tag"], "_neg", "_best", blocks=blocks)
    fired = (scanned.where(F.col("_tag") == 1)
                    .select((F.col("_k") * F.lit(size_ms) - F.lit(size_ms)).alias("window_start_ms"),
                            (-F.col("_best")).alias("fired_at_us")))
    return windows.join(fired, "window_start_ms", "left")
