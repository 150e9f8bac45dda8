"""User code on a stream: once per key and tumbling window, with all of its rows."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventide.functions.time import duration_ms
from eventide.operators.crawl import release_on_close
from eventide.operators.process_window import Hook, RowsHook, process_window
from eventide.streaming.jobs import bounded_watermark, started


def process_window_job(rows: DataFrame, fn: Hook | RowsHook, schema: str, write: Callable[[DataFrame, int], None],
                       checkpoint: str, key: str, time: str, size: str | int, delay: str | int,
                       order: str, once: bool = True, interval: str = "5 seconds",
                       frames: bool = True) -> StreamingQuery:
    """Call ``fn((key, window_start, window_end), rows)`` when a window closes; ``write`` takes what it returns.

    A window closes once an event ``delay`` behind its end has been seen; rows
    that come later still are lost, so ``delay`` must cover how late they may be.
    Rows without a key or time only move the clock on. Until then the rows are kept
    in the state store, those of one window in several entries by a hash of the
    column ``order``. They leave it in one micro-batch, where they are gathered.
    ``frames`` says in which form ``fn`` takes them, as in ``process_window``.
    """
    timed = bounded_watermark(rows.where(F.col(time).isNotNull()), time, delay)
    closed = release_on_close(timed, key, time, size, F.col(key).isNotNull(), [c for c in rows.columns if c != key],
                              salts=16, salt_by=order).drop("window_start")

    def call(batch: DataFrame, epoch: int) -> None:
        write(process_window(batch, key, time, size, fn, schema, frames=frames), epoch)

    return started(closed.writeStream.foreachBatch(call).option("checkpointLocation", checkpoint), once, interval)


def time_span(rows: DataFrame, time: str) -> tuple[int, int]:
    """How far apart the event times of a stored input are, and the latest, in epoch ms.

    With the span as its delay, a job over this input loses nothing, in whatever
    order and batches the rows come. Without a time both are 0.
    """
    ms = F.floor(F.unix_micros(time) / 1000) if dict(rows.dtypes)[time] == "timestamp" else F.col(time)
    low, high = rows.agg(F.min(ms), F.max(ms)).first()
    return (0, 0) if low is None else (high - low + 1, high)


def closing_time(latest_ms: int, size: str | int, delay: str | int) -> int:
    """An event time, in epoch ms, that closes every window of an input that ends at ``latest_ms``."""
    return latest_ms + duration_ms(size) + duration_ms(delay) + 1
