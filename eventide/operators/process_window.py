"""User code per key and tumbling window (the process-window hook).

``process_window`` calls a Python function once per (key, window) group with
all of the group's rows and emits whatever rows it returns. Spark does the
heavy lifting: it shuffles rows by (key, window start) and sorts each
partition by them, so every group arrives contiguous. One ``mapInPandas``
pass then walks each partition's Arrow batches, cuts them at group
boundaries, carries an unfinished group over to the next batch, and calls
the function per group. There is no per-group Arrow round trip, so a million
small windows cost a million function calls, not a million serializations.

Making and working a pandas frame for each group still takes milliseconds,
which is most of the time when windows hold a few rows. A function that asks
for plain rows (``frames=False``) gets a list of named tuples instead, in
microseconds.

Memory holds one batch plus the current group. A group is by definition
handed over whole, so an extremely hot (key, window) group is as large as
the function's contract requires; all other work stays in Spark.
"""

from __future__ import annotations

import sys
from collections import namedtuple
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, groupby, islice
from operator import itemgetter

import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.functions.time import window_end, window_start

# Functions of this module run inside Python workers; ship them with the task
# so executors need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Hook = Callable[[tuple, pd.DataFrame], "pd.DataFrame | Iterable[tuple]"]
RowsHook = Callable[[tuple, list[tuple]], "Iterable[tuple] | None"]
# Rows that a function returned, put into one Arrow batch.
_ROWS_OUT = 10_000


def _group_breaks(keys: pd.Series, starts: pd.Series) -> list[int]:
    """Row positions where a new (key, window start) group begins (null keys equal)."""
    same_key = (keys == keys.shift()) | (keys.isna() & keys.shift().isna())
    same_start = starts == starts.shift()
    new = ~(same_key & same_start)
    if len(new):
        new.iloc[0] = True
    return list(new.to_numpy().nonzero()[0])


def _run_groups(fn: Hook, key: str, columns: list[str]) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pending: list[pd.DataFrame] = []  # pieces of the group still open
        out_rows: list = []
        out_frames: list[pd.DataFrame] = []

        def call(group: pd.DataFrame) -> None:
            k = group[key].iat[0]
            result = fn((None if pd.isna(k) else k, group["window_start"].iat[0],
                         group["window_end"].iat[0]), group)
            if isinstance(result, pd.DataFrame):
                out_frames.append(result)
            elif result is not None:
                out_rows.extend(result)

        def flush() -> Iterator[pd.DataFrame]:
            frames = list(out_frames)
            if out_rows:
                frames.append(pd.DataFrame.from_records(out_rows, columns=columns))
            out_frames.clear()
            out_rows.clear()
            if frames:
                yield pd.concat(frames, ignore_index=True)[columns]

        for batch in batches:
            if not len(batch):
                continue
            breaks = _group_breaks(batch[key], batch["window_start"])
            if pending and _continues(pending[-1], batch, key):
                # The open group goes on in this batch: keep its pieces and
                # concatenate once when it ends, not once per batch.
                end = breaks[1] if len(breaks) > 1 else len(batch)
                pending.append(batch.iloc[:end])
                if end == len(batch):
                    continue
                breaks = breaks[1:]
            if pending:
                call(pd.concat(pending, ignore_index=True) if len(pending) > 1 else pending[0])
            for lo, hi in zip(breaks, breaks[1:]):
                call(batch.iloc[lo:hi])
            pending = [batch.iloc[breaks[-1]:]]
            yield from flush()
        if pending:
            call(pd.concat(pending, ignore_index=True) if len(pending) > 1 else pending[0])
        yield from flush()
    return run


def _continues(before: pd.DataFrame, batch: pd.DataFrame, key: str) -> bool:
    """Whether the first row of ``batch`` is in the group of the last row of ``before``."""
    k1, k2 = before[key].iat[-1], batch[key].iat[0]
    same_key = (pd.isna(k1) and pd.isna(k2)) or (not pd.isna(k1) and not pd.isna(k2) and k1 == k2)
    return bool(same_key and before["window_start"].iat[-1] == batch["window_start"].iat[0])


def _values(column: pa.Array) -> list:
    """A column as Python values. By way of numpy it is ten times as fast, but that has no null numbers."""
    kind = column.type
    if pa.types.is_nested(kind) or column.null_count and not pa.types.is_timestamp(kind):
        return column.to_pylist()
    return column.to_numpy(zero_copy_only=False).tolist()


def _run_on_rows(fn: RowsHook, key: str, columns: list[str],
                 schema: pa.Schema) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    group_of = itemgetter(*[columns.index(c) for c in (key, "window_start", "window_end")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = namedtuple("Row", columns, rename=True)
        rows = map(row._make, chain.from_iterable(zip(*map(_values, b.columns)) for b in batches))
        results = chain.from_iterable(fn(group, list(own)) or () for group, own in groupby(rows, group_of))
        while part := list(islice(results, _ROWS_OUT)):
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*part), schema)], schema=schema)
    return run


def process_window(df: DataFrame, key: str, time: str, size: str | int, fn: Hook | RowsHook,
                   schema: str | T.StructType, partitions: int | None = None, frames: bool = True) -> DataFrame:
    """Call ``fn((key, window_start, window_end), rows)`` once per key and window.

    ``rows`` is a pandas DataFrame of the group's rows with ``window_start``
    and ``window_end`` added. ``fn`` returns a pandas DataFrame or an iterable
    of tuples matching ``schema``.

    Without ``frames``, ``rows`` is a list of named tuples with the same fields,
    and ``fn`` returns tuples. Nulls are None. Times are datetimes in UTC without
    a zone, or epoch microseconds outside the years 1 to 9999; so are those returned.
    """
    windowed = (df.where(F.col(time).isNotNull())
                  .withColumn("window_start", window_start(time, size)))
    windowed = windowed.withColumn("window_end", window_end("window_start", size))
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    grouped = (windowed.repartition(n, key, "window_start")
                       .sortWithinPartitions(key, "window_start"))
    out_schema = schema if isinstance(schema, T.StructType) else T.StructType.fromDDL(schema)
    if not frames:
        arrow = df.sparkSession.createDataFrame([], out_schema).toArrow().schema
        return grouped.mapInArrow(_run_on_rows(fn, key, grouped.columns, arrow), out_schema)
    return grouped.mapInPandas(_run_groups(fn, key, out_schema.fieldNames()), out_schema)


def window_summary(group: tuple, rows: pd.DataFrame) -> list[tuple]:
    """Example hook: one row per group with its size and the amounts' range."""
    key, start, end = group
    amounts = rows["amount"].dropna()
    has = len(amounts) > 0
    return [(key, start, end, len(rows),
             float(amounts.min()) if has else None, float(amounts.max()) if has else None)]


WINDOW_SUMMARY_SCHEMA = ("account_id string, window_start timestamp, window_end timestamp, "
                         "rows long, min_amount double, max_amount double")


def running_totals(group: tuple, rows: list[tuple]) -> Iterator[tuple]:
    """Example hook on plain rows: each message in order of event time, with the amounts up to it; null while there are none."""
    total = None
    for position, row in enumerate(sorted(rows, key=_message_order), 1):
        if row.amount is not None:
            total = row.amount if total is None else total + row.amount
        yield group[0], group[1], position, row.transaction_time, row.amount, total


def _message_order(row: tuple) -> list[tuple]:
    """By event time, then identity; nulls last."""
    return [(v is None, v) for v in (row.transaction_time, row.topic, row.topic_partition, row.msg_offset)]
