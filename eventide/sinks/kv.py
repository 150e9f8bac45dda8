"""Writing per-account totals to a key-value store.

One hash per account holds its newest window: ``window_start``,
``total_number`` and ``total_amount``. Writes are at-least-once and converge:
a write carries its window start as a version, and a store entry is replaced
only by an equal or newer window. Replays and out-of-order batches therefore
leave every key at its newest window.

The store client is created inside each task by ``client_factory`` (so no
connection is pickled from the driver); it needs ``get(key)`` returning the
stored mapping or None, and ``put(key, mapping)``.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable
from typing import Protocol

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

# Functions of this module run inside Python workers; ship them with the task
# so executors need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class KeyValueClient(Protocol):
    def get(self, key: str) -> dict | None: ...

    def put(self, key: str, value: dict) -> None: ...


def _version(value) -> str:
    return value.isoformat() if hasattr(value, "isoformat") else str(value)


def put_newest(client: KeyValueClient, rows: Iterable[Row], key: str, version: str,
               prefix: str = "account:") -> int:
    """Store each row under ``prefix + key`` unless a newer version is stored."""
    written = 0
    for row in rows:
        d = row.asDict()
        entry = {k: (_version(v) if k == version else v) for k, v in d.items() if k != key}
        current = client.get(prefix + str(d[key]))
        if current is not None and current.get(version, "") > entry[version]:
            continue
        client.put(prefix + str(d[key]), entry)
        written += 1
    return written


def kv_writer(client_factory: Callable[[], KeyValueClient], key: str = "account_id",
              version: str = "window_start") -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each key's newest window.

    A batch is first reduced to one row per key, so no two tasks write the same entry.
    """
    def write(batch: DataFrame, epoch_id: int) -> None:
        newest = batch.groupBy(key).agg(F.max_by(F.struct(*batch.columns), version).alias("_row"))
        newest.select("_row.*").foreachPartition(lambda rows: put_newest(client_factory(), rows, key, version))
    return write
