"""Upserts keyed by a primary key, expressed as DataFrame plans.

``upsert(stored, new, keys)`` is the table after the merge: every new row,
plus the stored rows whose key is not new. It is one full outer join on the
key: a key's new row wins when there is one. When ``new`` is a report
aggregated on the same key, the aggregate's hash partitioning is reused, so
only the stored table is shuffled and the report is computed once. Applying
the same batch twice gives the same table, because a key's new row simply
replaces itself.

Stored copies sharing a key are identical, so they are collapsed by key
first; that sorts by the key, which the sort-merge join reuses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def upsert(stored: DataFrame, new: DataFrame, keys: list[str]) -> DataFrame:
    """The stored table after replacing or adding ``new`` rows by ``keys``."""
    cols = stored.columns
    values = [c for c in cols if c not in keys]
    s = stored.dropDuplicates(keys).select(*keys, *[F.col(c).alias(f"_old_{c}") for c in values])
    n = new.select(*keys, F.lit(True).alias("_new"), *[F.col(c).alias(f"_new_{c}") for c in values])
    merged = s.join(n, keys, "full_outer")
    fresh = F.col("_new").isNotNull()
    out = {k: F.col(k) for k in keys}
    out.update({c: F.when(fresh, F.col(f"_new_{c}")).otherwise(F.col(f"_old_{c}")) for c in values})
    return merged.select(*[out[c].alias(c) for c in cols])


def _differs(old: F.Column, new: F.Column, relative: float | None) -> F.Column:
    if relative is None:
        return ~old.eqNullSafe(new)
    close = F.abs(old - new) <= F.lit(relative) * F.greatest(F.abs(old), F.abs(new))
    return F.when(old.isNull() & new.isNull(), F.lit(False)) \
        .when(old.isNull() | new.isNull(), F.lit(True)) \
        .otherwise(~close)


def changed_rows(stored: DataFrame, new: DataFrame, keys: list[str],
                 compare: dict[str, float | None], names: dict[str, tuple[str, str]]) -> DataFrame:
    """Keys in both tables whose compared columns differ; old and new values side by side.

    ``compare`` maps a column to a relative tolerance (None: exact, null equals
    null); ``names`` maps it to the (old, new) output names.
    """
    s = stored.dropDuplicates(keys).select(*keys, *[F.col(c).alias(f"_old_{c}") for c in compare])
    n = new.select(*keys, *[F.col(c).alias(f"_new_{c}") for c in compare])
    joined = s.join(n, keys, "inner")
    diff = None
    for c, tol in compare.items():
        d = _differs(F.col(f"_old_{c}"), F.col(f"_new_{c}"), tol)
        diff = d if diff is None else (diff | d)
    out = [F.col(k) for k in keys]
    for c in compare:
        old_name, new_name = names[c]
        out += [F.col(f"_old_{c}").alias(old_name), F.col(f"_new_{c}").alias(new_name)]
    return joined.where(diff).select(*out)
