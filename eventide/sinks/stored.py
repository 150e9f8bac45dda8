"""A stored table with a primary key, in key buckets behind a manifest.

Rows lie in folders by a hash of their key. An upsert finds the buckets in which
it changes a row, writes these anew, and then adds a version of the manifest that
names the folder of each bucket. Readers take the newest version, so they see an
upsert in full or not at all, and an upsert that changes nothing writes nothing.
Folders are never changed or deleted, so an older version can still be read.

A version can carry a note, such as the offsets or the epoch up to which it counts.
Both are stored in one step, so a job that adds to its table can tell, after a
failure, what it has added already.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.upsert import upsert
from eventide.session import checkpoint_root

MANIFEST = "bucket INT, folder STRING, note STRING"


class KeyedTable:
    """The table below ``path``. Key columns must not be null; one writer at a time."""

    def __init__(self, spark: SparkSession, path: str, schema: str, keys: list[str], buckets: int = 64):
        self.spark, self.path, self.schema, self.keys, self.buckets = spark, path.rstrip("/"), schema, keys, buckets
        self.columns = [part.split()[0] for part in schema.split(", ")]

    def create(self, rows: DataFrame, note: str | None = None) -> None:
        """Write the first version. Of rows with one key, one stays."""
        rows = rows.select(*self.columns).dropDuplicates(self.keys)
        self._commit(0, self._write(rows), note)

    def version(self) -> int:
        """The newest version of the table."""
        return self._manifests().agg(F.max("version")).first()[0]

    def note(self) -> str | None:
        """The note of the newest version."""
        return self._manifests().where(F.col("version") == self.version()).first()["note"]

    def folders(self, version: int | None = None) -> dict[int, str]:
        """The folder of each bucket that has rows: at most ``buckets``."""
        version = self.version() if version is None else version
        return {r.bucket: r.folder for r in self._manifests().where(F.col("version") == version).collect() if r.folder}

    def read(self, version: int | None = None) -> DataFrame:
        """All rows of the newest version, or of an older one."""
        return self._rows(self.folders(version).values())

    def upsert(self, rows: DataFrame, note: str | None = None) -> list[int]:
        """Replace or add ``rows``, one for each key; returns the buckets written anew.

        A new ``note`` makes a new version even if no row changes; without one, the last stays.
        """
        checkpoint_root(self.spark)
        new = rows.select(*self.columns).withColumn("_bucket", self._bucket()).checkpoint()
        folders = self.folders()
        # Only buckets that the new rows fall into are read, only changed ones are written.
        met = [r[0] for r in new.select("_bucket").distinct().collect()]
        stored = self._rows([folders[b] for b in met if b in folders])
        values = [c for c in self.columns if c not in self.keys]
        old = stored.select(*self.keys, F.struct(*values, F.lit(1)).alias("_old"))
        same = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"_old.{c}")) for c in values], F.col("_old").isNotNull())
        changed = [r[0] for r in new.join(old, self.keys, "left").where(~same).select("_bucket").distinct().collect()]
        last = self.note()
        if changed:
            stored = self._rows([folders[b] for b in changed if b in folders])
            merged = upsert(stored, new.where(F.col("_bucket").isin(changed)).drop("_bucket"), self.keys)
            folders |= self._write(merged)
        if changed or note not in (None, last):
            self._commit(self.version() + 1, folders, last if note is None else note)
        return sorted(changed)

    def write(self, batch: DataFrame, epoch: int) -> None:
        """For ``foreachBatch``: an epoch that is repeated changes nothing."""
        self.upsert(batch)

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).cast("int")

    def _rows(self, folders) -> DataFrame:
        folders = list(folders)
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*folders)

    def _write(self, rows: DataFrame) -> dict[int, str]:
        folder = f"{self.path}/rows/{uuid.uuid4().hex}"
        rows.withColumn("bucket", self._bucket()).repartition("bucket").write.partitionBy("bucket").parquet(folder)
        written = self.spark.read.schema(f"{self.schema}, bucket INT").parquet(folder).select("bucket").distinct()
        return {r.bucket: f"{folder}/bucket={r.bucket}" for r in written.collect()}

    def _manifests(self) -> DataFrame:
        return self.spark.read.schema(f"{MANIFEST}, version INT").parquet(f"{self.path}/manifest")

    def _commit(self, version: int, folders: dict[int, str], note: str | None) -> None:
        # A row without a folder keeps the version of an empty table.
        rows = [(bucket, folder, note) for bucket, folder in sorted(folders.items())] or [(0, None, note)]
        self.spark.createDataFrame(rows, MANIFEST).coalesce(1).write.parquet(f"{self.path}/manifest/version={version}")
