"""File sinks: payload lines by bucket path, and the Parquet transaction archive.

Lines land with Spark's ``text`` writer, which writes each value byte for byte
plus a newline, under one directory per bucket path part
(``ds=…/spider=…/platform=…/pipeline=…/data_type=…``). Partitioned output
keeps Spark's commit protocol (a failed or retried task leaves no partial
file in the result) and lets readers prune by any path part.

Before writing, rows are range-partitioned by (bucket path, arrival order):
most buckets land in one task and so in few files, while a hot bucket is split
evenly across tasks instead of piling into one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.operators.crawl import PATH_PARTS, join_bucket_path, split_bucket_path
from eventide.session import checkpoint_root

LINES_SCHEMA = T.StructType([T.StructField("value", T.StringType())] +
                            [T.StructField(p, T.StringType()) for p in PATH_PARTS])


def write_bucketed_lines(df: DataFrame, base: str, *, path: str = "bucket_path",
                         line: str = "data_json", order: str | None = None,
                         partitions: int | None = None,
                         mode: str = "append", suffix: str | None = ".csv") -> None:
    """Land each row's line verbatim under ``base`` in its bucket path's directory."""
    rows = df.select(*split_bucket_path(path), F.coalesce(F.col(line), F.lit("")).alias("value"),
                     *([F.col(order).alias("_order")] if order else []))
    spread = [*PATH_PARTS, *(["_order"] if order else [])]
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    rows = rows.repartitionByRange(n, *spread).select("value", *PATH_PARTS)
    rows.write.mode(mode).partitionBy(*PATH_PARTS).text(base)
    if suffix:
        rename_part_files(df.sparkSession, base, ".txt", suffix)


def rename_part_files(spark: SparkSession, base: str, old: str, new: str) -> int:
    """Give the part files this writer just committed under ``base`` a new suffix.

    Runs on the driver over file metadata only (one rename per file, no data).
    Local folders are renamed directly; other file systems through Hadoop.
    """
    local = _local_path(base)
    if local is not None:
        return _rename_local(local, old, new)
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    root = jvm.org.apache.hadoop.fs.Path(base)
    fs = root.getFileSystem(conf)
    it = fs.listFiles(root, True)
    renamed = 0
    while it.hasNext():
        p = it.next().getPath()
        name = p.getName()
        if name.startswith("part-") and name.endswith(old):
            fs.rename(p, jvm.org.apache.hadoop.fs.Path(p.getParent(), name[: -len(old)] + new))
            renamed += 1
    return renamed


def _local_path(base: str) -> str | None:
    if base.startswith("file:"):
        return base[len("file:"):].replace("///", "/", 1) if base.startswith("file:///") else base[5:]
    return None if "://" in base else base


def _rename_local(root: str, old: str, new: str) -> int:
    renamed = 0
    for folder, _, names in os.walk(root):
        for name in names:
            if name.startswith("part-") and name.endswith(old):
                stem = name[: -len(old)]
                os.rename(os.path.join(folder, name), os.path.join(folder, stem + new))
                crc = os.path.join(folder, f".{name}.crc")
                if os.path.exists(crc):
                    os.rename(crc, os.path.join(folder, f".{stem}{new}.crc"))
                renamed += 1
    return renamed


def read_bucketed_lines(spark: SparkSession, base: str) -> DataFrame:
    """Read landed lines back as ``bucket_path, line``.

    Files are read line by line, so a payload holding a line break comes back
    as two lines, exactly as any line reader of these files sees it.
    """
    df = (spark.read.schema(LINES_SCHEMA).option("recursiveFileLookup", "false")
          .option("pathGlobFilter", "part-*").text(base))
    return df.select(join_bucket_path(*[F.col(p) for p in PATH_PARTS]).alias("bucket_path"),
                     F.col("value").alias("line"))


def write_rolled_lines(df: DataFrame, base: str, order: str, max_lines: int) -> DataFrame:
    """Land lines in files of at most ``max_lines`` payloads: bucket_path, file_path and lines per file.

    ``df`` has the columns bucket_path, data_json and ``order``. Each file lies in
    a ``roll=…`` folder of its bucket path. The rows are checkpointed once, so
    that the counts are those of the rows written: a payload may hold line
    breaks, so lines of a file can't tell its payloads.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    rows = (df.select("bucket_path", order, F.coalesce("data_json", F.lit("")).alias("value"))
            .repartitionByRange(ranges, "bucket_path", order)
            .withColumn("roll", F.floor(F.monotonically_increasing_id() / max_lines)).checkpoint())
    rows.select("value", *split_bucket_path("bucket_path"), "roll").write.partitionBy(*PATH_PARTS, "roll").text(base)
    rename_part_files(spark, base, ".txt", ".csv")
    landed = spark.read.schema(T.StructType([*LINES_SCHEMA.fields, T.StructField("roll", T.LongType())])).text(base)
    landed = landed.select(join_bucket_path(*[F.col(p) for p in PATH_PARTS]).alias("bucket_path"), "roll",
                           F.input_file_name().alias("file_path")).distinct()
    counts = rows.groupBy("bucket_path", "roll").agg(F.count("*").alias("lines"))
    return landed.join(counts, ["bucket_path", "roll"]).select("bucket_path", "file_path", "lines")


def write_archive(df: DataFrame, base: str, mode: str = "append") -> None:
    """Write transactions as Parquet partitioned by their ``dt/hr/mi`` directories."""
    df.write.mode(mode).partitionBy("dt", "hr", "mi").parquet(base)


def read_archive(spark: SparkSession, base: str) -> DataFrame:
    schema = ("account_id STRING, transaction_time TIMESTAMP, amount DOUBLE, "
              "dt STRING, hr STRING, mi STRING")
    return spark.read.schema(schema).parquet(base)
