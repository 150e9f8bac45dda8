"""Upserting micro-batches into a relational table over JDBC.

Spark's JDBC writer only inserts, so each batch is (1) reduced to one row per
primary key, (2) written in parallel to a staging table, and (3) merged into
the target with one statement executed on the driver. Replaying a batch
repeats the same merge and leaves the table unchanged. Columns are bound by
name, never by position.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def merge_statement(table: str, staging: str, keys: list[str], columns: list[str],
                    dialect: str = "mysql") -> str:
    """The statement merging ``staging`` into ``table`` by ``keys``."""
    values = [c for c in columns if c not in keys]
    col_list = ", ".join(columns)
    if dialect == "mysql":
        updates = ", ".join(f"{c} = VALUES({c})" for c in values)
        return (f"INSERT INTO {table} ({col_list}) SELECT {col_list} FROM {staging} "
                f"ON DUPLICATE KEY UPDATE {updates}")
    if dialect == "postgres":
        updates = ", ".join(f"{c} = EXCLUDED.{c}" for c in values)
        return (f"INSERT INTO {table} ({col_list}) SELECT {col_list} FROM {staging} "
                f"ON CONFLICT ({', '.join(keys)}) DO UPDATE SET {updates}")
    on = " AND ".join(f"t.{k} = s.{k}" for k in keys)
    sets = ", ".join(f"{c} = s.{c}" for c in values)
    ins = ", ".join(f"s.{c}" for c in columns)
    return (f"MERGE INTO {table} t USING {staging} s ON {on} "
            f"WHEN MATCHED THEN UPDATE SET {sets} "
            f"WHEN NOT MATCHED THEN INSERT ({col_list}) VALUES ({ins})")


def execute_statement(spark: SparkSession, url: str, statement: str,
                      properties: dict[str, str]) -> None:
    """Run one statement over a JDBC connection opened in the driver JVM."""
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        if k != "driver":
            props.setProperty(k, v)
    if "driver" in properties:
        jvm.java.lang.Class.forName(properties["driver"])
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        stmt = conn.createStatement()
        stmt.executeUpdate(statement)
        stmt.close()
    finally:
        conn.close()


def jdbc_upsert(batch: DataFrame, url: str, table: str, keys: list[str],
                properties: dict[str, str], staging: str | None = None,
                dialect: str = "mysql") -> None:
    """Upsert one batch (one row per key) into ``table`` through a staging table."""
    staging = staging or f"{table}_staging"
    one_per_key = batch.dropDuplicates(keys)
    one_per_key.write.jdbc(url, staging, mode="overwrite", properties=properties)
    execute_statement(batch.sparkSession, url,
                      merge_statement(table, staging, keys, batch.columns, dialect), properties)


def jdbc_upsert_writer(url: str, table: str, keys: list[str], properties: dict[str, str],
                       dialect: str = "mysql") -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function upserting every micro-batch into ``table``."""
    def write(batch: DataFrame, epoch_id: int) -> None:
        jdbc_upsert(batch, url, table, keys, properties, dialect=dialect)
    return write
