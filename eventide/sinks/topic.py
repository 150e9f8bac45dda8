"""Publishing transactions to a topic as keyless object-dialect JSON messages.

Writes are at-least-once: a retried task may publish a message twice, and
consumers de-duplicate by content or tolerate repeats. With the Kafka
connector on the classpath the rows go straight to the broker; otherwise the
same ``msg_key, msg_value`` rows can be landed as Parquet files that a topic
reader streams.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.decode import encode_object_json

MESSAGE_SCHEMA = "msg_key BINARY, msg_value BINARY"


def object_messages(df: DataFrame, account: str = "account_id", time: str = "transaction_time",
                    amount: str = "amount") -> DataFrame:
    """``msg_key`` (null) and ``msg_value`` (UTF-8 object-dialect JSON) per row."""
    value = encode_object_json(F.col(account), F.col(time), F.col(amount))
    return df.select(F.lit(None).cast("binary").alias("msg_key"),
                     F.encode(value, "UTF-8").alias("msg_value"))


def publish_to_kafka(messages: DataFrame, brokers: str, topic: str) -> None:
    """Send ``msg_key, msg_value`` rows to a Kafka topic (needs the Kafka connector)."""
    (messages.select(F.col("msg_key").alias("key"), F.col("msg_value").alias("value"))
             .write.format("kafka").option("kafka.bootstrap.servers", brokers)
             .option("topic", topic).save())


def land_messages(messages: DataFrame, path: str, mode: str = "append") -> None:
    """Append ``msg_key, msg_value`` rows to a landed-topic folder of Parquet files."""
    messages.write.mode(mode).parquet(path)


def read_landed_messages(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(MESSAGE_SCHEMA).parquet(path)
