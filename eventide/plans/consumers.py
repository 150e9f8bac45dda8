"""How far consumer groups trail the topics that they read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.time import floor_hour
from eventide.operators.lateness import prior_max
from eventide.session import checkpoint_root
from eventide.sources.tables import read_table


def commit_lags(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """``commits`` that hold an offset, with ``lag``: the log's end at that time less the offset.

    The log's end follows the greatest offset that had arrived. The lag is 0 for a
    partition without messages yet, or an offset beyond the end. Messages and commits are put into one order by
    partition and time and scanned in blocks, so a busy partition is not one task.
    """
    at = ["topic", "topic_partition"]
    arrived = messages.select(*at, F.col("broker_time").alias("time"), F.lit(False).alias("is_commit"), "msg_offset")
    read = commits.where("next_offset IS NOT NULL").select(
        *at, F.col("commit_time").alias("time"), F.lit(True).alias("is_commit"), "group_id", "next_offset")
    log = arrived.unionByName(read, allowMissingColumns=True).withColumn(
        "end", F.when(~F.col("is_commit"), F.struct(*at, "msg_offset")))  # the greatest is of the newest partition in order
    found = prior_max(log, [*at, "time", "is_commit"], "end", "last").where("is_commit")
    same = (F.col("last.topic") == F.col("topic")) & (F.col("last.topic_partition") == F.col("topic_partition"))
    lag = F.when(same, F.greatest(F.col("last.msg_offset") + 1 - F.col("next_offset"), F.lit(0)))
    return found.select("group_id", *at, F.col("time").alias("commit_time"), "next_offset", F.coalesce(lag, F.lit(0)).alias("lag"))


def consumer_lag_by_hour(spark: SparkSession, base: str) -> DataFrame:
    """Commits of each group and topic per hour, with their largest and mean lag."""
    checkpoint_root(spark)
    lags = commit_lags(read_table(spark, base, "feed_messages", ["topic", "topic_partition", "msg_offset", "broker_time"]),
                       read_table(spark, base, "group_commits"))
    return lags.groupBy("group_id", "topic", floor_hour("commit_time").alias("commit_hour")).agg(
        F.count("*").alias("commits"), F.max("lag").alias("max_lag"), F.avg("lag").alias("avg_lag"))


CONSUMER_LAG_BY_HOUR_SQL = """
WITH ends AS (
  SELECT DISTINCT topic, topic_partition, broker_time,
         max(msg_offset) OVER (PARTITION BY topic, topic_partition ORDER BY broker_time) + 1 AS log_end
  FROM feed_messages),
lags AS (
  SELECT c.group_id, c.topic, c.commit_time, greatest(coalesce(e.log_end - c.next_offset, 0), 0) AS lag
  FROM (SELECT * FROM group_commits WHERE next_offset IS NOT NULL) c ASOF LEFT JOIN ends e
    ON c.topic = e.topic AND c.topic_partition = e.topic_partition AND c.commit_time >= e.broker_time)
SELECT group_id, topic, date_trunc('hour', commit_time) AS commit_hour, count(*) AS commits, max(lag) AS max_lag, avg(lag) AS avg_lag
FROM lags GROUP BY ALL
"""
