"""Training dialogues from every speaker's point of view.

A conversation of several people gives one example for each of them: that speaker
becomes the assistant, the others become named users, and a mask marks the
assistant's words as what the model should learn.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.sources.tables import read_table

#: Turn numbers in one example; longer conversations continue in further parts.
TURNS = 512
NARRATOR = "system"
END = "<|end|>\n"


def _rendered(turns: Column, speaker: Column) -> Column:
    """The dialogue as text, with the spans (start, end; code points) to learn."""
    def add(at: Column, turn: Column) -> Column:
        own = turn["speaker"].eqNullSafe(speaker)
        header = (F.when(own, "<|assistant|>\n").when(turn["speaker"] == NARRATOR, "<|system|>\n")
                  .otherwise(F.concat(F.lit("<|user:"), F.coalesce(turn["speaker"], F.lit("unknown")), F.lit("|>\n"))))
        said = F.concat(F.coalesce(turn["text"], F.lit("")), F.lit(END))
        start = at["length"] + F.length(header)
        end = start + F.length(said)
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct(end.alias("length"), F.concat(at["parts"], F.array(F.concat(header, said))).alias("parts"),
                        F.when(own, F.concat(at["mask"], span)).otherwise(at["mask"]).alias("mask"))

    start = F.struct(F.lit(0).alias("length"), F.array().cast("array<string>").alias("parts"),
                     F.array().cast("array<struct<start:int,end:int>>").alias("mask"))
    return F.aggregate(turns, start, add, lambda at: F.struct(
        F.array_join(at["parts"], "").alias("text"), at["mask"].alias("mask")))


def rotate_perspectives(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn",
                        speaker: str = "role", text: str = "text") -> DataFrame:
    """One row per conversation, part and speaker: the rendered text and its mask.

    Turns come in the order of their numbers, ties in that of speaker and text,
    unnumbered ones first. Repeated rows count once. The narrator (``system``)
    and turns without a speaker are shown but take no perspective; a
    conversation of those alone gives no row. A null text is an empty turn. A
    part covers 512 turn numbers, so a very long conversation is many groups.
    Each of its speakers gets every part, also those without a turn of theirs.
    """
    part = F.coalesce(F.floor(F.col(turn) / TURNS), F.lit(0)).alias("part")
    said = F.struct(F.col(turn).alias("turn"), F.col(speaker).alias("speaker"), F.col(text).alias("text"))
    groups = turns.groupBy(F.col(conversation).alias("conversation"), part).agg(
        F.sort_array(F.collect_set(said)).alias("turns"))
    speakers = turns.select(F.col(conversation).alias("of"), F.col(speaker).alias("perspective")).where(
        F.col("perspective") != NARRATOR).distinct()
    return (groups.join(speakers, F.col("conversation").eqNullSafe(F.col("of")))
            .withColumn("example", _rendered(F.col("turns"), F.col("perspective")))
            .select(F.col("conversation").alias(conversation), "part", "perspective",
                    F.size("turns").alias("n_turns"), "example.text", "example.mask"))


def conversation_perspectives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every conversation from the point of view of each of its speakers."""
    return rotate_perspectives(read_table(spark, sf_dir, "conversations", ["conv_id", "turn", "role", "text"]))
