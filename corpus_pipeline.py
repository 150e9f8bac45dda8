"""A training corpus from raw documents, in five stages.

Toxic documents go, one document of each group of near-duplicates stays,
documents that hold benchmark passages go, personal data gets pseudonyms, and
the sources are mixed into a training order.

``run(spark, tables)`` applies the stages to ``<tables>/documents.parquet``. Each
stage takes ``(spark, docs, tables)``; its result is written as Parquet, and the
next one reads that. Stages keep the columns of ``documents``; the last adds
mix_pass, mix_block and mix_order. Null and empty texts pass all stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.contamination import decontaminate
from eventide.llm.mixing import mix_sources
from eventide.llm.near_duplicates import keep_one_per_group
from eventide.llm.personal_data import pseudonymise
from eventide.llm.toxicity import THRESHOLD, held_out, learn_toxicity, with_toxicity
from eventide.session import work_dir
from eventide.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    labels = read_table(spark, tables, "labels", ["doc_id", "toxic"])
    model = learn_toxicity(docs, labels.where(~held_out()))
    return with_toxicity(docs, model, score_col="_toxicity").where(F.col("_toxicity") < THRESHOLD).drop("_toxicity")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    return keep_one_per_group(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    return decontaminate(docs, read_table(spark, tables, "benchmark", ["item_id", "text"]))


def replace_personal_data(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The length column follows the changed text."""
    changed = pseudonymise(docs, key="corpus")
    return changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    return mix_sources(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", replace_personal_data),
    ("mixing", mix),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents in ``tables``; results are kept below the checkpoint folder."""
    folder = work_dir(spark, "corpus")
    docs = read_table(spark, tables, "documents")
    for name, stage in STAGES:
        stage(spark, docs, tables).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
