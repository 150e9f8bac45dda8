"""Licence notices in documents, found by diagonal voting.

All runs of a few words of a text are joined, by hash, to those of known
notices. A run at word ``p`` of the text and word ``q`` of a notice votes for the
diagonal ``p - q``: where the notice would begin. A notice with words put in or
left out has its votes on diagonals near each other, so these are merged. A span
counts if at least half of the notice's runs stand in it word for word. A short
phrase is a single run, and so only found whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.common import broadcast_if_small, cut_lineage, words_of
from eventide.sources.tables import read_table

#: Names by which texts refer to a licence, with its label.
PHRASES = [("mit", "MIT License"), ("apache", "Apache License"), ("gpl", "General Public License")]
#: Notices by which works are put under a licence, with its label.
NOTICES = [
    ("mit", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
     associated documentation files (the "Software"), to deal in the Software without restriction, including without
     limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
     Software, and to permit persons to whom the Software is furnished to do so"""),
    ("apache", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
     compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"""),
    ("gpl", """you can redistribute it and/or modify it under the terms of the GNU General Public License as published by
     the Free Software Foundation"""),
    ("lgpl", """you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as
     published by the Free Software Foundation"""),
    ("bsd", """Redistribution and use in source and binary forms, with or without modification, are permitted provided
     that the following conditions are met"""),
    ("mpl", """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was
     not distributed with this file, You can obtain one at"""),
    ("cc-by", "licensed under CC BY 4.0"),
    ("cc-by-sa", "licensed under CC BY-SA 4.0"),
    ("cc-by-nc", "licensed under CC BY-NC 4.0"),
    ("cc-by", "licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-sa", "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("cc-by-nc", "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
]
#: Words of a run; a shorter notice is one run.
RUN = 5
#: The least share of a notice's runs that a span must hold.
COVERED = 0.5
#: Runs of notices that are broadcast at most (about 150 bytes each); more are shuffled.
MAX_BROADCAST = 500_000


def notice_runs(spark: SparkSession, notices: list[tuple[str, str]]) -> DataFrame:
    """Each run of each (label, text): its position q, hash and words, and the notice's number of runs and drift.

    ``drift`` is how far apart diagonals may be merged: one word in twenty.
    """
    rows = spark.createDataFrame(list(notices), "label STRING, notice STRING")
    words = rows.select("label", "notice", words_of(F.col("notice")).alias("words")).where(F.size("words") > 0)
    size = F.least(F.size("words"), F.lit(RUN))
    runs = words.select("label", "notice", size.alias("size"), (F.size("words") - size + 1).alias("runs"),
                        F.floor(F.size("words") / 20).alias("drift"), "words")
    runs = runs.select("label", "notice", "size", "runs", "drift", F.posexplode(F.transform(
        F.sequence(F.lit(1), F.col("runs")), lambda i: F.slice("words", i, F.col("size")))).alias("q", "run"))
    run = F.array_join("run", " ")
    return cut_lineage(runs.withColumns({"run": run, "hash": F.xxhash64(run)}))


def find_licenses(docs: DataFrame, notices: list[tuple[str, str]], id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """One row per document row: the id, n_words and spans, ordered by start.

    A span has start and end (in words from 0, end exclusive), label, notice and
    covered, the share of the notice's runs in it. Null and empty texts have no
    words. Repeated rows and rows without an id are returned each. Other columns
    of ``docs`` are not read.
    """
    runs = notice_runs(docs.sparkSession, notices)
    sizes = sorted(r[0] for r in runs.select("size").distinct().collect())  # RUN at most
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
                       words_of(F.col(text_col)).alias("words"))
    count = F.size("words")
    ahead = F.arrays_zip("words", *[F.slice("words", F.lit(i + 1), F.greatest(count - i, F.lit(0))).alias(f"w{i}")
                                    for i in range(1, RUN)])
    # Both before the rows are multiplied, so that none of them carries its whole text.
    words = rows.select("row", "id", count.cast("long").alias("n_words"), ahead.alias("ahead")).select(
        "row", "id", "n_words", F.posexplode_outer("ahead").alias("p", "w"))
    at = [F.col("w.words"), *[F.col(f"w.w{i}") for i in range(1, RUN)]]
    # A run that the text's end cuts short is null and matches nothing.
    here = F.array(*[F.when(at[n - 1].isNotNull(), F.concat_ws(" ", *at[:n])) for n in sizes])
    texts = words.select("row", "id", "n_words", "p", F.explode(here).alias("found"))
    votes = texts.join(broadcast_if_small(runs, MAX_BROADCAST),
                       (F.xxhash64("found") == F.col("hash")) & (F.col("found") == F.col("run")), "left")
    # A document's first word stays in any case, so that every row is returned.
    document, notice = ["row", "id", "n_words"], ["label", "notice", "size", "runs", "drift"]
    diagonals = (votes.where(F.col("run").isNotNull() | (F.coalesce("p", F.lit(0)) == 0))
                 .groupBy(*document, *notice, (F.col("p") - F.col("q")).alias("diagonal"))
                 .agg(F.collect_set("q").alias("q")))  # as long as the notice at most

    in_order = Window.partitionBy("row", "label", "notice").orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(in_order) > F.col("drift"), F.lit(False))
    merged = (diagonals.withColumn("apart", apart.cast("int"))
              .withColumn("part", F.sum("apart").over(in_order))
              .groupBy(*document, *notice, "part")
              .agg(F.min(F.col("diagonal") + F.array_min("q")).alias("start"),
                   F.max(F.col("diagonal") + F.array_max("q") + F.col("size")).alias("end"),
                   F.size(F.array_distinct(F.flatten(F.collect_list("q")))).alias("held")))
    covered = F.col("held") / F.col("runs")
    span = F.when(covered >= COVERED, F.struct("start", "end", "label", "notice", covered.alias("covered")))
    return merged.groupBy(*document).agg(F.array_sort(F.collect_list(span)).alias("spans")).select(
        F.col("id").alias(id_col), "n_words", "spans")


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: where a licence is named, the labels of names and notices, and how much of the best notice is there."""
    found = find_licenses(read_table(spark, sf_dir, "documents", ["doc_id", "text"]), PHRASES + NOTICES)
    named = F.filter("spans", lambda s: s["notice"].isin([text for _, text in PHRASES]))
    found = found.withColumn("named", named)

    def labels(spans: str):
        return F.array_join(F.array_sort(F.array_distinct(F.col(spans)["label"])), ",")

    return found.select(
        "doc_id", "n_words", F.size("named").cast("long").alias("n_base"),
        F.array_min("named.start").cast("long").alias("first_word"), F.array_max("named.start").cast("long").alias("last_word"),
        labels("named").alias("base_labels"), labels("spans").alias("labels"),
        F.coalesce(F.array_max("spans.covered"), F.lit(0.0)).alias("score"))
