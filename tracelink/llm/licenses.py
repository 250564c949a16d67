"""License notices by diagonal voting.

The known notices are split into words, and every run of neighbouring words is
hashed with its position. All word runs of the documents are joined to these
positions; a match votes for the diagonal "place in document minus place in
notice". A copied notice collects its votes on one diagonal, or on a few
neighbouring ones where words were added or left out. Neighbouring diagonals
are merged, and a span counts when enough of the notice was found in it.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracelink.llm.tables import corpus_table

# Phrases that name a license; each place where their words stand in a row counts.
PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}
# Opening sentences of common notices; most of their words must be found.
NOTICES = {
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    "documentation files": "mit",
    "you may not use this file except in compliance with the License. You may obtain a copy of the License at": "apache",
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU": "gpl",
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
    "the following conditions are met": "bsd",
    "This Source Code Form is subject to the terms of the Mozilla Public License": "mpl",
    "licensed under CC BY 4.0": "cc-by",
    "licensed under CC BY-SA 4.0": "cc-by-sa",
    "licensed under CC BY-NC 4.0": "cc-by-nc",
    "licensed under a Creative Commons Attribution 4.0 International License": "cc-by",
}
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
NEIGHBOURS = 3
SHARE = 0.75


def words_of(text: str):
    """The lower-case words of a text column: runs of digits, letters and non-ASCII characters."""
    return F.array_remove(F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), SEPARATORS), "")


def _positions(spark: SparkSession, phrases: dict[str, str], notices: dict[str, str]) -> DataFrame:
    """One row per word run of each phrase (2 words) and notice (4 words); a few hundred bytes per notice."""
    rows = []
    for number, (text, label, exact) in enumerate(
        [(t, v, True) for t, v in phrases.items()] + [(t, v, False) for t, v in notices.items()]
    ):
        words = [w for w in re.split(SEPARATORS, text.lower()) if w]
        run = 2 if exact else 4
        if len(words) < run:
            raise ValueError(f"needs at least {run} words: {text!r}")
        for i in range(len(words) - run + 1):
            rows.append((number, label, exact, len(words) - run + 1, i, words[i : i + 2], words[i + 2 : i + run]))
    frame = spark.createDataFrame(
        rows, "notice int, label string, exact boolean, runs int, at int, pair array<string>, more array<string>"
    )
    more = F.when(~F.col("exact"), F.xxhash64(F.col("more")[0], F.col("more")[1]))
    return frame.select(
        "notice", "label", "exact", "runs", "at", F.xxhash64(F.col("pair")[0], F.col("pair")[1]).alias("pair"), more.alias("more")
    )


def find_notices(
    docs: DataFrame, phrases: dict[str, str], notices: dict[str, str], neighbours: int = NEIGHBOURS, share: float = SHARE
) -> DataFrame:
    """Verified spans: doc_id, digest, label, exact, first and last word, and the share of the notice found.

    ``digest`` tells rows with a repeated doc_id apart; fully repeated rows give one set of spans.
    """
    words = docs.select("doc_id", F.xxhash64("text").alias("digest"), words_of("text").alias("words"))
    runs = words.select("doc_id", "digest", "words", F.posexplode("words").alias("place", "word"))
    word = lambda k: F.get("words", F.col("place") + k)
    runs = runs.select(
        "doc_id",
        "digest",
        "place",
        F.xxhash64("word", word(1)).alias("pair"),
        F.xxhash64(word(2), word(3)).alias("next_pair"),
    )
    votes = (
        runs.join(F.broadcast(_positions(docs.sparkSession, phrases, notices)), "pair")
        .where(F.col("more").isNull() | (F.col("more") == F.col("next_pair")))
        .groupBy("doc_id", "digest", "notice", "label", "exact", "runs", (F.col("place") - F.col("at")).alias("diagonal"))
        .agg(F.collect_set("at").alias("found"), F.min("place").alias("first"), F.max("place").alias("last"))
    )
    along = Window.partitionBy("doc_id", "digest", "notice").orderBy("diagonal")
    gap = F.col("diagonal") - F.lag("diagonal").over(along)
    apart = gap.isNull() | F.col("exact") | (gap > neighbours)
    merged = (
        votes.withColumn("apart", apart.cast("int"))
        .withColumn("span", F.sum("apart").over(along))
        .groupBy("doc_id", "digest", "notice", "label", "exact", "runs", "span")
        .agg(
            F.size(F.array_distinct(F.flatten(F.collect_list("found")))).alias("hits"),
            F.min("first").alias("first"),
            F.max("last").alias("last"),
        )
    )
    return merged.where(F.when(F.col("exact"), F.col("hits") == F.col("runs")).otherwise(F.col("hits") >= share * F.col("runs"))).select(
        "doc_id", "digest", "label", "exact", "first", "last", (F.col("hits") / F.col("runs")).alias("share")
    )


def scan_licenses(docs: DataFrame, phrases: dict[str, str] | None = None, notices: dict[str, str] | None = None) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text) with its license labels.

    n_base, first_word, last_word and base_labels describe the phrases alone;
    labels adds those of the notices. score is the largest share found of a
    phrase or notice, 0 without any. Null texts count as empty: no words, no
    labels, null places. Repeated rows each get the same result.
    """
    spans = find_notices(docs, PHRASES if phrases is None else phrases, NOTICES if notices is None else notices)
    base = lambda c: F.when(F.col("exact"), F.col(c))
    per_doc = spans.groupBy("doc_id", "digest").agg(
        F.count(base("first")).alias("n_base"),
        F.min(base("first")).cast("long").alias("first_word"),
        F.max(base("first")).cast("long").alias("last_word"),
        F.array_join(F.array_sort(F.collect_set(base("label"))), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.collect_set("label")), ",").alias("labels"),
        F.max("share").alias("score"),
    )
    per_doc = per_doc.withColumnRenamed("doc_id", "found_id").withColumnRenamed("digest", "found_digest")
    counted = docs.select("doc_id", F.xxhash64("text").alias("digest"), F.size(words_of("text")).cast("long").alias("n_words"))
    return counted.join(
        per_doc, F.col("doc_id").eqNullSafe(F.col("found_id")) & (F.col("digest") == F.col("found_digest")), "left"
    ).select(
        "doc_id",
        "n_words",
        F.coalesce("n_base", F.lit(0)).alias("n_base"),
        "first_word",
        "last_word",
        F.coalesce("base_labels", F.lit("")).alias("base_labels"),
        F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """License labels of the documents table."""
    return scan_licenses(corpus_table(spark, data_dir, "documents"))
