"""Licence notices in documents, by diagonal voting over word pairs.

Every pair of consecutive words of every document is hashed and joined to the
places where template texts have the same pair. A match of document place p and
template place t votes for diagonal p - t, where the template would begin. Short
phrases need every vote of one diagonal, so they are found exactly and
everywhere. Longer notices may have words put in, left out or changed: their
neighbouring diagonals are merged, and a span counts when most of the template's
different pairs stand in it, each within a few words of its place.

Words are runs of letters, digits and non-ASCII characters, A-Z in lower case.
Null and empty texts have no words and no labels; repeated rows are scanned
alike; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.llm.rows import constant_rows, numbered, table

# Phrases that name a licence wherever they stand, with their labels.
PHRASES = [
    ("cc by", "cc-by"),
    ("general public license", "gpl"),
    ("all rights reserved", "reserved"),
]

# Usual notices of at most 64 words; they may differ a little in a document.
NOTICES = [
    ("licensed under the apache license version 2 0", "apache-2.0"),
    ("released under the mit license", "mit"),
    ("permission is hereby granted free of charge to any person obtaining a copy of this "
     "software and associated documentation files", "mit"),
    ("redistribution and use in source and binary forms with or without modification are "
     "permitted provided that the following conditions are met", "bsd"),
    ("this program is free software you can redistribute it and or modify it under the terms "
     "of the gnu general public license as published by the free software foundation", "gpl"),
    ("this source code form is subject to the terms of the mozilla public license", "mpl"),
    ("this work is licensed under a creative commons attribution", "creative-commons"),
]

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
MIN_SHARE = 0.75  # of a notice's pairs
MAX_SHIFT = 6  # words put in or left out over a whole notice
SHORT_WORD = 3  # a pair of such words is too common to vote for a notice


def _pairs(words: Column) -> Column:
    """Each word with the next; the last has none (null)."""
    return F.transform(words, lambda w, i: F.concat(w, F.lit(" "), F.get(words, i + 1)))


def templates(spark: SparkSession) -> DataFrame:
    """One row for each pair that may vote, and one that every document meets."""
    texts = [(i, exact, label, text) for i, (exact, label, text) in enumerate(
        [(True, label, text) for text, label in PHRASES]
        + [(False, label, text) for text, label in NOTICES])]
    pairs = constant_rows(spark, texts, ["template", "exact", "label", "text"]).select(
        "template", "exact", "label", F.posexplode(_pairs(F.split("text", " "))).alias("at", "pair"))
    voting = pairs.where(F.col("pair").isNotNull() & (
        F.col("exact") | ~F.col("pair").rlike(rf"^\w{{1,{SHORT_WORD}}} \w{{1,{SHORT_WORD}}}$")))
    size = F.count("*").over(Window.partitionBy("template"))
    return voting.withColumn("votes_needed", size).unionByName(constant_rows(
        spark, [(-1, False, "", 0, "", 1)],
        ["template", "exact", "label", "at", "pair", "votes_needed"])).withColumn(
        "hash", F.xxhash64("pair"))


def scan_licenses(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Words, exact phrase places and all labels of every document."""
    # The Kelvin sign is the one other character whose lower case is an ASCII letter.
    lower = F.lower(F.replace(F.coalesce(F.col(text), F.lit("")), F.lit("K"), F.lit("å")))
    words = numbered(docs.select(F.col(doc_id).alias("doc_id"), F.regexp_extract_all(
        lower, F.lit(WORD), F.lit(0)).alias("words")), "row")
    # An empty pair leads the list, so that a document without any match keeps a row.
    pairs = words.select("row", "doc_id", F.size("words").cast("long").alias("n_words"),
                         F.posexplode(F.concat(F.array(F.lit("")), _pairs(F.col("words"))))
                         .alias("place", "found"))
    known = F.broadcast(templates(docs.sparkSession))  # a fixed list of some hundred pairs
    votes = pairs.join(known, (F.xxhash64("found") == F.col("hash")) & (F.col("found") == F.col("pair")))
    # A pair votes once for a diagonal, as one bit, however often it recurs nearby.
    diagonals = votes.select(
        "row", "doc_id", "n_words", "template", "exact", "label", "votes_needed", "at",
        (F.col("place") - 1 - F.col("at")).cast("long").alias("diagonal")).repartition("row").groupBy(
        "row", "doc_id", "n_words", "template", "exact", "label", "votes_needed", "diagonal").agg(
        F.bit_or(F.expr("shiftleft(1L, at)")).alias("pairs"))
    nearby = Window.partitionBy("row", "template").orderBy("diagonal").rangeBetween(0, MAX_SHIFT)
    pairs_found = F.when(F.col("exact"), F.col("pairs")).otherwise(F.bit_or("pairs").over(nearby))
    spans = diagonals.withColumn("share", F.bit_count(pairs_found) / F.col("votes_needed"))
    phrase = F.col("exact") & (F.col("share") == 1)
    notice = ~F.col("exact") & (F.col("template") >= 0) & (F.col("share") >= MIN_SHARE)
    place = F.when(phrase, F.col("diagonal"))
    return spans.groupBy("row", "doc_id", "n_words").agg(
        F.count(place).alias("n_base"), F.min(place).alias("first_word"), F.max(place).alias("last_word"),
        _joined(F.when(phrase, F.col("label"))).alias("base_labels"),
        _joined(F.when(phrase | notice, F.col("label"))).alias("labels"),
        F.coalesce(F.max(F.when(phrase | notice, F.col("share"))), F.lit(0.0)).alias("score")).drop("row")


def _joined(label: Column) -> Column:
    return F.array_join(F.array_sort(F.collect_set(label)), ",")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and notices of every document."""
    return scan_licenses(table(spark, data_dir, "documents"))
