"""Licence notices in texts, found by diagonal voting.

Rolling hashes of three words of every text are joined to their places in a
table of notices.  A match votes for a diagonal, the difference of both places;
votes on one diagonal continue each other, and an inserted or missing word moves
the rest of a notice to a neighbouring one, so close diagonals are merged.  A
merged span counts once it holds enough of its notice in about its length.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardlake.llm.common import read_table

WINDOW_WORDS = 3
# A notice of up to 62 words has up to 60 windows, one bit each in a span's mask.
MOST_WORDS = 62
# Share of a notice's windows that a text must hold.
LEAST_SHARE = 0.8
# Words that may be added or missing between two parts of a notice.
SHIFT = 3

# Wordings that settle a licence by themselves, wherever they stand.
PHRASES = [
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
]
# Passages that public licences and their usual notices are known by.  Where versions share most words, the passage is
# short, so that the words that differ weigh enough.
NOTICES = [
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
            "documentation files the software to deal in the software without restriction"),
    ("mit", "spdx license identifier mit"),
    ("apache-2", "you may not use this file except in compliance with the license you may obtain a copy of the license at"),
    ("apache-2", "spdx license identifier apache 2 0"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that "
            "the following conditions are met"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    ("gpl-2", "gnu general public license version 2"),
    ("gpl-2", "free software foundation either version 2 of the license"),
    ("gpl-3", "gnu general public license version 3"),
    ("gpl-3", "free software foundation either version 3 of the license"),
    ("agpl-3", "gnu affero general public license"),
    ("lgpl", "gnu lesser general public license"),
    ("mpl-2", "subject to the terms of the mozilla public license"),
    ("cc-by", "cc by 4 0"),
    ("cc-by-sa", "cc by sa"),
    ("cc-by-sa", "creative commons attribution sharealike"),
    ("cc-by-nc", "creative commons attribution noncommercial"),
    ("cc-by-nd", "cc by nd"),
    ("unlicense", "this is free and unencumbered software released into the public domain"),
]


def _words(text: Column) -> Column:
    """Runs of digits, letters a-z and characters beyond ASCII, after A-Z became lower case."""
    plain = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(plain, "[\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+"), "")


def _windows(words: str) -> Column:
    """Each word with its place and the hash of the window that starts there."""
    return F.transform(words, lambda word, place: F.struct(place.alias("place"), word.alias("word"), F.xxhash64(
        word, *[F.get(F.col(words), place + i) for i in range(1, WINDOW_WORDS)]).alias("hash")))


# Stands for a row itself beside its windows, and matches nothing.
_ROW = "array(named_struct('place', int(null), 'word', string(null), 'hash', bigint(null)))"


def notice_windows(spark: SparkSession, phrases: list[tuple[str, str]], notices: list[tuple[str, str]]) -> DataFrame:
    """One row per window of each phrase and notice."""
    rows = [(n, label, n < len(phrases), text) for n, (label, text) in enumerate([*phrases, *notices])]
    for _, _, _, text in rows:
        if not WINDOW_WORDS <= len(text.split()) <= MOST_WORDS:
            raise ValueError(f"a notice needs {WINDOW_WORDS} to {MOST_WORDS} words: {text[:60]}")
    table = spark.createDataFrame(rows, "notice int, label string, phrase boolean, text string").withColumn("words", _words(F.col("text")))
    size = F.size("words") - (WINDOW_WORDS - 1)
    return (table.select("notice", "label", "phrase", size.alias("windows"), F.inline(_windows("words")))
            .where("place < windows").withColumnRenamed("place", "notice_place").withColumnRenamed("word", "notice_word"))


def find_licenses(docs: DataFrame, phrases: list[tuple[str, str]] = PHRASES, notices: list[tuple[str, str]] = NOTICES) -> DataFrame:
    """The licences that each text names.

    ``doc_id``, ``n_words``, ``n_base`` (places where a phrase stands),
    ``first_word`` and ``last_word`` (the first and last of these places, in
    words from 0, else null), ``base_labels`` (of phrases) and ``labels`` (of
    phrases and notices; distinct, sorted, comma-joined) and ``score``, the
    highest share of a phrase or notice that the text holds.

    Null and empty texts have no words.  Every row gives a row, also where rows
    repeat or ids are null; other columns are ignored.  Texts count as a whole,
    whatever their length.
    """
    text = F.coalesce("text", F.lit(""))
    # Equal rows are worked on together and told apart at the end by their number.
    row = ["doc_id", "text_hash", "n_words"]
    hashed = docs.select(F.col("doc_id").cast("long"), F.xxhash64(text).alias("text_hash"), _words(F.col("text")).alias("words"))
    table = notice_windows(docs.sparkSession, phrases, notices)
    # Few windows of a text are in any notice; only these become rows.
    known = [r["hash"] for r in table.select("hash").distinct().collect()]
    matching = F.filter(_windows("words"), lambda window: window["hash"].isin(known))
    places = hashed.select("doc_id", "text_hash", F.size("words").cast("long").alias("n_words"), F.inline(F.concat(F.expr(_ROW), matching)))
    votes = places.join(F.broadcast(table).withColumnRenamed("hash", "notice_hash"), F.expr("hash = notice_hash and word = notice_word"), "left")
    diagonals = votes.groupBy(*row, "notice", "label", "phrase", "windows", (F.col("place") - F.col("notice_place")).alias("start")).agg(
        F.expr("bit_or(shiftleft(1L, notice_place))").alias("mask"), F.expr("count_if(place is null)").alias("copies"))

    along = Window.partitionBy(*row, "notice").orderBy("start")
    apart = F.coalesce(F.col("start") - F.lag("start").over(along) > SHIFT, F.lit(True))
    spans = (diagonals.repartition("doc_id", "text_hash", "n_words").withColumn("apart", apart.cast("int"))
             .withColumn("span", F.sum("apart").over(along))
             .withColumn("stands", F.expr("phrase and bit_count(mask) = windows"))
             .groupBy(*row, "notice", "label", "phrase", "windows", "span").agg(
                 F.expr("bit_count(bit_or(mask))").alias("held"), F.sum("copies").alias("copies"), F.expr("count_if(stands)").alias("n_base"),
                 F.expr("min(start) filter (where stands)").alias("first_word"), F.expr("max(start) filter (where stands)").alias("last_word")))
    share = F.col("held") / F.col("windows")
    verified = F.when(F.col("phrase"), F.col("n_base") > 0).otherwise(share >= LEAST_SHARE)
    found = spans.groupBy(*row).agg(
        F.sum("n_base").alias("n_base"), F.min("first_word").cast("long").alias("first_word"), F.max("last_word").cast("long").alias("last_word"),
        F.collect_set(F.when(F.col("n_base") > 0, F.col("label"))).alias("base_labels"),
        F.collect_set(F.when(verified, F.col("label"))).alias("labels"),
        F.coalesce(F.max(share), F.lit(0.0)).alias("score"), F.sum("copies").alias("copies"))
    joined = {c: F.array_join(F.sort_array(c), ",") for c in ("base_labels", "labels")}
    return found.withColumns(joined).withColumn("copy", F.explode(F.expr("sequence(1, copies)"))).select(
        "doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences named in every document."""
    return find_licenses(read_table(spark, data_dir, "documents"))
