"""License statements in texts, by diagonal voting.

Every pair of consecutive words of every text is hashed and joined with the
places of the same pair in a few template statements. A place p in the text and
t in the template vote for the diagonal p - t: all words of a statement that was
copied whole vote for one diagonal. Short phrases count when every pair votes.
For longer notices, neighbouring diagonals are merged, since a word more or less
moves the rest of the statement by one, and the merged span must cover most of
the template within about its length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Phrases and the label each stands for.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Labels of longer statements, found also when worded a little differently.
NOTICES = {
    "apache-2.0": "Licensed under the Apache License, Version 2.0",
    "cc-by-nc-4.0": "Licensed under CC BY-NC 4.0",
    "gpl-3.0": "licensed under the GNU General Public License, version 3",
    "mit-text": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and"
                " associated documentation files, to deal in the Software without restriction",
    "bsd-text": "Redistribution and use in source and binary forms, with or without modification, are permitted"
                " provided that the following conditions are met",
    "gpl-text": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU"
                " General Public License as published by the Free Software Foundation",
}

#: Pairs made of these words alone say nothing about where a notice stands.
COMMON_WORDS = ("a", "and", "any", "are", "as", "by", "in", "is", "it", "of", "or", "that", "the", "this", "to", "with")

_COVERED = 0.7
_SHIFT = 3
_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _words(text: Column) -> Column:
    # No capital but A-Z has a lower-case form that would part or join words here.
    return F.regexp_extract_all(F.lower(text), F.lit(f"({_WORD})"), F.lit(1))


def _templates(spark) -> DataFrame:
    """One row per voting word pair of every template; a few hundred rows."""
    rows = [(label, True, phrase) for phrase, label in PHRASES.items()] + [(k, False, v) for k, v in NOTICES.items()]
    schema = T.StructType().add("label", "string").add("base", "boolean").add("statement", "string")
    common = F.array(*[F.lit(w) for w in COMMON_WORDS])
    pairs = (
        spark.createDataFrame(rows, schema)
        .withColumn("words", _words(F.col("statement")))
        .withColumn("at", F.explode(F.sequence(F.lit(0), F.size("words") - 2)))
        .withColumn("pair", F.slice("words", F.col("at") + 1, 2))
        .where(F.col("base") | (F.size(F.array_except("pair", common)) > 0))
    )
    return pairs.select("label", "base", "at", "pair", F.xxhash64(F.col("pair")[0], F.col("pair")[1]).alias("gram"),
                        F.count(F.lit(1)).over(Window.partitionBy("label", "base")).alias("pairs"))


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: the id, ``n_words``, ``n_base`` (places of the
    phrases), ``first_word`` and ``last_word`` (smallest and largest start of
    these, counted in words from 0), ``base_labels``, ``labels`` (with those of
    the notices; both arrays sorted) and ``score``, the largest share of a
    statement that was found (1 for a phrase).

    Words are runs of ASCII letters and digits and of all other characters
    beyond ASCII. Null or empty text has no words and no labels. Repeated rows
    come back repeated; other columns are ignored.
    """
    words = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
        _words(F.coalesce(F.col(text_col), F.lit(""))).alias("words"),
    )
    # The pair at place 0 is no pair: it keeps a row for every text.
    grams = F.concat(F.array(F.lit(None).cast("long")), F.transform(
        F.slice("words", F.lit(1), F.greatest(F.size("words") - 1, F.lit(0))),
        lambda word, i: F.xxhash64(word, F.get("words", i + 1))))
    voted = (
        words.select("row", "id", "words", F.posexplode(grams).alias("place", "gram"))
        .join(F.broadcast(_templates(docs.sparkSession)), "gram", "left")
        .where((F.col("place") == 0) | (F.slice("words", F.greatest("place", F.lit(1)), 2) == F.col("pair")))
    )
    diagonals = voted.groupBy("row", "id", "label", "base", "pairs", (F.col("place") - 1 - F.col("at")).alias("diagonal")).agg(
        F.max(F.size("words")).alias("n_words"), F.count("label").alias("votes"),
        F.min("place").alias("low"), F.max("place").alias("high"))
    diagonals = diagonals.where("label is null or votes = pairs or (not base and votes > 1)")

    by_template = Window.partitionBy("row", "label", "base").orderBy("diagonal")
    starts = F.coalesce((F.col("diagonal") - F.lag("diagonal").over(by_template) > _SHIFT).cast("int"), F.lit(1))
    spans = (
        diagonals.withColumn("starts", starts).withColumn("span", F.sum("starts").over(by_template))
        .groupBy("row", "id", "label", "base", "pairs", F.when(F.col("base"), F.col("diagonal")).otherwise(F.col("span")).alias("span"))
        .agg(F.max("n_words").alias("n_words"), F.sum("votes").alias("votes"), F.min("low").alias("low"),
             F.max("high").alias("high"), F.min("diagonal").alias("start"))
    )
    share = F.least(F.col("votes") / F.col("pairs"), F.lit(1.0))
    found = F.col("label").isNotNull() & (F.col("base") | (
        (share >= _COVERED) & (F.col("high") - F.col("low") <= 2 * F.col("pairs") + _SHIFT)))
    is_base = found & F.col("base")
    return spans.groupBy("row", "id").agg(
        F.max("n_words").cast("long").alias("n_words"),
        F.count(F.when(is_base, 1)).alias("n_base"),
        F.min(F.when(is_base, F.col("start"))).cast("long").alias("first_word"),
        F.max(F.when(is_base, F.col("start"))).cast("long").alias("last_word"),
        F.array_sort(F.collect_set(F.when(is_base, F.col("label")))).alias("base_labels"),
        F.array_sort(F.collect_set(F.when(found, F.col("label")))).alias("labels"),
        F.coalesce(F.max(F.when(found, share)), F.lit(0.0)).alias("score"),
    ).drop("row").withColumnRenamed("id", id_col)
