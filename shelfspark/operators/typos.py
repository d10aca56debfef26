"""Spellings that differ by one or two typing errors.

An edit puts in, takes out or swaps one letter, so of two texts within two edits of
each other, neither has more than two letters that the other lacks, wherever they
stand. Every text is indexed by the sum of its letters' hashes without up to two of
them, and equal sums meet in an ordinary join: no text is compared with all others.
The index grows with the number of different letters, not with the text's length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def allowed_edits(form: Column) -> Column:
    """Two edits from eight characters on, one from four, none below: short names
    differ by little from each other anyway."""
    size = F.length(form)
    return F.when(size >= 8, 2).when(size >= 4, 1).otherwise(0)


def _digits(form: Column) -> Column:
    return F.regexp_replace(form, r"\P{Nd}+", "")


def _hash(text: Column) -> Column:
    """40 bits, so that the sum over a text stays within 64."""
    return F.shiftrightunsigned(F.xxhash64(text), 24)


def letter_keys(texts: DataFrame, text: str) -> DataFrame:
    """(``text``, key, gone): a row for the text's letters without each choice of up to
    ``allowed_edits`` of them, which are ``gone``. Digits all stay, in their order."""
    form = F.col(text)
    letters = F.array_distinct(F.split(F.regexp_replace(form, r"\p{Nd}+", ""), ""))
    hashed = texts.select(
        text, allowed_edits(form).alias("allowed"),
        F.aggregate(F.split(form, ""), _hash(_digits(form)), lambda total, c: total + _hash(c)).alias("all"),
        F.transform(F.filter(letters, lambda c: c != ""), lambda c: F.struct(c.alias("c"), _hash(c).alias("h"))).alias("letters"))

    def one(a: Column) -> Column:
        return F.struct((F.col("all") - a["h"]).alias("key"), a["c"].alias("gone"))

    def two(a: Column) -> Column:
        return F.transform(F.filter("letters", lambda b: b["c"] >= a["c"]), lambda b: F.struct(
            (F.col("all") - a["h"] - b["h"]).alias("key"), F.concat(a["c"], b["c"]).alias("gone")))

    none = F.array().cast("array<struct<key:bigint,gone:string>>")
    return hashed.select(text, F.inline(F.concat(
        F.array(F.struct(F.col("all").alias("key"), F.lit("").alias("gone"))),
        F.when(F.col("allowed") >= 1, F.transform("letters", one)).otherwise(none),
        F.when(F.col("allowed") >= 2, F.flatten(F.transform("letters", two))).otherwise(none))))


def close_spellings(texts: DataFrame, known: DataFrame, column: str = "form") -> DataFrame:
    """(``column``, near, edits): for each distinct text, all distinct known ones
    within ``allowed_edits`` of both, itself included.

    Texts whose digits differ never match: a number in a name tells sites apart.
    """
    a, b = (letter_keys(df.select(F.col(column).alias(name)).where(F.col(column) != "").distinct(), name)
            .withColumnRenamed("gone", f"gone_{name}") for df, name in ((texts, "a"), (known, "b")))
    # Spark sizes a table before its rows are multiplied and would send it whole to
    # every task. Two texts meet once: where each lacks just what the other doesn't have.
    met = a.join(b.hint("merge"), "key").where(F.expr("translate(gone_a, gone_b, '') = gone_a"))
    return (met.withColumn("edits", F.levenshtein("a", "b", 2))  # -1 if there are more
            .where(F.col("edits").between(0, F.least(allowed_edits(F.col("a")), allowed_edits(F.col("b")))))
            .where(_digits(F.col("a")) == _digits(F.col("b")))
            .select(F.col("a").alias(column), F.col("b").alias("near"), "edits").distinct())
