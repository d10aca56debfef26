"""From raw documents to packed training sequences.

Each stage is a function of (spark, docs, folder) that returns the documents it
keeps, with all their columns; the last returns the pieces of the sequences. The
folder holds further tables that a stage needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.llm.contamination import find_leaks
from shelfspark.llm.languages import UNDETERMINED, held_out, identify, train
from shelfspark.llm.near_duplicates import near_duplicates
from shelfspark.llm.packing import pack_documents
from shelfspark.llm.pseudonyms import pseudonymise
from shelfspark.llm.queries import pseudonym_key
from shelfspark.llm.tables import corpus_table, numbered, small_batches, stored, without


def free_name(docs: DataFrame, name: str) -> str:
    """A column name that the documents don't have."""
    while name.lower() in (c.lower() for c in docs.columns):
        name += "_"
    return name


def keep_identified(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose language can't be told: those without any letter."""
    small_batches(spark)
    model = train(docs.where(~held_out()))
    if model is None:  # no labels to learn from: any text with a letter may be in some language
        return docs.where(F.col("text").rlike(r"\p{L}"))
    rows = docs.select(F.struct("*").alias("row"), "text")  # whatever names its columns have
    return identify(rows, model, keep=["row"]).where(f"lang_pred <> '{UNDETERMINED}'").select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies, and one
    row of it."""
    row = free_name(docs, "row")  # a key of each single row: ids may be missing or repeated
    rows = numbered(docs, row)
    groups = stored(near_duplicates(rows, id_col=row).where("n_shingles > 0").select(F.col(row).alias("row"), "component_id"))
    ids = rows.select(F.col(row).alias("row"), F.col("doc_id").alias("id"))
    firsts = (groups.join(ids, "row").groupBy("component_id")
              .agg(F.min(F.struct(F.isnull("id").alias("no_id"), "id", "row")).alias("first")).select("first.row"))
    return without(rows, groups.join(firsts, "row", "left_anti").select(F.col("row").alias(row)), row).drop(row)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain benchmark items."""
    row = free_name(docs, "row")
    rows = numbered(docs, row)
    return without(rows, find_leaks(rows, corpus_table(spark, f"{folder}/benchmark.parquet"), id_col=row), row).drop(row)


def replace_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Put pseudonyms in the place of personal data."""
    count = free_name(docs, "count")
    return pseudonymise(docs, pseudonym_key(spark), count_col=count).drop(count)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents' tokens into sequences."""
    return pack_documents(docs)


STAGES = [
    ("language", keep_identified),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("personal data", replace_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``<folder>/documents.parquet``, each on what the one
    before kept."""
    docs = corpus_table(spark, f"{folder}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder))
    return STAGES[-1][1](spark, docs, folder)
