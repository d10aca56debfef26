"""Corpus jobs over a folder of tables.

Each function takes (spark, folder), reads ``<folder>/<table>.parquet`` whole and
returns one result table with plain columns.
"""

from __future__ import annotations

from secrets import token_bytes

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.llm.alignment import align_tokenizers
from shelfspark.llm.contamination import find_leaks
from shelfspark.llm.exact_duplicates import exact_duplicates
from shelfspark.llm.languages import held_out, identify, train
from shelfspark.llm.licenses import scan_licenses
from shelfspark.llm.main_text import extract_main_text
from shelfspark.llm.manifest import dataset_manifest, row_digest
from shelfspark.llm.near_duplicates import near_duplicates
from shelfspark.llm.nearest import integer_vectors, top_k
from shelfspark.llm.packing import pack_documents
from shelfspark.llm.pseudonyms import pseudonymise
from shelfspark.llm.secrets import KINDS, find_secrets
from shelfspark.llm.sharding import shuffled_shards
from shelfspark.llm.tables import corpus_table

PSEUDONYM_KEY_CONF = "spark.shelfspark.pseudonymKey"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return corpus_table(spark, f"{folder.rstrip('/')}/{name}.parquet")


_KEY_OF_THIS_PROCESS = token_bytes(32)


def pseudonym_key(spark: SparkSession) -> bytes:
    """The secret under ``spark.shelfspark.pseudonymKey``. Without one, a random key
    that nobody knows and that ends with this process: equal values stay linked
    within its results, but not with those of other runs."""
    key = spark.conf.get(PSEUDONYM_KEY_CONF, None)
    return key.encode() if key else _KEY_OF_THIS_PROCESS


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return extract_main_text(_table(spark, folder, "pages"))


def license_statements(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices in every document."""
    found = scan_licenses(_table(spark, folder, "documents"))
    return found.withColumns({c: F.array_join(c, ",") for c in ("base_labels", "labels")}).select(
        "doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain benchmark items."""
    return find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences of 2048 tokens."""
    return pack_documents(_table(spark, folder, "documents"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of credentials in every document."""
    found = find_secrets(_table(spark, folder, "documents"))
    plain = F.filter("spans", lambda s: s["layer"] == 0)

    def number(kind: str) -> Column:
        return F.size(F.filter(plain, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select(
        "doc_id",
        *[number(kind) for kind in KINDS],
        F.sha2(listed(plain), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"), "n_closed")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of near copies and whether it is the one to keep."""
    return near_duplicates(_table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best matches, among all vectors, of every hundredth one."""
    vectors = integer_vectors(_table(spark, folder, "embeddings"), "vec_id", "embedding")
    return top_k(vectors.where("id % 100 = 0"), vectors, 10).withColumnRenamed("id", "vec_id")


def shuffled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents dealt into 16 shards in shuffled order."""
    text = F.coalesce("text", F.lit(""))
    sized = _table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    return shuffled_shards(sized, ["doc_id", "size", "text_crc32"]).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def pseudonymised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with personal data replaced by pseudonyms."""
    return pseudonymise(_table(spark, folder, "documents"), pseudonym_key(spark))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from four fifths of them."""
    docs = _table(spark, folder, "documents")
    model = train(docs.where(~held_out()))
    return identify(docs, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def identical_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of equal texts and whether it is the one to keep."""
    return exact_duplicates(_table(spark, folder, "documents"))


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """The Merkle proof of every document, and what it says about a copy in which
    about every fifth document has lost its capital letters."""
    lowered = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    altered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    return dataset_manifest(_table(spark, folder, "documents"), F.when(altered, row_digest(
        F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), lowered)))


def aligned_tokenizers(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers lie beside each other in every document."""
    return align_tokenizers(_table(spark, folder, "documents"))
