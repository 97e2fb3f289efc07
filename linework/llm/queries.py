"""The operators applied to a folder of corpus tables, one result table each.

Every function takes the session and the folder that holds ``documents``,
``benchmark``, ``embeddings`` and ``pages``, reads whole tables and returns all
rows.  Spans and sets are shown as text and fingerprints, to compare runs.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linework.llm import credentials, decontaminate, embeddings, language, near_duplicates, packing, pages, pii, resample


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _listed(spans: Column, name) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", name(s), s["start"], s["end"])), ",")


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in each document: counts, and all spans."""
    found = pii.find_pii(_table(spark, tables_dir, "documents"), ["doc_id"])
    plain = F.filter("pii", lambda s: s["rank"] < 4)
    count = lambda rank: F.size(F.filter("pii", lambda s: s["rank"] == rank)).cast("long")
    return found.select(
        "doc_id", *(count(rank).alias(f"n_{pii.KINDS[rank].name}") for rank in range(4)),
        F.sha2(_listed(plain, lambda s: s["kind"]), 256).alias("base_sha256"), _listed(F.col("pii"), lambda s: s["kind"]).alias("spans"),
    )


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of test items in each document, and whether they make up a twentieth of it."""
    docs, items = _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark")
    found = decontaminate.find_passages(docs, items, ["doc_id"])
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), decontaminate.is_contaminated().alias("contaminated"), "longest_hit",
    )


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their runs of three words."""
    docs = _table(spark, tables_dir, "documents")
    return near_duplicates.near_duplicates(docs, words=3, threshold=0.85).withColumnRenamed("id", "doc_id")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of each document; a third of the documents is never learned from."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text", "lang", held_out.alias("held_out"))
    profiles = language.learn_profiles(docs.where("not held_out"), "text", "lang")
    return language.identify(docs, profiles, ["doc_id", "held_out"])


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of embeddings of one label whose cosine is 0.93 or more."""
    return embeddings.near_vectors(_table(spark, tables_dir, "embeddings"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of each web page."""
    return pages.extract_pages(_table(spark, tables_dir, "pages"))


def secret_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in each document: counts of the fixed forms, and all spans."""
    found = credentials.scan_secrets(_table(spark, tables_dir, "documents"), ["doc_id"])
    kinds = F.array(*map(F.lit, credentials.KINDS))
    name = lambda s: F.get(kinds, s["kind"])
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id", *(count(kind).alias(f"n_{credentials.KINDS[kind]}") for kind in range(3)),
        F.sha2(_listed(F.filter("secrets", lambda s: s["kind"] < 3), name), 256).alias("base_sha256"),
        _listed(F.col("secrets"), name).alias("spans"),
    )


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of each piece of a document in sequences of 4096 tokens."""
    packed = packing.pack(_table(spark, tables_dir, "documents"), tokenizer_file())
    return packed.select(
        F.col("id").alias("doc_id"), "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset"
    )


def drawn_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A tenth of the longer documents, drawn for their likeness to the test items."""
    docs, items = _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark")
    return resample.resample(docs, items).withColumnRenamed("id", "doc_id")


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
