"""Documents to training sequences, in five stages.

Each stage takes the documents that the one before it kept.  All but the last
return the columns of the documents; the last returns packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linework.llm import credentials, decontaminate, language, near_duplicates, packing
from linework.llm.queries import tokenizer_file
from linework.session import materialize


def _plain(docs: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """``docs`` with numbered columns, so that none clashes with a result, and their names by the old ones."""
    names = {c: f"_c{i}" for i, c in enumerate(docs.columns)}
    return docs.toDF(*names.values()), names


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Name the language of documents that don't state it; drop those that are in none, having no letter."""
    plain, names = _plain(docs)
    profiles = language.learn_profiles(plain, names["text"], names["lang"])
    if not profiles:  # nothing to compare with, so no text has a language
        return plain.where(F.col(names["text"]).rlike(r"\p{L}")).toDF(*docs.columns)
    found = language.identify(plain, profiles, plain.columns, names["text"])
    found = found.where(F.col("lang_pred") != language.UNKNOWN)
    return found.withColumn(names["lang"], F.coalesce(names["lang"], "lang_pred")).select(plain.columns).toDF(*docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which test items make up a twentieth or more, and cut long passages of them from the others."""
    plain, names = _plain(docs)
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    found = decontaminate.find_passages(plain, items, plain.columns, names["text"])
    return decontaminate.cut_passages(found.where(~decontaminate.is_contaminated()), names["text"]).toDF(*docs.columns)


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every secret by a mark; all documents stay."""
    plain, names = _plain(docs)
    found = credentials.scan_secrets(plain, plain.columns, names["text"])
    return credentials.redact(found, names["text"]).toDF(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token sequences of a fixed length, one row per piece of a document."""
    return packing.pack(docs, tokenizer_file()).withColumnRenamed("id", "doc_id")


STAGES = [
    ("language", known_language),
    ("near_duplicates", one_of_each),
    ("decontamination", without_benchmarks),
    ("secrets", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
