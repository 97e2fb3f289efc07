"""Sorted Parquet outputs that are looked up by key.

Beside its part files, an output holds an index of the first and last key of
each.  A look-up reads the index and then only the parts that can hold its
keys; the others aren't even opened.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

INDEX = "_index"  # readers of the folder skip names with an underscore


def write_ordered(df: DataFrame, path: str, key: str) -> None:
    """Write ``df`` sorted by ``key`` into a new folder, with its index.

    Parts are ranges of keys.  Rows with a null key come first and are in no
    range.  The other columns break ties, so that a frequent key can fill
    several parts.
    """
    path = path.rstrip("/")
    rest = [c for c in df.columns if c != key]
    df.repartitionByRange(key, *rest).sortWithinPartitions(key).write.parquet(path)
    stored = df.sparkSession.read.schema(df.schema).parquet(path)
    parts = stored.select("_metadata.file_name", F.col(key).alias("key")).groupBy("file_name")
    parts.agg(F.min("key").alias("first"), F.max("key").alias("last")).coalesce(1).write.parquet(f"{path}/{INDEX}")


def read_between(spark: SparkSession, path: str, key: str, first, last) -> DataFrame:
    """Rows of a sorted output whose ``key`` is from ``first`` to ``last``, both included."""
    path = path.rstrip("/")
    index = spark.read.parquet(f"{path}/{INDEX}")
    # No more names than the output has parts.
    parts = [r.file_name for r in index.where((F.col("first") <= F.lit(last)) & (F.col("last") >= F.lit(first))).collect()]
    if not parts:
        return spark.read.parquet(path).limit(0)
    return spark.read.parquet(*(f"{path}/{name}" for name in parts)).where(F.col(key).between(first, last))
