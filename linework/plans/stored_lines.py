"""A stored set of lines that deliveries are compared with, day after day.

The lines are kept in buckets by their hash, as a bucketed table of Spark's
catalog.  A set operation between a delivery and the stored lines then
shuffles the delivery only; the stored side is read where it lies, bucket by
bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linework.functions.text import line_text


def _distinct_lines(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("line").isNotNull()).select(line_text("line").alias("line")).distinct()


class StoredLines:
    """The catalog's table ``table``, with its files in ``path``, in ``buckets`` buckets.

    ``buckets`` is fixed when the table is made.  It should be no less than
    ``spark.sql.shuffle.partitions``, or Spark may prefer to shuffle both
    sides, and large enough for a bucket to fit a task.  One writer at a time.
    """

    def __init__(self, spark: SparkSession, table: str, path: str, buckets: int | None = None):
        self.spark, self.table, self.path = spark, table, path
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))

    def read(self) -> DataFrame:
        """The stored lines, each once."""
        if not self.spark.catalog.tableExists(self.table):
            return self.spark.createDataFrame([], "line string")
        return self.spark.table(self.table)

    def add(self, rows: DataFrame) -> None:
        """Store the lines of ``rows`` that aren't stored yet; adding them again changes nothing."""
        new = self.missing(rows).repartition(self.buckets, "line")  # one file a bucket
        writer = new.write.format("parquet").bucketBy(self.buckets, "line").sortBy("line").option("path", self.path)
        writer.mode("append").saveAsTable(self.table)

    def missing(self, rows: DataFrame) -> DataFrame:
        """Distinct lines of ``rows`` that are not stored."""
        return _distinct_lines(rows).join(self.read(), "line", "left_anti")

    def known(self, rows: DataFrame) -> DataFrame:
        """Distinct lines of ``rows`` that are stored."""
        return _distinct_lines(rows).join(self.read(), "line", "left_semi")

    def union(self, rows: DataFrame) -> DataFrame:
        """Stored lines and those of ``rows``, each once."""
        return self.read().unionByName(self.missing(rows))
