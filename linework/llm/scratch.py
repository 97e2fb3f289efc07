"""Intermediate tables that are removed once no later step reads them."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from linework.session import fresh_dir


def write_temporary(df: DataFrame, name: str) -> tuple[DataFrame, Callable[[], None]]:
    """Write ``df`` once in a fresh folder under the checkpoint folder.

    Returns the table read back and a function that removes it.  Until that
    is called the table serves later steps like any other written table, also
    after an executor is lost.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, name)
    df.write.parquet(path)

    def remove() -> None:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)

    return spark.read.schema(df.schema).parquet(path), remove
