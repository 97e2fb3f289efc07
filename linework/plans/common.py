"""Helpers shared by the jobs."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linework.functions.text import line_text
from linework.plans.tables import path_exists
from linework.session import fresh_dir
from linework.sources.landing import read_table

log = logging.getLogger("linework")


def output_dir(spark: SparkSession, out_dir: str | None, name: str) -> str:
    """The caller's output folder, or a fresh one under the checkpoint folder."""
    return out_dir if out_dir else fresh_dir(spark, name)


def require_absent(spark: SparkSession, *paths: str) -> None:
    """Fail if any output exists, before a job writes the first of them."""
    for path in paths:
        if path_exists(spark, path):
            raise FileExistsError(f"output exists: {path}")


def lines(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    """A landing table with ``text``: the line without one trailing CR."""
    return read_table(spark, tables_dir, table).withColumn("text", line_text("line"))


def non_null_lines(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    """Like :func:`lines`, without the rows whose line is null."""
    return lines(spark, tables_dir, table).where(F.col("line").isNotNull())


def write_rejects(df: DataFrame, path: str, what: str) -> int:
    """Write set-aside rows as Parquet and report how many there were."""
    df.write.mode("error").parquet(path)
    n = df.sparkSession.read.parquet(path).count()
    log.info("%s: %d lines set aside in %s", what, n, path)
    return n
