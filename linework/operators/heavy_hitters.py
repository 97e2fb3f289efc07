"""Heavy hitters from Spark's mergeable frequent-items sketch."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def heavy_hitters(df: DataFrame, col: str, share: float, out: str = "n") -> DataFrame:
    """``(col, n)``: values holding at least ``share`` of all non-null values.

    With ``T`` the number of non-null values and ``c(v)`` a value's count:
    every value with ``c(v) >= share * T`` is reported, no value with
    ``c(v) < share * T / 2`` is, and each ``n`` is within ``share * T / 10`` of
    ``c(v)``.  The sketch tracks ``m`` values and errs by at most ``3.5 T / m``.
    """
    tracked = 2 ** math.ceil(math.log2(35 / share))
    most = math.ceil(2 / share)
    top = F.expr(f"approx_top_k(`{col}`, {most}, {tracked})")
    found = df.where(F.col(col).isNotNull()).agg(F.count(F.lit(1)).alias("_total"), top.alias("_top"))
    rows = found.select("_total", F.explode("_top").alias("_v"))
    return rows.where(F.col("_v.count") >= 0.7 * share * F.col("_total")).select(
        F.col("_v.item").alias(col), F.col("_v.count").cast("double").alias(out)
    )
