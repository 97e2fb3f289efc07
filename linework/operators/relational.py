"""Grouping, projection and ordering operators.

All aggregations are planned with partial (map-side) aggregation, so a hot
key is combined inside each task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def project_distinct(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """The distinct values of ``cols``."""
    return df.select(*cols).distinct()


def count_by_key(df: DataFrame, keys: Sequence[str], count: str = "n") -> DataFrame:
    """Rows per distinct key, ``(*keys, n)``."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count))


def sum_by_key(df: DataFrame, keys: Sequence[str], col: str, out: str = "total") -> DataFrame:
    """64-bit sum of ``col`` per key."""
    return df.groupBy(*keys).agg(F.sum(F.col(col).cast("bigint")).alias(out))


def group_average(
    df: DataFrame,
    keys: Sequence[str],
    col: str,
    divisor: float | None = None,
    out: str = "average",
) -> DataFrame:
    """Average of ``col`` per key.

    With ``divisor=None`` this is the true mean as a double.  With a fixed
    divisor the 64-bit sum is converted to a 32-bit float and divided by the
    divisor in 32-bit float arithmetic, whatever the group size (a
    fixed-divisor "average", e.g. ``divisor=3``).
    """
    if divisor is None:
        return df.groupBy(*keys).agg(F.avg(col).alias(out))
    total = F.sum(F.col(col).cast("bigint")).cast("float")
    return df.groupBy(*keys).agg((total / F.lit(divisor).cast("float")).cast("float").alias(out))


def group_max(df: DataFrame, keys: Sequence[str], cols: dict[str, str]) -> DataFrame:
    """Maximum per key of each ``{out: col}``."""
    return df.groupBy(*keys).agg(*[F.max(c).alias(o) for o, c in cols.items()])


def repeated_rows(df: DataFrame, cols: Sequence[str], min_count: int = 2) -> DataFrame:
    """Distinct rows of ``cols`` that occur at least ``min_count`` times
    (``GROUP BY ... HAVING count(*) >= min_count``)."""
    return (
        df.groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") >= min_count)
        .select(*cols)
    )


def sort_by_key(df: DataFrame, keys: Sequence[str | Column]) -> DataFrame:
    """Global ascending sort; strings sort by their UTF-8 bytes.

    Planned as a range-partitioned sort, so part files written from the
    result and read in name order are globally sorted.
    """
    return df.orderBy(*keys)


def arg_max(by: Sequence[Column], value: Column) -> Column:
    """Aggregate: ``value`` of the row with the largest ``by`` tuple.

    Built on ``max`` of a struct, which Spark aggregates partially; ties in
    ``by`` are broken by ``value``.
    """
    return F.max(F.struct(*by, value.alias("_v")))["_v"]


def arg_min(by: Sequence[Column], value: Column) -> Column:
    """Aggregate: ``value`` of the row with the smallest ``by`` tuple."""
    return F.min(F.struct(*by, value.alias("_v")))["_v"]
