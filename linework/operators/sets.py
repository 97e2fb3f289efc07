"""Set operations on rows: union, intersection, difference.

Spark's ``intersect`` and ``subtract`` become joins over every input row,
with a distinct aggregate above the join, so a line repeated a million times
is joined a million times in one task.  Here every set operation is one
aggregation over the tagged union of the inputs, ``GROUP BY row`` with one
membership flag per input: partial aggregation collapses repeats inside
each task before anything is shuffled, and only one shuffle is needed.

NULLs group together, as in Spark's own set operations.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _tagged(dfs: Sequence[DataFrame]) -> tuple[DataFrame, list[str]]:
    if not dfs:
        raise ValueError("at least one DataFrame is needed")
    cols = dfs[0].columns
    parts = [d.select(*cols).withColumn("_src", F.lit(i)) for i, d in enumerate(dfs)]
    return reduce(lambda a, b: a.unionByName(b), parts), cols


def membership(dfs: Sequence[DataFrame]) -> DataFrame:
    """Distinct rows of all inputs with boolean ``_in0``, ``_in1``, ...
    telling which inputs hold them."""
    tagged, cols = _tagged(dfs)
    flags = [F.max(F.col("_src") == i).alias(f"_in{i}") for i in range(len(dfs))]
    return tagged.groupBy(*cols).agg(*flags)


def union_distinct(*dfs: DataFrame) -> DataFrame:
    """Set union: every distinct row of any input once."""
    tagged, cols = _tagged(dfs)
    return tagged.select(*cols).distinct()


def intersect(a: DataFrame, b: DataFrame) -> DataFrame:
    """Set intersection: distinct rows present in both inputs."""
    m = membership([a, b])
    return m.where(F.col("_in0") & F.col("_in1")).select(*a.columns)


def minus(a: DataFrame, b: DataFrame) -> DataFrame:
    """Set difference: distinct rows of ``a`` absent from ``b``."""
    m = membership([a, b])
    return m.where(F.col("_in0") & ~F.col("_in1")).select(*a.columns)


def source_flags(
    df: DataFrame, cols: Sequence[str], tests: dict[str, Column]
) -> DataFrame:
    """Distinct rows of ``cols`` with one boolean per ``{name: row test}``:
    true when any row of the group passes the test."""
    return df.groupBy(*cols).agg(*[F.max(t).alias(n) for n, t in tests.items()])


def minus_by_source(df: DataFrame, cols: Sequence[str], source_col: str, excluded: str) -> DataFrame:
    """Distinct rows of ``cols`` never seen with ``source_col == excluded``."""
    flags = source_flags(df, cols, {"_seen": F.coalesce(F.col(source_col) == excluded, F.lit(False))})
    return flags.where(~F.col("_seen")).select(*cols)


def intersect_sources(df: DataFrame, cols: Sequence[str], source_col: str, sources: Sequence[str]) -> DataFrame:
    """Distinct rows of ``cols`` seen with every one of ``sources``."""
    tests = {f"_s{i}": F.coalesce(F.col(source_col) == s, F.lit(False)) for i, s in enumerate(sources)}
    flags = source_flags(df, cols, tests)
    return flags.where(reduce(lambda x, y: x & y, [F.col(n) for n in tests])).select(*cols)
