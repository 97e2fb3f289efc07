"""Exact order statistics per group without collecting any group.

A hot key (one name holding a third of all rows) must not be gathered into
one task.  The median is found from value counts instead: values are
counted per ``(group, value)`` with partial aggregation, the counts are
rolled up into value blocks of ``2**block_bits`` consecutive integers, a
running count over the blocks locates the block holding each middle rank,
and only that block's distinct values are scanned in order.  No window
partition ever holds more than ``2**block_bits`` rows, however large the
group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linework.session import materialize


def exact_median(
    df: DataFrame, keys: Sequence[str], col: str, block_bits: int = 16, out: str = "median"
) -> DataFrame:
    """``(*keys, n, median)`` for an integer column; non-null keys.

    The median is the middle value for odd ``n`` and the mean of the two
    middle values for even ``n``, as a double; repeats are kept.
    """
    keys = list(keys)
    # Null keys are excluded up front; the same filter is then implied on
    # both uses of the value counts, which share one shuffle.
    not_null = F.col(col).isNotNull()
    for k in keys:
        not_null = not_null & F.col(k).isNotNull()
    counted = (
        df.where(not_null)
        .groupBy(*keys, col)
        .agg(F.count(F.lit(1)).alias("_c"))
        .withColumn("_b", F.shiftright(F.col(col).cast("bigint"), block_bits))
    )
    # The value counts feed two branches; a table written once in the
    # checkpoint folder computes them once and survives a lost executor.
    values = materialize(counted, "median_value_counts")
    per_key = Window.partitionBy(*keys)
    blocks = (
        values.groupBy(*keys, "_b")
        .agg(F.sum("_c").alias("_bc"))
        .withColumn(
            "_upto",
            F.sum("_bc").over(per_key.orderBy("_b").rowsBetween(Window.unboundedPreceding, 0)),
        )
        .withColumn("_n", F.sum("_bc").over(per_key))
        .withColumn("_k1", F.floor((F.col("_n") + 1) / 2))
        .withColumn("_k2", F.floor(F.col("_n") / 2) + 1)
        .withColumn("_before", F.col("_upto") - F.col("_bc"))
    )

    def holds(k: str):
        return (F.col("_before") < F.col(k)) & (F.col(k) <= F.col("_upto"))

    hits = blocks.where(holds("_k1") | holds("_k2")).select(*keys, "_b", "_before", "_n", "_k1", "_k2")
    in_block = Window.partitionBy(*keys, "_b").orderBy(col).rowsBetween(Window.unboundedPreceding, 0)
    scanned = values.join(hits, keys + ["_b"]).withColumn(
        "_v_upto", F.col("_before") + F.sum("_c").over(in_block)
    )

    def pick(k: str):
        return F.when(
            (F.col("_v_upto") - F.col("_c") < F.col(k)) & (F.col(k) <= F.col("_v_upto")), F.col(col)
        )

    return scanned.groupBy(*keys).agg(
        F.first("_n").alias("n"),
        # Two 32-bit values add exactly in double precision; in the input
        # type their sum could overflow.
        ((F.max(pick("_k1")).cast("double") + F.max(pick("_k2")).cast("double")) / 2.0).alias(out),
    )
