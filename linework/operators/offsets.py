"""Byte offsets of lines within their files, as an exclusive running sum.

A line's byte offset is the total size of the lines before it in its file.
A window over the whole file would put one file into one task, so the sum
is taken in two levels instead: positions are cut into blocks of at most
``2**block_bits`` positions, each block is summed locally in its own window
partition, and the block totals (one row per block, measured and broadcast
by adaptive execution) are summed per file and added back.  No window
partition ever holds more than one block.

For landing rows, the running sum runs over a narrow table of one row per
``(file, position)`` and the offsets are joined back to the rows once, so
the full rows cross the network a single time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linework.functions.text import utf8_length

BLOCK_BITS = 16


def exclusive_running_sums(
    df: DataFrame, group_cols: list[str], block_col: str, order_cols: list[str], sums: dict[str, str]
) -> DataFrame:
    """Add, for each ``value column: new column`` of ``sums``, the sum of the
    value over the rows of the same group that come earlier in
    (``block_col``, ``order_cols``) order.

    ``block_col`` must be a coarse, order-preserving bucket of the order
    within the group; each (group, block) is one window partition.  Rows that
    tie on every order column count each other (use a unique order).
    """
    part = group_cols + [block_col]
    values = list(enumerate(sums))
    w_local = Window.partitionBy(*part).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, -1)
    local = df.repartition(*part).withColumns(
        {f"_local{i}": F.coalesce(F.sum(v).over(w_local), F.lit(0)) for i, v in values}
    )
    # Block totals come from a partial aggregation of the input, which
    # shrinks each block to one row before any shuffle.
    w_blocks = Window.partitionBy(*group_cols).orderBy(block_col).rowsBetween(Window.unboundedPreceding, -1)
    bases = (
        df.groupBy(*part)
        .agg(*[F.sum(v).alias(f"_total{i}") for i, v in values])
        .select(
            *[F.col(c).alias(f"_k{i}") for i, c in enumerate(part)],
            *[F.sum(f"_total{i}").over(w_blocks).alias(f"_base{i}") for i, _ in values],
        )
    )
    cond = None
    for i, c in enumerate(part):
        eq = F.col(c).eqNullSafe(F.col(f"_k{i}"))
        cond = eq if cond is None else cond & eq
    placed = {sums[v]: (F.col(f"_local{i}") + F.coalesce(F.col(f"_base{i}"), F.lit(0))).cast("bigint") for i, v in values}
    return (
        local.join(bases, cond, "left")
        .withColumns(placed)
        .drop(*[f"_{x}{i}" for x in ("local", "base") for i, _ in values], *[f"_k{i}" for i in range(len(part))])
    )


def exclusive_running_sum(
    df: DataFrame, group_cols: list[str], block_col: str, order_cols: list[str], value_col: str, out_col: str
) -> DataFrame:
    """:func:`exclusive_running_sums` of one column."""
    return exclusive_running_sums(df, group_cols, block_col, order_cols, {value_col: out_col})


def line_byte_offsets(
    df: DataFrame,
    file_col: str = "file_path",
    pos_col: str = "line_no",
    id_col: str = "line_id",
    line_col: str = "line",
    out_col: str = "byte_offset",
    block_bits: int = BLOCK_BITS,
) -> DataFrame:
    """Add the zero-based byte offset of every row's line within its file.

    Rows of one file share ``file_col`` and are ordered by ``pos_col``.  Each
    position counts once even when the table holds several copies of it (a
    redelivered file): its size is that of the copy with the smallest
    ``id_col``, in UTF-8 bytes including any CR, plus 1 for the LF; a null
    line counts as empty.  Every row keeps its own columns and gets the
    offset of its position.
    """
    size = utf8_length(F.coalesce(F.col(line_col), F.lit(""))) + 1
    positions = (
        df.groupBy(file_col, pos_col)
        .agg(F.min(F.struct(F.col(id_col), size.alias("s")))["s"].alias("_size"))
        .withColumn("_block", F.shiftright(F.col(pos_col), block_bits))
    )
    offsets = exclusive_running_sum(positions, [file_col], "_block", [pos_col], "_size", out_col).select(
        file_col, pos_col, out_col
    )
    return df.join(offsets, [file_col, pos_col], "left")
