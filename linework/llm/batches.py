"""Helpers for functions that work on rows inside tasks, in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from linework.session import ship_code

Rows = Iterator[tuple]


def with_columns(df: DataFrame, columns: list[str], added: str) -> StructType:
    """Schema of ``columns`` of ``df`` followed by the columns that ``added`` names."""
    return StructType([df.schema[c] for c in columns] + StructType.fromDDL(added).fields)


def map_rows(df: DataFrame, work: Callable[[Rows], Rows], schema: str | StructType) -> DataFrame:
    """Run ``work`` once per task over the task's rows, as a stream of tuples.

    ``work`` yields result tuples, whose columns ``schema`` names.  Rows are
    unpacked a few at a time and results leave in batches of some megabytes,
    so a task never holds more than one input batch and one output batch.
    """
    ship_code()
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(spark_schema)

    def rows(batches: Iterator[pa.RecordBatch]) -> Rows:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                yield from zip(*(c.to_pylist() for c in batch.slice(start, 256).columns))

    def packed(out: list[tuple]) -> pa.RecordBatch:
        arrays = [pa.array(c, f.type) for c, f in zip(zip(*out), arrow_schema)]
        return pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, held = [], 0
        for result in work(rows(batches)):
            out.append(result)
            held += 64 + sum(len(v) for v in result if isinstance(v, (bytes, str, list)))
            if held > 8_000_000:
                yield packed(out)
                out, held = [], 0
        if out:
            yield packed(out)

    return df.mapInArrow(run, spark_schema)


def map_groups(df: DataFrame, key: str, work: Callable[[object, list[tuple]], Rows], schema: str) -> DataFrame:
    """Run ``work(key value, rows)`` once for each group of rows that share a key.

    ``rows`` holds the other columns.  A task holds one group at a time, so
    callers bound the size of a group first, as :func:`tile_pairs` does.
    """
    others = [c for c in df.columns if c != key]

    def each(rows: Rows) -> Rows:
        for k, group in groupby(rows, key=lambda r: r[0]):
            yield from work(k, [r[1:] for r in group])

    dealt = df.select(key, *others).repartition(F.col(key)).sortWithinPartitions(key)
    return map_rows(dealt, each, schema)


def tile_pairs(df: DataFrame, group: str, row_id: str, size: str, tile_size: int) -> DataFrame:
    """Split large groups into tiles and deal out every pair of tiles.

    A group whose ``size`` sums to at most ``tile_size`` is one tile, and its
    rows occur once.  A larger one is dealt into ``n`` tiles, and each row
    occurs ``n`` times: once for each tile that its own tile meets, itself
    included.  Adds ``pair``, which names the group and the two tiles,
    ``tile``, the row's own one, and ``within``: whether both are the same.
    """
    tiles = F.ceil(F.sum(size) / F.lit(tile_size)).cast("int")
    totals = df.groupBy(group).agg(F.greatest(F.lit(1), tiles).alias("_tiles"))
    own = F.pmod(F.xxhash64(row_id), F.col("_tiles").cast("long")).cast("int")
    dealt = df.join(totals, group).withColumn("tile", own)
    dealt = dealt.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_tiles") - 1)))
    pair = F.concat_ws(":", F.col(group).cast("string"), F.least("tile", "_other"), F.greatest("tile", "_other"))
    return dealt.withColumn("pair", pair).withColumn("within", F.col("tile") == F.col("_other")).drop("_tiles", "_other")
