"""Connected components of a graph of ids, by alternating star operations."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linework.llm.scratch import write_temporary


def connected_components(edges: DataFrame) -> DataFrame:
    """Map every id in ``edges`` (columns ``a``, ``b``) to the smallest id it reaches.

    Returns ``id`` and ``component_id`` for ids that have an edge to another
    id.  Each pass hangs the larger neighbours of a node, then the smaller
    ones, onto its smallest neighbour; the edges never outnumber those of
    the input, and the passes needed grow with the logarithm of the longest
    chain.  Every pass is written under the checkpoint folder, so a lost
    executor repeats one pass at most; the pass before it is removed then.
    """
    links = edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    links, remove = write_temporary(links, "links")
    mark = _mark(links)
    while True:
        both = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = F.least(F.col("u"), F.min("v").over(Window.partitionBy("u")))
        large = both.withColumn("m", least).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = large.where("u <> v").distinct()
        least = F.min("v").over(Window.partitionBy("u"))
        small = large.withColumn("m", least)
        links = small.select("u", F.col("m").alias("v")).union(small.select(F.col("v").alias("u"), F.col("m").alias("v")))
        remove_before = remove
        links, remove = write_temporary(links.where("u <> v").distinct(), "links")
        remove_before()
        before, mark = mark, _mark(links)
        if mark == before:
            return links.select(F.col("u").alias("id"), F.col("v").alias("component_id"))


def _mark(links: DataFrame) -> tuple:
    """Number and hash sum of the edges: equal if a pass changed nothing."""
    total = F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))
    return tuple(links.agg(F.count(F.lit(1)), total).first())
