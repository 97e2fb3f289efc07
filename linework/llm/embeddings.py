"""Near duplicates among vectors of the same label, by cosine.

Vectors are scaled to length 1 and quantised to signed bytes, each with a bound on
its own rounding error.  Tiles of vectors are multiplied as bytes; the bounds
say which products might reach the threshold, and only those are computed
again in double precision.  So no link is missed and none is false.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linework.llm.batches import Rows, map_groups, tile_pairs
from linework.llm.components import connected_components
from linework.session import materialize

#: Vectors in a tile.
TILE = 4096
#: Rows of a tile that are multiplied at once.
STRIPE = 512


def quantised(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes (as floats, whose products are exact), scale and length of the error of each row."""
    scale = np.abs(unit).max(1) / 127
    whole = np.rint(unit / scale[:, None])
    error = np.linalg.norm(unit - whole * scale[:, None], axis=1)
    # Sums of up to 1040 products of bytes are exact in single precision.
    return whole.astype(np.float32 if unit.shape[1] <= 1040 else np.float64), scale, error


def linked_pairs(a: np.ndarray, b: np.ndarray, threshold: float):
    """Row numbers of ``a`` and ``b`` whose cosine reaches ``threshold``, by stripes of ``a``."""
    qa, sa, ea = quantised(a)
    qb, sb, eb = quantised(b)
    for first in range(0, len(a), STRIPE):
        rows = slice(first, first + STRIPE)
        near = (qa[rows] @ qb.T).astype(np.float64) * sa[rows, None] * sb
        # |x.y - q(x).q(y)| <= |x||e(y)| + |e(x)||q(y)|, and |q(y)| <= 1 + |e(y)|.
        near += eb + ea[rows, None] * (1 + eb) + 1e-9
        i, j = np.nonzero(near >= threshold)
        if len(i):
            some, other = np.unique(i), np.unique(j)
            exact = a[first + some] @ b[other].T
            x, y = np.nonzero(exact >= threshold)
            yield first + some[x], other[y]


def _roots(label: np.ndarray, i: np.ndarray, j: np.ndarray) -> None:
    """Hang linked rows onto the smallest label that they reach, in place."""
    while True:
        low = np.minimum(label[i], label[j])
        if (low == label[i]).all() and (low == label[j]).all():
            return
        np.minimum.at(label, label[i], low)
        np.minimum.at(label, label[j], low)
        while (label[label] != label).any():
            label[:] = label[label]


def _tile_links(threshold: float):
    def work(_, rows: list[tuple]) -> Rows:
        rows.sort(key=lambda r: r[0])
        ids = np.array([r[0] for r in rows])
        copies = np.array([r[1] for r in rows])
        tile = np.array([r[2] for r in rows])
        unit = np.array([r[4] for r in rows], np.float64)
        unit /= np.linalg.norm(unit, axis=1)[:, None]
        own = rows[0][3]
        left = np.arange(len(rows)) if own else np.flatnonzero(tile == tile[0])
        right = left if own else np.flatnonzero(tile != tile[0])
        links, label = np.zeros(len(rows), np.int64), np.arange(len(rows))
        for i, j in linked_pairs(unit[left], unit[right], threshold) if len(right) else ():
            i, j = left[i], right[j]
            if own:
                i, j = i[i != j], j[i != j]
            links += np.bincount(i, copies[j], len(rows)).astype(np.int64)
            if not own:
                links += np.bincount(j, copies[i], len(rows)).astype(np.int64)
            _roots(label, i, j)
        for at in np.flatnonzero(links):
            yield int(ids[at]), int(ids[label[at]]), int(links[at])

    return work


def near_vectors(vectors: DataFrame, threshold: float = 0.93) -> DataFrame:
    """Link vectors (``vec_id``, ``embedding``, ``label``) of equal label and near direction.

    Returns per vector: ``vec_id``, ``n_links`` (other vectors linked directly),
    ``component_id`` (smallest id reachable) and ``kept``.

    Equal vectors are compared once and counted as often as they occur.  All
    pairs of a label are compared, by pairs of tiles in separate tasks; each
    task returns a row per vector, not per link.  Null labels, and vectors that
    are null, zero or hold null or non-finite components, link with nothing.
    So do vectors of different length.  Rows that repeat an id are vectors of
    their own that share one result row.
    """
    whole = F.col("embedding").cast("array<double>")
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    usable = F.col("label").isNotNull() & F.forall(whole, finite) & F.exists(whole, lambda x: x != 0)
    rows = vectors.select(F.col("vec_id").cast("long").alias("id"), "label", whole.alias("v"), usable.alias("usable"))
    group = F.xxhash64("label", F.size("v")).alias("g")
    classes = rows.where("usable").groupBy(group, "label", "v").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("copies"))
    classes = materialize(classes, "vectors")
    tiles = tile_pairs(classes.withColumn("one", F.lit(1)), "g", "first", "one", TILE)
    found = map_groups(
        tiles.select("pair", "first", "copies", "tile", "within", "v"), "pair", _tile_links(threshold), "a long, b long, n long"
    )
    found = materialize(found, "vector-links")
    roots = connected_components(found.select("a", "b")).withColumnRenamed("id", "first")
    counts = found.groupBy(F.col("a").alias("first")).agg(F.sum("n").alias("n"))
    result = classes.join(counts, "first", "left").join(roots, "first", "left").select(
        "label", "v", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component_id", "first").alias("component_id"),
    )
    per_row = rows.join(result.withColumn("usable", F.lit(True)), ["label", "v", "usable"], "left")
    return (
        per_row.groupBy(F.col("id").alias("vec_id"))
        .agg(F.coalesce(F.max("n_links"), F.lit(0)).alias("n_links"), F.min("component_id").alias("c"))
        .select("vec_id", "n_links", F.coalesce("c", "vec_id").alias("component_id"))
        .withColumn("kept", F.col("vec_id") == F.col("component_id"))
    )
