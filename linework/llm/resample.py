"""Choice of the documents that resemble a target text most, with chance.

Words are dealt into a fixed number of buckets by hash.  A bucket gains by how
much more often the target uses its words than the documents do, and a
document weighs the sum over its words.  Adding Gumbel noise to the weights
and taking the highest scores draws documents without replacement, in
proportion to their importance.

The exact score at which the draw ends is found without sorting the documents:
every task reports the median of what is left of its part, the median of these
medians, weighted by what is left, is compared with all scores, and the side
that can't hold the end is discarded.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linework.llm.batches import Rows, map_rows
from linework.llm.decontaminate import words_of
from linework.llm.scratch import write_temporary
from linework.session import materialize, ship_code


def features(words: list[bytes], runs: tuple[int, int]) -> list[bytes]:
    """All runs of ``runs[0]`` to ``runs[1]`` consecutive words, joined by a space."""
    least, most = runs
    found = list(words) if least == 1 else []
    for size in range(max(least, 2), most + 1):
        found += [b" ".join(words[i : i + size]) for i in range(len(words) - size + 1)]
    return found


def _buckets(found: list[bytes], buckets: int) -> np.ndarray:
    return np.fromiter(map(zlib.crc32, found), np.int64, len(found)) % buckets


def feature_counts(texts: DataFrame, text: str, runs: tuple[int, int], buckets: int) -> DataFrame:
    """``bucket`` and ``n``: how many features of all texts fall into each bucket.

    Every task counts its own texts first, so it sends one row a bucket at most."""

    def work(rows: Rows) -> Rows:
        counts = np.zeros(buckets, np.int64)
        for (content,) in rows:
            found = features(words_of(content or b""), runs)
            counts += np.bincount(_buckets(found, buckets), minlength=buckets)
        yield from ((int(b), int(counts[b])) for b in counts.nonzero()[0])

    counted = map_rows(texts.select(F.col(text).cast("binary")), work, "bucket int, n long")
    return counted.groupBy("bucket").agg(F.sum("n").alias("n"))


def bucket_gains(docs: DataFrame, target: DataFrame, text: str, runs: tuple[int, int], buckets: int) -> np.ndarray:
    """Gain of each bucket in thousandths: the logarithm of its share in ``target`` over that in ``docs``.

    The array of ``buckets`` numbers is all that reaches the driver."""
    names = ["s", "t"]
    counts = [feature_counts(df, text, runs, buckets).withColumnRenamed("n", name) for df, name in zip((docs, target), names)]
    both = docs.sparkSession.range(buckets).select(F.col("id").cast("int").alias("bucket"))
    for count in counts:
        both = both.join(count, "bucket", "left")
    _, s, t = np.array(both.fillna(0, names).orderBy("bucket").collect(), float).T
    return np.floor(1000 * np.log((t + 1) * (s.sum() + buckets) / ((s + 1) * (t.sum() + buckets)))).astype(np.int64)


def weigh(docs: DataFrame, gains: np.ndarray, row_id: str, text: str, runs: tuple[int, int]) -> DataFrame:
    """``id``, ``n_words``, ``n_features`` and ``weight`` (the gains of all features) of each document."""

    def work(rows: Rows) -> Rows:
        for key, content in rows:
            words = words_of(content or b"")
            found = features(words, runs)
            yield key, len(words), len(found), int(gains[_buckets(found, len(gains))].sum())

    narrow = docs.select(F.col(row_id).cast("long").alias("id"), F.col(text).cast("binary"))
    return map_rows(narrow, work, "id long, n_words long, n_features long, weight long")


def noise(row_id: str, seed: int):
    """Gumbel noise in thousandths, from the hash of the seed and the row's id."""
    digest = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.col(row_id).cast("string")), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2.0**32
    return F.floor(-1000 * F.log(-F.log(uniform)))


class Key(NamedTuple):
    """Place of a row in the draw: high scores first, then small ids."""

    score: int
    id: int


def _ahead(key: Key, scores: np.ndarray, ids: np.ndarray) -> np.ndarray:
    return (scores > key.score) | ((scores == key.score) & (ids < key.id))


def _behind(key: Key, scores: np.ndarray, ids: np.ndarray) -> np.ndarray:
    return (scores < key.score) | ((scores == key.score) & (ids > key.id))


def _weighted_median(keys: list[tuple[Key, int]]) -> Key:
    keys = sorted(keys, key=lambda k: (-k[0].score, k[0].id))
    half = sum(weight for _, weight in keys) / 2
    for key, weight in keys:
        half -= weight
        if half <= 0:
            break
    return key


def _sides(rows: DataFrame, first: Key | None, pivot: Key | None, last: Key | None) -> DataFrame:
    """Rows between ``first`` and ``last`` that stand before, at and after ``pivot``.

    One row a task and side: the number of rows and their median, taken over
    the medians of the task's batches.  Without a pivot all stand before it."""
    ship_code()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        medians: dict[str, list[tuple[Key, int]]] = {"before": [], "at": [], "after": []}
        for batch in batches:
            keys = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
            left = np.ones(batch.num_rows, bool)
            if first:
                left &= _behind(first, *keys)
            if last:
                left &= _ahead(last, *keys)
            before = _ahead(pivot, *keys) if pivot else left
            after = _behind(pivot, *keys) if pivot else ~left
            for side, chosen in (("before", before), ("at", ~before & ~after), ("after", after)):
                scores, ids = (k[left & chosen] for k in keys)
                if len(ids):
                    middle = np.lexsort((ids, -scores))[len(ids) // 2]
                    medians[side].append((Key(int(scores[middle]), int(ids[middle])), len(ids)))
        found = [(side, sum(n for _, n in m), *_weighted_median(m)) for side, m in medians.items() if m]
        names = ["side", "size", "score", "id"]
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*found)], names=names)

    return rows.mapInArrow(run, "side string, size long, score long, id long")


def key_at(rows: DataFrame, place: int) -> Key:
    """The exact key at ``place`` (from 1) by falling ``score``, then rising ``id``.

    ``rows`` has these two columns, without nulls, and at least ``place`` rows.
    Each pass discards a fixed share of what is left.  What is left is written
    anew once it has shrunk to an eighth, so all passes together read little
    more than the first few.  One small row a task and side reaches the driver.
    """
    first = pivot = last = None
    left, remove, written = rows.select("score", "id"), None, 0
    while True:
        sides = _sides(left, first, pivot, last).collect()
        size = lambda side: sum(r["size"] for r in sides if r["side"] == side)
        side = "before"
        if pivot and place > size("before"):
            place -= size("before")
            if place <= size("at"):
                break
            side, first, place = "after", pivot, place - size("at")
        elif pivot:
            last = pivot
        pivot = _weighted_median([(Key(r["score"], r["id"]), r["size"]) for r in sides if r["side"] == side])
        written = written or size(side)
        if size(side) * 8 <= written:
            score, row_id = F.col("score"), F.col("id")
            if first:
                left = left.where((score < first.score) | ((score == first.score) & (row_id > first.id)))
            if last:
                left = left.where((score > last.score) | ((score == last.score) & (row_id < last.id)))
            before = remove
            (left, remove), written = write_temporary(left, "draw"), size(side)
            if before:
                before()
    if remove:
        remove()
    return pivot


def ranked(rows: DataFrame) -> DataFrame:
    """Add ``rank``: 1, 2, 3 ... by falling ``score``, then rising ``id``.

    The rows are sorted across tasks and numbered in each; the numbers that
    the tasks start from are one row a task."""
    order = F.desc("score"), F.asc("id")
    rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    rows = materialize(rows.withColumn("_place", F.monotonically_increasing_id()), "drawn")
    task = F.shiftright("_place", 33)  # the function's numbers hold the task in their upper bits
    before = Window.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy(task.alias("_task")).agg(F.count(F.lit(1)).alias("_size"))
    starts = starts.select("_task", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_start"))
    rank = F.col("_start") + F.col("_place").bitwiseAND(2**33 - 1) + 1
    return rows.join(F.broadcast(starts), task == F.col("_task")).withColumn("rank", rank).drop("_place", "_task", "_start")


def resample(
    docs: DataFrame, target: DataFrame, percent: int = 10, row_id: str = "doc_id", text: str = "text",
    runs: tuple[int, int] = (1, 1), buckets: int = 10_000, min_words: int = 20, seed: int = 2024,
) -> DataFrame:
    """Draw ``percent`` of the documents of at least ``min_words`` words, the likest to ``target`` first.

    Returns ``id``, ``n_features``, ``weight``, ``score`` and ``rank`` for every
    document; the rank of those not drawn is null.

    Null and empty texts have no words and weigh nothing.  Documents without
    an id are never drawn.  Rows that share an id share its noise; where they
    tie for the last place, one is taken.  Only the id and text columns are
    read, so others may have any name.
    """
    weighed = weigh(docs, bucket_gains(docs, target, text, runs, buckets), row_id, text, runs)
    scored = materialize(weighed.withColumn("score", F.col("weight") + noise("id", seed)), "scores")
    able = F.col("id").isNotNull() & (F.col("n_words") >= min_words)
    places = scored.where(able).count() * percent // 100
    columns = ["id", "n_features", "weight", "score"]
    none = F.lit(None).cast("long").alias("rank")
    if not places:
        return scored.select(*columns, none)
    last = key_at(scored.where(able), places)
    drawn = able & ((F.col("score") > last.score) | ((F.col("score") == last.score) & (F.col("id") <= last.id)))
    winners = ranked(scored.where(drawn)).select(*columns, F.when(F.col("rank") <= places, F.col("rank")).alias("rank"))
    return winners.union(scored.where(~drawn).select(*columns, none))
