"""Near duplicates of texts: MinHash buckets, then exact similarity.

A text is the set of its distinct shingles, runs of consecutive words.  Two
texts are linked if their sets' Jaccard similarity reaches a threshold.

1. Every text is hashed once into one-permutation MinHash slots.  Empty slots
   borrow from a filled one in an order that is random for each slot (optimal
   densification), so short texts get full signatures too.
2. Texts with the same set form a class, and one of them stands for it.
3. Slots are banded into buckets.  Each bucket links its members to its first
   one only, so it gives as many edges as members.  Any two similar texts
   share a bucket, so they lie in the same connected candidate group, though
   the star has no edge between them.
4. Inside each candidate group, members of a common bucket that are not yet
   connected are compared on their full sets.  Large groups are split into
   tiles whose pairs go to different tasks.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linework.llm.batches import Rows, map_groups, map_rows, tile_pairs
from linework.llm.components import connected_components
from linework.llm.scratch import write_temporary
from linework.session import materialize

#: Slots in a bucket key.
ROWS_PER_BAND = 6
#: Chance that a pair just at the threshold shares no bucket.
MISS = 1e-5
#: Shingles that a task compares at once, at most, in each of two tiles.
TILE_SHINGLES = 4_000_000

_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)


def bands_for(threshold: float) -> int:
    """Buckets per text, so that a pair at ``threshold`` misses all with chance ``MISS``."""
    return math.ceil(math.log(MISS) / math.log1p(-(threshold**ROWS_PER_BAND)))


def _mixed(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def shingle_hasher(words: int):
    """A function from a text's bytes to its sorted distinct shingle hashes.

    Letters A-Z count as lower case; words are divided by ASCII white space.
    A text of fewer words is one shingle; one without words has none.
    """
    block = 1 << 16
    power = {"n": 1 << 12}
    power["up"], power["down"] = _powers(_MULTIPLIER, power["n"]), _powers(_INVERSE, power["n"])

    def hashes(text: bytes) -> np.ndarray:
        parts = text.lower().split()
        if not parts:
            return np.empty(0, np.uint64)
        found = []
        for first in range(0, max(1, len(parts) - words + 1), block):
            joined = b" ".join(parts[first : first + block + words - 1])
            data = np.frombuffer(joined, np.uint8)
            n = len(data)
            if n > power["n"]:
                power["n"] = 2 * n
                power["up"], power["down"] = _powers(_MULTIPLIER, 2 * n), _powers(_INVERSE, 2 * n)
            # A substring's hash is a difference of prefix sums, moved to position 0.
            sums = np.zeros(n + 1, np.uint64)
            np.cumsum((data.astype(np.uint64) + np.uint64(1)) * power["up"][:n], out=sums[1:])
            gaps = np.flatnonzero(data == 32)
            starts, ends = np.concatenate(([0], gaps + 1)), np.append(gaps, n)
            k = min(words, len(starts)) - 1
            starts, ends = starts[: len(starts) - k], ends[k:]
            found.append((sums[ends] - sums[starts]) * power["down"][starts])
        return np.unique(_mixed(np.concatenate(found)))

    return hashes


def _top_bits(n: int) -> int:
    """How many leading bits of ``n`` sorted hashes are stored as counts, some 4 to 8 hashes each."""
    return max(1, n.bit_length() - 3)


def packed_set(hashes: np.ndarray) -> bytes:
    """Sorted distinct hashes in little over four bytes each.

    The leading bits follow from how many hashes share them; the next 32 are
    written out.  So two sets of a million hashes have 0.002 in common by
    chance, smaller ones fewer.
    """
    top = _top_bits(len(hashes))
    counts = np.bincount((hashes >> np.uint64(64 - top)).astype(np.int64), minlength=1 << top)
    return counts.astype(np.uint8).tobytes() + ((hashes << np.uint64(top)) >> np.uint64(32)).astype(np.uint32).tobytes()


def unpacked_set(packed: bytes, n: int) -> np.ndarray:
    """The ``n`` hashes of :func:`packed_set`; the bits that it left out are 0."""
    top = _top_bits(n)
    leading = np.repeat(np.arange(1 << top, dtype=np.uint64), np.frombuffer(packed, np.uint8, 1 << top))
    rest = np.frombuffer(packed, np.uint32, offset=1 << top).astype(np.uint64)
    return (leading << np.uint64(64 - top)) | (rest << np.uint64(32 - top))


def shared(a: np.ndarray, b: np.ndarray) -> int:
    """How many hashes two unpacked sets have in common, by the bits that both hold."""
    top = _top_bits(min(len(a), len(b)))
    if top != _top_bits(max(len(a), len(b))):
        a, b = (np.unique(x >> np.uint64(32 - top)) for x in (a, b))
    return len(np.intersect1d(a, b, assume_unique=True))


def signer(slots: int, seed: int = 7):
    """A function from sorted shingle hashes to ``slots`` MinHash values."""
    edges = (np.arange(slots + 1, dtype=object) * (1 << 64) // slots)[:-1].astype(np.uint64)
    order = np.random.default_rng(seed).random((slots, slots), dtype=np.float32)

    def sign(hashes: np.ndarray) -> np.ndarray:
        first = np.searchsorted(hashes, edges)
        filled = first < np.append(first[1:], len(hashes))
        values = hashes[np.minimum(first, len(hashes) - 1)]
        empty, full = np.flatnonzero(~filled), np.flatnonzero(filled)
        if len(empty):
            values[empty] = values[full[order[np.ix_(empty, full)].argmin(1)]]
        return values

    return sign


def signatures(docs: DataFrame, id_col: str, text_col: str, words: int, threshold: float) -> DataFrame:
    """Per row: ``id``, ``n_shingles``, ``digest`` of the set, ``buckets`` and ``shingles``.

    ``shingles`` is the :func:`packed_set`; ``digest`` and ``buckets`` come from
    whole hashes.  A text without words has no digest and no buckets.
    """
    bands = bands_for(threshold)

    def work(rows: Rows) -> Rows:
        hashes, sign = shingle_hasher(words), signer(bands * ROWS_PER_BAND)
        weights = _mixed(np.arange(1, bands * ROWS_PER_BAND + 1, dtype=np.uint64)) | np.uint64(1)
        for key, text in rows:
            h = hashes(text or b"")
            if not len(h):
                yield key, 0, None, None, None
                continue
            keys = (_mixed(sign(h)) * weights).reshape(bands, -1).sum(1, dtype=np.uint64)
            digest = hashlib.blake2b(h.tobytes(), digest_size=16).digest()
            yield key, len(h), digest, _mixed(keys).tobytes(), packed_set(h)

    slim = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    return map_rows(slim, work, "id long, n_shingles long, digest binary, buckets binary, shingles binary")


def _candidate_groups(classes: DataFrame, bands: int) -> DataFrame:
    """``id`` and ``component_id`` of classes that share a bucket with another one."""
    spots = F.explode(F.sequence(F.lit(0), F.lit(bands - 1))).alias("band")
    members = classes.select("id", "buckets", spots).select(
        "id", F.xxhash64("band", F.expr("substring(buckets, band * 8 + 1, 8)")).alias("bucket")
    )
    running = Window.partitionBy("bucket").orderBy("id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    stars = members.select(F.col("id").alias("a"), F.min("id").over(running).alias("b"))
    return connected_components(stars)


def _linked(threshold: float):
    """Compare the members of one or two tiles; yields each with the smallest id it reaches."""
    percent = round(100 * threshold)

    def work(_, rows: list[tuple]) -> Rows:
        rows.sort(key=lambda r: r[0])
        ids = [r[0] for r in rows]
        sizes = np.array([r[1] for r in rows])
        buckets = np.stack([np.frombuffer(r[2], np.int64) for r in rows])
        sets = [unpacked_set(r[3], r[1]) for r in rows]
        label = np.arange(len(rows))
        # Texts whose shingles are common in the group link most others at once.
        values, where, count = np.unique(np.concatenate([s >> np.uint64(32) for s in sets]), return_inverse=True, return_counts=True)
        starts = np.cumsum([0] + [len(s) for s in sets[:-1]])
        central = np.add.reduceat(count[where].astype(float), starts) / np.array([len(s) for s in sets])
        del values, where, count
        done = np.zeros(len(rows), bool)
        for i in np.argsort(-central, kind="stable"):
            done[i] = True
            near = ~done & (label != label[i])
            near &= (100 * np.minimum(sizes, sizes[i]) >= percent * np.maximum(sizes, sizes[i]))
            near = np.flatnonzero(near)
            near = near[(buckets[near] == buckets[i]).any(1)]
            for j in near:
                if label[i] != label[j]:
                    both = shared(sets[i], sets[j])
                    if 100 * both >= percent * (sizes[i] + sizes[j] - both):
                        low, high = sorted((label[i], label[j]))
                        label[label == high] = low
        for i, root in enumerate(label):
            if i != root:
                yield ids[i], ids[root]

    return work


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Group the texts of ``docs`` into near duplicates.

    Returns one row per id: ``id``, ``n_shingles``, ``component_id`` (the
    smallest id reachable over links, itself included) and ``kept``
    (``id = component_id``).  ``threshold`` is in whole hundredths.

    A null or blank text has no shingles and no links.  Equal texts are
    linked.  An id that repeats gets one row, with the smallest component and
    the largest set of its texts.  Rows without an id are left out.
    """
    known = docs.where(F.col(id_col).isNotNull())
    signed, remove = write_temporary(signatures(known, id_col, text_col, words, threshold), "signatures")
    with_words = signed.where("digest is not null")
    classes = with_words.groupBy("digest", "buckets", "n_shingles").agg(F.min("id").alias("id"))

    groups = _candidate_groups(classes, bands_for(threshold)).select("id", F.col("component_id").alias("g"))
    groups = groups.union(groups.select(F.col("g").alias("id"), "g").distinct())
    sized = groups.join(classes.select("id", "n_shingles"), "id")
    places = tile_pairs(sized, "g", "id", "n_shingles", TILE_SHINGLES).select("id", "pair")
    members = places.join(signed.select("id", "n_shingles", "buckets", "shingles"), "id")
    links = map_groups(members, "pair", _linked(threshold), "a long, b long")
    found = connected_components(links).withColumnRenamed("id", "first")

    firsts = classes.select("digest", F.col("id").alias("first")).join(found, "first", "left")
    firsts = firsts.select("digest", F.coalesce("component_id", "first").alias("component_id"))
    per_id = signed.select("id", "digest", "n_shingles").join(firsts, "digest", "left").groupBy("id")
    least = F.coalesce(F.min("component_id"), F.col("id")).alias("component_id")
    result = per_id.agg(F.max("n_shingles").alias("n_shingles"), least).withColumn("kept", F.expr("id = component_id"))
    # The signatures are about as large as the texts; what follows needs only the groups.
    result = materialize(result, "near-duplicates")
    remove()
    return result


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, whole rows.

    Takes the options of :func:`near_duplicates`.  Rows without an id stay.
    """
    groups = near_duplicates(docs, id_col, **options)
    # The ids to drop grow with the documents, so they are never broadcast.
    dropped = groups.where("not kept").select(F.col("id").alias(id_col)).hint("merge")
    return docs.join(dropped, id_col, "left_anti").select(docs.columns)
