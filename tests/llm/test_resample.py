"""Importance resampling against a plain version that sorts all documents."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from linework.llm import resample


def plain_draw(docs, target, percent, runs, buckets, min_words, seed):
    lower = lambda text: re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
    words = lambda text: re.findall(r"[0-9a-z\x80-\U0010ffff]+", lower(text))
    def found(text):
        w = words(text)
        return [zlib.crc32(" ".join(w[i : i + n]).encode()) % buckets for n in range(runs[0], runs[1] + 1) for i in range(len(w) - n + 1)]
    s, t = Counter(b for _, text in docs for b in found(text)), Counter(b for text in target for b in found(text))
    total, aim = s.total() + buckets, t.total() + buckets
    gain = {b: math.floor(1000 * math.log((t[b] + 1) * total / ((s[b] + 1) * aim))) for b in range(buckets)}
    rows = []
    for key, text in docs:
        uniform = (int(hashlib.sha256(f"{seed}:{key}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32
        weight = sum(gain[b] for b in found(text))
        rows.append([key, len(found(text)), weight, weight + math.floor(-1000 * math.log(-math.log(uniform))), None, len(words(text))])
    able = sorted((r for r in rows if r[5] >= min_words), key=lambda r: (-r[3], r[0]))
    for rank, row in enumerate(able[: percent * len(able) // 100], 1):
        row[4] = rank
    return sorted(tuple(r[:5]) for r in rows)


@pytest.mark.parametrize("runs", [(1, 1), (1, 2), (2, 3)])
def test_draw_equals_a_full_sort(spark, runs):
    random.seed(8)
    words = ["Oak", "elm", "straße", "42", "a'b", "été", "X", "pine-tree", "ÄB"]
    text = lambda: random.choice([None, "", " ".join(random.choices(words, k=random.randrange(60)))])
    docs = [(i * 7 - 300, text()) for i in range(900)]
    target = [" ".join(random.choices(words[:3], k=12)) for _ in range(20)] + [None]
    df = spark.createDataFrame([(*d, 1, 2) for d in docs], "doc_id long, text string, rank int, score int").repartition(7)
    aim = spark.createDataFrame([(t,) for t in target], "text string")
    got = resample.resample(df, aim, percent=15, runs=runs, buckets=97, min_words=5)
    assert got.columns == ["id", "n_features", "weight", "score", "rank"]
    assert sorted(map(tuple, got.collect()), key=lambda r: r[0]) == plain_draw(docs, target, 15, runs, 97, 5, 2024)


def test_key_at_every_kind_of_place(spark):
    random.seed(3)
    keys = [(random.randrange(40), random.randrange(500)) for _ in range(5_000)]
    rows = spark.createDataFrame(keys, "score long, id long").repartition(9).cache()
    order = sorted(keys, key=lambda k: (-k[0], k[1]))
    for place in (1, 2, 2_500, 4_999, 5_000):
        assert resample.key_at(rows, place) == order[place - 1]


def test_repeated_rows_missing_ids_and_empty_tables(spark):
    text = "one two three four five"
    docs = spark.createDataFrame([(1, text)] * 10 + [(None, text)] * 10, "doc_id long, text string")
    got = resample.resample(docs, docs, percent=30, min_words=5).collect()
    assert sorted(r.rank for r in got if r.rank) == [1, 2, 3] and len(got) == 20
    assert all(r.id == 1 for r in got if r.rank)
    assert resample.resample(docs.limit(0), docs).collect() == []
    assert [r.rank for r in resample.resample(docs, docs.limit(0), min_words=6).collect()] == [None] * 20
