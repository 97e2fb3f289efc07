"""Operators that link rows, against brute force, and the pipeline."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

import corpus_pipeline
from linework.llm import batches, components, embeddings, near_duplicates


def smallest_reachable(ids, links):
    root = {i: i for i in ids}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        low, high = sorted((find(a), find(b)))
        root[high] = low
    return {i: find(i) for i in ids}


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (200, 150), (200, 150)]
    got = components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    expected = smallest_reachable({x for link in links for x in link}, links)
    assert {r.id: r.component_id for r in got} == {i: c for i, c in expected.items() if i != c}
    assert components.connected_components(spark.createDataFrame([], "a long, b long")).collect() == []


def test_packed_sets_share_what_the_hashes_share():
    rng = np.random.default_rng(5)
    draw = lambda n: rng.integers(0, 2**64, n, dtype=np.uint64)
    for common, more in ((1, 0), (0, 3), (5, 0), (7, 1), (300, 40), (900, 200), (400_000, 150_000)):
        both = draw(common)
        a, b = np.unique(np.append(both, draw(more))), np.unique(np.append(both, draw(2 * more)))
        if len(a):
            packed = [near_duplicates.packed_set(x) for x in (a, b)]
            assert len(packed[0]) <= 4.3 * len(a) + 2
            assert near_duplicates.shared(*(near_duplicates.unpacked_set(p, len(x)) for p, x in zip(packed, (a, b)))) == common


def edited_texts():
    rng = random.Random(4)
    word = lambda: "".join(rng.choices("abcdefgh", k=5))
    texts = []
    for _ in range(12):
        base = [word() for _ in range(rng.randrange(3, 120))]
        for _ in range(8):
            copy = list(base)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(len(copy))] = word()
            texts.append(" ".join(copy))
    return texts + [None, "", " \t", "one", "ONE", "one two", texts[0], texts[0].upper()]


@pytest.mark.parametrize("tile", [near_duplicates.TILE_SHINGLES, 150])
def test_near_duplicates_equal_brute_force(spark, monkeypatch, tile):
    monkeypatch.setattr(near_duplicates, "TILE_SHINGLES", tile)
    texts = edited_texts()
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else set())
    links = [(a, b) for a, b in combinations(range(len(texts)), 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    expected = smallest_reachable(range(len(texts)), links)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = near_duplicates.near_duplicates(docs, words=3, threshold=0.85).collect()
    assert {r.id: (r.n_shingles, r.component_id) for r in got} == {i: (len(s), expected[i]) for i, s in enumerate(sets)}
    assert near_duplicates.near_duplicates(docs.limit(0)).collect() == []


def test_vectors_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "TILE", 40)
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(12, 16))
    rows = [(i, (centres[i % 12] + rng.normal(size=16) * 0.3).tolist(), i % 2) for i in range(180)]
    rows += [(180, rows[0][1], 0), (181, rows[0][1], None), (182, None, 0), (183, [0.0] * 16, 0), (184, [float("nan")] * 16, 0), (185, [None] * 16, 0), (186, [1.0], 0)]
    usable = [r for r in rows if r[0] <= 180]
    unit = {i: np.array(v) / np.linalg.norm(v) for i, v, _ in usable}
    links = [(a[0], b[0]) for a, b in combinations(usable, 2) if a[2] == b[2] and unit[a[0]] @ unit[b[0]] >= 0.93]
    expected = smallest_reachable([r[0] for r in rows], links)
    got = embeddings.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert links
    assert {r.vec_id: (r.n_links, r.component_id) for r in got} == {i: (sum(i in x for x in links), c) for i, c in expected.items()}


def test_tiles_meet_each_other_once(spark):
    rows = spark.createDataFrame([(i, 1, 1) for i in range(60)] + [(100, 2, 1)], "id long, g int, size int")
    dealt = batches.tile_pairs(rows, "g", "id", "size", 20).collect()
    assert sorted(r.id for r in dealt) == sorted([i for i in range(60) for _ in range(3)] + [100])
    together = {}
    for r in dealt:
        together.setdefault(r.pair, set()).add(r.id)
    assert all(any({a, b} <= t for t in together.values()) for a, b in combinations(range(60), 2))


def test_pipeline_on_odd_documents(spark, tmp_path):
    rng = random.Random(8)
    text = lambda: " ".join("".join(rng.choices("aeioulmnrst", k=5)) for _ in range(60))
    item = text()
    # The password is made up for this test.
    rows = [(1, text(), "en"), (2, None, "en"), (3, "", None), (4, item, "en"), (6, "password=abcdefgh12 " + text(), "en")]
    rows = [(*r, "s", "secrets", "x", 1) for r in [*rows, (5, rows[0][1], "en")]]
    columns = "doc_id long, text string, lang string, source string, secrets string, lang_pred string, n_hit int"
    spark.createDataFrame(rows, columns).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    kept = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.dtypes == spark.createDataFrame([], columns).dtypes
        kept.append(sorted(r.doc_id for r in docs.collect()))
    assert kept == [[1, 4, 5, 6], [1, 4, 6], [1, 6], [1, 6]]
    assert docs.where("doc_id = 6").first().text.startswith("[secret] ")
    assert {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} == {1, 6}
    spark.createDataFrame([], columns).write.parquet(f"{tmp_path}/none/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/none/benchmark.parquet")
    assert corpus_pipeline.run(spark, f"{tmp_path}/none").count() == 0


def test_texts_stay_when_no_language_is_known(spark):
    rows = [(1, "some words", None), (2, "é", None), (3, "12 !?", None), (4, None, None), (5, "", None)]
    kept = corpus_pipeline.known_language(spark, spark.createDataFrame(rows, "doc_id long, text string, lang string"), "")
    assert kept.columns == ["doc_id", "text", "lang"]
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2]


def test_missing_languages_are_filled_in(spark):
    rng = random.Random(4)
    parts = {"xx": ["ka", "lo", "mi"], "yy": ["sch", "ein", "ung"]}
    text = lambda lang: " ".join("".join(rng.choices(parts[lang], k=3)) for _ in range(30))
    rows = [(i, text(x), x if i < 20 else None) for i, x in enumerate(["xx", "yy"] * 12)]
    named = corpus_pipeline.known_language(spark, spark.createDataFrame(rows, "doc_id long, text string, lang string"), "")
    assert [r.lang for r in named.orderBy("doc_id").collect()] == ["xx", "yy"] * 12


def test_long_test_passages_are_cut_from_long_documents(spark, tmp_path):
    passage = " ".join(f"q{i}" for i in range(60))
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rest = " own" * 2000
    rows = [(1, passage + rest), (2, passage), (3, "clean"), (4, None)]
    kept = corpus_pipeline.without_benchmarks(spark, spark.createDataFrame(rows, "doc_id long, text string"), str(tmp_path))
    assert [tuple(r) for r in kept.orderBy("doc_id").collect()] == [(1, rest), (3, "clean"), (4, None)]
