"""Block-bounded running sums and medians against brute force, with tiny
blocks so that every group spans many blocks."""

from __future__ import annotations

import random
import statistics

from linework.operators.offsets import line_byte_offsets
from linework.operators.stats import exact_median


def test_line_byte_offsets_with_redeliveries_and_gaps(spark):
    rng = random.Random(3)
    rows, want = [], {}
    line_id = 0
    for f in ["/x/a.csv", "/x/b.csv", "/y/a.csv"]:
        nos = sorted(rng.sample(range(-50, 400), 120))
        texts = {n: rng.choice(["", "a,b", "é ü,1", None, "x\r", "日本 語"]) for n in nos}
        pos = 0
        for n in nos:
            want[(f, n)] = pos
            pos += len((texts[n] or "").encode()) + 1
        for copy in range(rng.choice([1, 2])):
            for n in nos:
                line_id += 1
                rows.append((line_id, f, n, texts[n]))
    df = spark.createDataFrame(rows, "line_id long, file_path string, line_no long, line string")
    got = line_byte_offsets(df, block_bits=3).select("line_id", "file_path", "line_no", "byte_offset").collect()
    assert len(got) == len(rows)
    assert all(r.byte_offset == want[(r.file_path, r.line_no)] for r in got)


def test_exact_median_matches_statistics_median(spark):
    rng = random.Random(5)
    rows = [("hot", rng.randint(-300, 300)) for _ in range(5000)]
    rows += [(f"k{i}", rng.randint(-(2**31), 2**31 - 1)) for i in range(50) for _ in range(rng.randint(1, 7))]
    rows += [("one", 7), ("two", 1), ("two", 2)]
    df = spark.createDataFrame(rows, "name string, score int")
    got = {r.name: (r.n, r.median) for r in exact_median(df, ["name"], "score", block_bits=4).collect()}
    groups: dict[str, list[int]] = {}
    for k, v in rows:
        groups.setdefault(k, []).append(v)
    assert got == {k: (len(v), float(statistics.median(v))) for k, v in groups.items()}
