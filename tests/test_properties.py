"""Laws of the operators on random small inputs (made up for the test)."""

from __future__ import annotations

from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from linework.operators.relational import repeated_rows
from linework.operators.sets import intersect, minus, minus_by_source, union_distinct
from linework.operators.tokens import distinct_words, word_count

_LINE = st.sampled_from(["1\tx", "2\ty", "3\tz", "", " 1\tx", "1\tX", "é\tü", "4\t"])
_WORDS = st.text(st.sampled_from(list("ab \tÉ\x0b\n")), max_size=10)


def _df(spark, lines):
    return spark.createDataFrame([(l,) for l in lines], "line string")


def _set(df):
    return {r[0] for r in df.collect()}


@settings(max_examples=12, deadline=None)
@given(st.lists(_LINE, max_size=15), st.lists(_LINE, max_size=15))
def test_set_operations_match_python_sets(spark, a, b):
    da, db = _df(spark, a), _df(spark, b)
    inter, diff = _set(intersect(da, db)), _set(minus(da, db))
    assert inter == set(a) & set(b)
    assert diff == set(a) - set(b)
    # The intersection and the difference partition the distinct left input.
    assert inter | diff == set(a) and not inter & diff
    assert _set(union_distinct(da, db)) == set(a) | set(b)
    tagged = spark.createDataFrame([(l, "A.txt") for l in a] + [(l, "B.txt") for l in b], "line string, f string")
    assert _set(minus_by_source(tagged, ["line"], "f", "B.txt")) == set(a) - set(b)
    # Repeated rows of the two inputs together contain the intersection, and
    # equal it when neither input repeats a line.
    rep = _set(repeated_rows(da.unionByName(db), ["line"]))
    assert inter <= rep
    if len(set(a)) == len(a) and len(set(b)) == len(b):
        assert rep == inter


@settings(max_examples=12, deadline=None)
@given(st.lists(_WORDS, max_size=20))
def test_word_counts_sum_to_tokens_and_keys_are_distinct_words(spark, texts):
    df = _df(spark, texts)
    counts = {r.word: r.n for r in word_count(df, "line").collect()}
    tokens = [t for x in texts for t in x.replace("\t", " ").replace("\n", " ").split(" ") if t]
    assert counts == dict(Counter(tokens))
    assert set(counts) == _set(distinct_words(df, "line"))
    doubled = {r.word: r.n for r in word_count(df.unionByName(df), "line").collect()}
    assert doubled == {w: 2 * n for w, n in counts.items()}


def test_partitioning_never_changes_results(spark, small):
    from linework.plans import free_text, relations

    base = sorted(map(tuple, free_text.word_counts(spark, small).collect()))
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        assert sorted(map(tuple, free_text.word_counts(spark, small).collect())) == base
        three = sorted(map(tuple, relations.line_sources(spark, small).collect()))
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        assert sorted(map(tuple, relations.line_sources(spark, small).collect())) == three
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
