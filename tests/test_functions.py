"""Column expressions on hand-made edge cases and random strings."""

from __future__ import annotations

import re
import unicodedata

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from linework.functions import (
    line_text,
    nth_tab_field,
    strict_int,
    tab_field_count_at_least,
    token_array,
)
from linework.operators.parse import score_fields
from linework.operators.relational import sort_by_key


def _one(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, s string")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("s"))).collect()]


def test_tokens_split_on_space_tab_lf_cr_ff_only(spark):
    got = _one(spark, [" a\tb\fc\x0bd e\xa0f ", "", None, "x\r", "to be\tor  not"], token_array)
    assert got == [["a", "b", "c\x0bd", "e\xa0f"], [], None, ["x"], ["to", "be", "or", "not"]]


def test_line_text_drops_one_trailing_cr(spark):
    assert _one(spark, ["a\r", "a\r\r", "\r", "", None, "a\rb"], line_text) == ["a", "a\r", "", "", None, "a\rb"]


def test_strict_int(spark):
    cases = {
        "+7": 7, "-7": -7, "007": 7, "-0": 0, "٨٧": 87, "2147483647": 2147483647,
        "-2147483648": -2147483648, " 7": None, "7 ": None, "7.0": None, "": None,
        "2147483648": None, "99999999999": None, "1e2": None, "n/a": None, "+": None, "7\n": None,
    }
    assert _one(spark, list(cases), strict_int) == list(cases.values())


def test_tab_fields_follow_java_split(spark):
    values = ["a\t\tb", "a\t", "a", "", "a\tb\t", "\t7", "a\tb\tc"]
    assert _one(spark, values, lambda c: tab_field_count_at_least(c, 2)) == [True, False, False, False, True, True, True]
    assert _one(spark, values, lambda c: nth_tab_field(c, 2))[0] == ""
    assert _one(spark, values, lambda c: nth_tab_field(c, 2))[4] == "b"
    assert _one(spark, values, lambda c: nth_tab_field(c, 1))[5] == ""


def test_score_reasons(spark):
    df = spark.createDataFrame(
        [(1, "ann\t90"), (2, None), (3, "ann\t"), (4, "ann 90"), (5, "ann\t 90"), (6, "ann\t90\tlate"), (7, "\t5\r")],
        "line_id long, line string",
    )
    got = {r.line_id: (r.name, r.score, r.reason) for r in score_fields(df).collect()}
    assert got == {
        1: ("ann", 90, None),
        2: (None, None, "null_line"),
        3: (None, None, "missing_field"),
        4: (None, None, "missing_field"),
        5: ("ann", None, "bad_integer"),
        6: ("ann", 90, None),
        7: ("", 5, None),
    }


def test_sort_is_by_utf8_bytes(spark):
    df = spark.createDataFrame([(w,) for w in ["b", "B", "10", "9", "é", "z"]], "w string")
    assert [r.w for r in sort_by_key(df, ["w"]).collect()] == ["10", "9", "B", "b", "z", "é"]


_ALPHABET = st.sampled_from(list(" \t\n\r\f\x0b\xa0ab,.-+0123456789٣٨éЖ𝟐"))


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(_ALPHABET, max_size=12), min_size=1, max_size=40))
def test_tokens_and_integers_match_python(spark, values):
    """Random short strings (made up for the test) against Python's regex
    tokenizer and a Python statement of the strict integer rule."""
    tokens = _one(spark, values, token_array)
    assert tokens == [re.findall(r"[^ \t\n\r\f]+", v) for v in values]

    def py_int(v):
        body = v[1:] if v[:1] in "+-" else v
        if not body or not all(unicodedata.category(c) == "Nd" for c in body):
            return None
        n = int("".join(str(unicodedata.decimal(c)) for c in body))
        n = -n if v[:1] == "-" else n
        return n if -(2**31) <= n < 2**31 else None

    assert _one(spark, values, strict_int) == [py_int(v) for v in values]
