"""Small hand-derived cases, from text files to written outputs."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from linework.operators.relational import count_by_key, group_max, project_distinct, repeated_rows, sum_by_key
from linework.operators.sets import intersect, minus, minus_by_source, union_distinct
from linework.operators.text import filter_contains, first_field
from linework.operators.tokens import distinct_words
from linework.plans.exports import text_to_xml
from linework.session import fresh_dir
from linework.sinks.xml import read_xml
from linework.sources.text import (
    scan_delimited,
    scan_fixed_width,
    scan_lines_with_file,
    scan_lines_with_offset,
)


def _files(spark, name, files: dict[str, str]) -> str:
    folder = fresh_dir(spark, name)
    d = folder.removeprefix("file:")
    os.makedirs(d)
    for fname, text in files.items():
        with open(os.path.join(d, fname), "wb") as f:
            f.write(text.encode("utf-8"))
    return folder


def _written(path: str) -> str:
    d = path.removeprefix("file:")
    return "".join(open(os.path.join(d, f), encoding="utf-8").read() for f in sorted(os.listdir(d)) if f.startswith("part-"))


def test_whole_line_and_two_digit_yearly_maxima(spark):
    src = _files(spark, "f3", {"r.txt": "2014010130\n2014123105\n2015060122\n"})
    spec = [("yr", 1, 4, "string"), ("whole", 1, None, "int"), ("reading", 9, 2, "int")]
    r = scan_fixed_width(spark, src, spec)
    got = {x.yr: (x.max_whole, x.max_reading) for x in group_max(r, ["yr"], {"max_whole": "whole", "max_reading": "reading"}).collect()}
    assert got == {"2014": (2014123105, 30), "2015": (2015060122, 22)}


def test_relation_set_operations(spark):
    src = _files(spark, "f4", {"A.txt": "1\tx\n2\ty\n2\ty\n3\tz\n", "B.txt": "3\tz\n4\tx\n"})
    tagged = scan_lines_with_file(spark, src)
    a = tagged.where(F.col("file_name") == "A.txt").select("line")
    b = tagged.where(F.col("file_name") == "B.txt").select("line")
    fields = scan_delimited(spark, src, [("id", "string"), ("value", "string")])

    def s(df):
        return sorted(r[0] for r in df.collect())

    assert s(project_distinct(fields, ["value"])) == ["x", "y", "z"]
    assert s(union_distinct(a, b)) == ["1\tx", "2\ty", "3\tz", "4\tx"]
    assert s(repeated_rows(tagged.select("line"), ["line"])) == ["2\ty", "3\tz"]
    assert s(intersect(a, b)) == ["3\tz"]
    assert s(minus(a, b)) == ["1\tx", "2\ty"]
    with_c = _files(spark, "f4c", {"A.txt": "1\tx\n2\ty\n2\ty\n3\tz\n", "B.txt": "3\tz\n4\tx\n", "C.txt": "5\tw\n"})
    assert s(minus_by_source(scan_lines_with_file(spark, with_c), ["line"], "file_name", "B.txt")) == ["1\tx", "2\ty", "5\tw"]
    renamed = _files(spark, "f4b", {"A.txt": "1\tx\n2\ty\n2\ty\n3\tz\n", "b.txt": "3\tz\n4\tx\n"})
    assert s(minus_by_source(scan_lines_with_file(spark, renamed), ["line"], "file_name", "B.txt")) == s(union_distinct(a, b))


def test_comma_lines_to_xml_with_byte_offsets(spark):
    src = _files(spark, "f6", {"c.csv": "a b,1\nnospace,2\nc,d e\n, x\np<q & é\n"})
    offsets = scan_lines_with_offset(spark, src)
    assert sorted(r.byte_offset for r in offsets.collect()) == [0, 6, 16, 22, 26]
    out = fresh_dir(spark, "f6_xml")
    text_to_xml(offsets, "byte_offset", "line", out)
    got = sorted(tuple(r) for r in read_xml(spark, out, "key bigint, content string").collect())
    assert got == [(0, "a b"), (16, "c"), (22, ""), (26, "p<q & é")]


def test_literal_filter_and_first_field(spark):
    df = spark.createDataFrame([("a.b, c",), ("axb",), (",x",), ("",), (None,)], "line string")
    assert [r.line for r in filter_contains(df, "line", ".").collect()] == ["a.b, c"]
    assert filter_contains(df, "line", "").count() == 4  # all but null
    assert [r.line for r in first_field(df, "line").collect()] == ["a.b", "axb", "", "", None]
    assert [r.f for r in first_field(df, "line", "b", out="f").collect()] == ["a.", "ax", ",x", "", None]


def test_counts_and_sums_by_key(spark):
    big = 2**31 - 1
    df = spark.createDataFrame([("a", big), ("a", big), ("a", None), ("b", None), (None, -5)], "k string, v int")
    assert sorted(map(tuple, count_by_key(df, ["k"]).collect()), key=str) == [("a", 3), ("b", 1), (None, 1)]
    assert sorted(map(tuple, sum_by_key(df, ["k"], "v").collect()), key=str) == [("a", 2 * big), ("b", None), (None, -5)]
    assert [tuple(r) for r in count_by_key(df, [], "rows").collect()] == [(5,)]
