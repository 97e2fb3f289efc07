"""Raw text-file scans, against files written by the test."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from linework.session import fresh_dir
from linework.sources.text import (
    scan_delimited,
    scan_fixed_width,
    scan_lines,
    scan_lines_with_file,
    scan_lines_with_offset,
    scan_numbered_lines,
)


def _write(folder: str, name: str, data: bytes) -> str:
    d = folder.removeprefix("file:")
    os.makedirs(d, exist_ok=True)
    with open(os.path.join(d, name), "wb") as f:
        f.write(data)
    return folder


def test_scan_lines_handles_bom_cr_crlf_and_blank_lines(spark):
    d = _write(fresh_dir(spark, "scan"), "a.txt", b"\xef\xbb\xbfa b\r\nc\rd\n\ne")
    _write(d, "_skip.txt", b"hidden\n")
    _write(d, ".skip.txt", b"hidden\n")
    got = [r.line for r in scan_lines(spark, d).collect()]
    assert got == ["a b", "c", "d", "", "e"]


def test_many_small_files_are_read_by_few_tasks(spark):
    d = fresh_dir(spark, "small")
    most = 8 * spark.sparkContext.defaultParallelism
    for i in range(33 * most):
        _write(d, f"{i}.txt", f"{i}\n".encode())
    for paths in (d, f"{d}/*"):  # a pattern gives the same lines
        lines = scan_lines(spark, paths)
        assert sorted(int(r.line) for r in lines.collect()) == list(range(33 * most))
    assert scan_lines(spark, d).rdd.getNumPartitions() <= most


def test_scan_lines_with_file_decodes_names(spark):
    d = _write(fresh_dir(spark, "names"), "a b+c%d.txt", b"x\n")
    _write(d, "B.txt", b"y\n")
    got = sorted(tuple(r) for r in scan_lines_with_file(spark, d).collect())
    assert got == [("x", "a b+c%d.txt"), ("y", "B.txt")]


def test_scan_lines_with_offset_across_many_splits(spark):
    rng = random.Random(7)
    words = ["a", "é", "Ж", "日本", "x y", ""]
    lines = [" ".join(rng.choice(words) for _ in range(rng.randint(0, 30))) for _ in range(20000)]
    ends = [rng.choice([b"\n", b"\r\n"]) for _ in lines]
    data = b"".join(l.encode() + e for l, e in zip(lines, ends))
    d = _write(fresh_dir(spark, "offsets"), "big.txt", data)
    _write(d, "small.txt", "p\nq é\n".encode())
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "50000")
    try:
        got = sorted((r.byte_offset, r.line) for r in scan_lines_with_offset(spark, d).collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    want, pos = [], 0
    for l, e in zip(lines, ends):
        want.append((pos, l))
        pos += len(l.encode()) + len(e)
    want += [(0, "p"), (2, "q é")]
    assert got == sorted(want)


def test_scan_delimited_and_fixed_width_error_modes(spark):
    d = _write(fresh_dir(spark, "delim"), "s.tsv", "ann\t90\nbo\t+7\ncy\t 7\nd\t\n\t5\n".encode())
    fields = [("name", "string"), ("score", "int")]
    got = sorted(tuple(r) for r in scan_delimited(spark, d, fields, on_error="drop").select("name", "score").collect())
    assert got == [("", 5), ("ann", 90), ("bo", 7)]
    with pytest.raises(Exception):
        scan_delimited(spark, d, fields).count()
    f = _write(fresh_dir(spark, "fixed"), "r.txt", b"2014010130\n2014123105\n2015060122\n201\n")
    spec = [("yr", 1, 4, "string"), ("whole", 1, None, "int"), ("reading", 9, 2, "int")]
    got = sorted(tuple(r) for r in scan_fixed_width(spark, f, spec, on_error="drop").select("yr", "whole", "reading").collect())
    assert got == [("2014", 2014010130, 30), ("2014", 2014123105, 5), ("2015", 2015060122, 22)]


def test_offsets_count_byte_order_marks_and_lone_carriage_returns(spark, tmp_path):
    (tmp_path / "a.txt").write_bytes("\ufeffabc\nd\re\r\né\n\nx".encode())
    (tmp_path / "b.txt").write_bytes(b"abc\rd\n\r\ny\r")
    rows = {n: sorted(tuple(r) for r in scan_lines_with_offset(spark, f"{tmp_path}/{n}.txt").collect()) for n in "ab"}
    assert rows["a"] == [(0, "abc"), (7, "d"), (9, "e"), (12, "é"), (15, ""), (16, "x")]
    assert rows["b"] == [(0, "abc"), (4, "d"), (6, ""), (8, "y")]
    for n in "ab":
        assert sorted(line for _, line in rows[n]) == sorted(r.line for r in scan_lines(spark, f"{tmp_path}/{n}.txt").collect())


def test_numbered_lines_of_files_with_all_line_ends(spark, tmp_path):
    (tmp_path / "a b.txt").write_bytes("﻿x\r\r\né\r\n\ny".encode())
    (tmp_path / "c.txt").write_bytes("﻿one\rtwo\r\rthree\r".encode())
    got = sorted((r.file_path.rsplit("/")[-1], r.line_no, r.byte_offset, r.line) for r in scan_numbered_lines(spark, str(tmp_path)).collect())
    assert got == [
        ("a b.txt", 0, 0, "x"), ("a b.txt", 1, 5, ""), ("a b.txt", 2, 7, "é"), ("a b.txt", 3, 11, ""), ("a b.txt", 4, 12, "y"),
        ("c.txt", 0, 0, "one"), ("c.txt", 1, 7, "two"), ("c.txt", 2, 11, ""), ("c.txt", 3, 12, "three"),
    ]


def plain_lines(data: bytes) -> list[tuple[int, int, str]]:
    """Number, offset and text of every line, read one after another."""
    start = 3 if data.startswith(b"\xef\xbb\xbf") else 0
    found = []
    while start < len(data):
        end = min((i for i in (data.find(b"\n", start), data.find(b"\r", start)) if i >= 0), default=len(data))
        found.append((len(found), start if found else 0, data[start:end].decode()))
        start = end + (2 if data[end : end + 2] == b"\r\n" else 1)
    return found


def test_numbered_lines_whatever_ends_them(spark, tmp_path):
    rng = random.Random(11)
    ends = {"cr": ["\r"], "lf": ["\n"], "mixed": ["\r", "\r", "\r", "\n", "\r\n"], "crlf": ["\r\n"]}
    files = {}
    for name, choices in ends.items():
        for mark in ("", "\ufeff"):
            for last in ("", "end", "\n", "\r\n\r\n"):
                text = mark + rng.choice(["", "\n", "\r\n"]) + "".join(rng.choice(["", "é", "a b", "x" * 40]) + rng.choice(choices) for _ in range(400)) + last
                files[f"{name}{len(files)}"] = text.encode()
    for name, data in files.items():
        (tmp_path / name).write_bytes(data)
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1500")
    try:
        # With so short a limit most files count as lacking LFs.
        for limit in (200, 4_000, 2**20):
            got = scan_numbered_lines(spark, str(tmp_path), limit).collect()
            by_file = {name: sorted(tuple(r)[1:] for r in got if r.file_path.endswith(f"/{name}")) for name in files}
            for name, data in files.items():
                assert by_file[name] == plain_lines(data), (name, limit)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)


def test_a_large_file_of_lone_carriage_returns_is_read_by_several_tasks(spark, tmp_path):
    (tmp_path / "long.txt").write_bytes(b"".join(b"line %07d\r" % i for i in range(1_000_000)))
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(2**21))
    try:
        lines = scan_numbered_lines(spark, str(tmp_path), 2**20)
        off = lines.where("byte_offset <> line_no * 13 or line <> concat('line ', lpad(line_no, 7, '0'))")
        assert (lines.count(), off.count()) == (1_000_000, 0)
        read = spark.read.option("lineSep", "\r").text(str(tmp_path)).groupBy(F.spark_partition_id()).count()
        assert read.count() > 4
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
