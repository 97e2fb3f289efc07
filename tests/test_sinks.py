"""Writers checked at the file level: bytes, layout, order and save modes."""

from __future__ import annotations

import os
import random
import xml.etree.ElementTree as ET

import pytest

from linework.operators.tokens import token_occurrences, word_count
from linework.session import fresh_dir
from linework.sinks.binary import _RecordWriter, _Written, write_binary_records
from linework.sources.binary import read_binary_records, record_files
from linework.sinks.ordered import read_between, write_ordered
from linework.sinks.xml import read_xml, write_xml


def _local(path: str) -> str:
    return path.removeprefix("file:")


def _parts(path: str, prefix: str = "part-") -> list[str]:
    d = _local(path)
    return [os.path.join(d, f) for f in sorted(os.listdir(d)) if f.startswith(prefix)]


def _bytes(path: str, prefix: str = "part-") -> bytes:
    return b"".join(open(p, "rb").read() for p in _parts(path, prefix))


def _records(spark, path: str) -> bytes:
    """Bytes of the published binary part files, in name order."""
    return b"".join(open(_local(f), "rb").read() for f in record_files(spark, path) if f != path)


def _lines(spark, text: str):
    return spark.createDataFrame([(t,) for t in text.split("\n")], "line string")


def test_binary_occurrence_records_have_value_zero(spark):
    out = fresh_dir(spark, "bin_raw")
    write_binary_records(token_occurrences(_lines(spark, "b a b"), "line", 0), out, order_by=["word"])
    assert _records(spark, out).hex() == "6109" + "00" * 8 + "6209" + "00" * 8 + "6209" + "00" * 8


def test_binary_record_counts_and_awkward_values(spark):
    out = fresh_dir(spark, "bin_counts")
    write_binary_records(word_count(_lines(spark, "b a b"), "line"), out, order_by=["word"])
    assert _records(spark, out).hex() == "6109" + "0000000000000001" + "6209" + "0000000000000002"
    df = spark.createDataFrame([("t", 9), ("l", 10), ("m", -1), ("é", 2**40)], "word string, n long")
    out2 = fresh_dir(spark, "bin_values")
    write_binary_records(df, out2, order_by=["word"])
    expected = b"".join(
        k.encode() + b"\t" + v.to_bytes(8, "big", signed=True)
        for k, v in sorted([("t", 9), ("l", 10), ("m", -1), ("é", 2**40)], key=lambda x: x[0].encode())
    )
    assert _records(spark, out2) == expected
    back = sorted(tuple(r) for r in read_binary_records(spark, out2).select("word", "n").collect())
    assert back == sorted([("t", 9), ("l", 10), ("m", -1), ("é", 2**40)])


def test_binary_modes_and_failed_write_leave_no_partial_output(spark):
    out = fresh_dir(spark, "bin_modes")
    df = spark.createDataFrame([("a", 1)], "word string, n long")
    write_binary_records(df, out)
    with pytest.raises(FileExistsError):
        write_binary_records(df, out)
    write_binary_records(spark.createDataFrame([("z", 5)], "word string, n long"), out, mode="overwrite")
    assert _records(spark, out) == b"z\t" + (5).to_bytes(8, "big")
    bad = fresh_dir(spark, "bin_bad")
    with pytest.raises(Exception):
        write_binary_records(spark.createDataFrame([("a\tb", 1)], "word string, n long"), bad)
    parent = os.path.dirname(_local(bad))
    leaf = os.path.basename(_local(bad))
    assert not os.path.exists(_local(bad))
    assert not [f for f in os.listdir(parent) if leaf in f]


def test_xml_records_escape_text_and_round_trip(spark):
    out = fresh_dir(spark, "xml")
    rows = [(0, "a b"), (16, "c"), (22, ""), (26, "p<q & é")]
    df = spark.createDataFrame(rows, "key long, content string")
    write_xml(df, out, "xml", "data", order_by=["key"])
    docs = [ET.parse(p).getroot() for p in _parts(out)]
    assert all(d.tag == "xml" for d in docs)
    recs = [(int(e.find("key").text), e.find("content").text or "") for d in docs for e in d.findall("data")]
    assert recs == rows
    assert sorted(tuple(r) for r in read_xml(spark, out, "key bigint, content string").collect()) == rows


def test_binary_commit_publishes_only_committed_attempts(spark):
    target = fresh_dir(spark, "bin_attempts")
    d = _local(target)
    os.makedirs(d)
    run = "0123456789abcdef" * 2
    names = [f"part-00000-{run}-{attempt}.bin" for attempt in (7, 8)]
    for name, data in zip(names, (b"partial output of a lost attempt", b"a\t" + (1).to_bytes(8, "big"))):
        with open(os.path.join(d, name), "wb") as f:
            f.write(data)
    with pytest.raises(FileNotFoundError):  # nothing is published yet
        read_binary_records(spark, target)
    writer = _RecordWriter({"path": target, "run": run, "new": "true"})
    writer.commit([_Written([names[1]])])
    assert sorted(os.listdir(d)) == ["_SUCCESS", names[1]]
    assert [tuple(r)[1:] for r in read_binary_records(spark, target).collect()] == [(0, "a", 1)]


def test_failed_overwrite_keeps_the_output_before(spark, monkeypatch):
    out = fresh_dir(spark, "bin_kept")
    write_binary_records(spark.createDataFrame([("a", 1)], "word string, n long"), out)
    bad = spark.createDataFrame([("b", 1), ("c\td", 1)], "word string, n long").repartition(2)
    with pytest.raises(Exception):
        write_binary_records(bad, out, mode="overwrite")
    assert [r.word for r in read_binary_records(spark, out).collect()] == ["a"]
    assert len(os.listdir(_local(out))) == 2
    # A commit that fails before its last step leaves the output before, too.
    monkeypatch.setattr(_RecordWriter, "_remove_parts", lambda *a, **k: (_ for _ in ()).throw(OSError("store is away")))
    writer = _RecordWriter({"path": out, "run": "f" * 32, "new": "false"})
    with pytest.raises(OSError):
        writer.commit([_Written(["part-00000-none.bin"])])
    assert [r.word for r in read_binary_records(spark, out).collect()] == ["a"]


def test_one_large_binary_file_is_read_by_several_tasks(spark, tmp_path):
    rng = random.Random(9)
    # Many values and keys hold TABs, or are so short that a stretch between TABs says little.
    values = [9, 0x0909090909090909, 10, -1, 2**40 + 9, 0x0900090009000900, 2304]
    keys = ["", "a", "é", "\ufeffx", "word" * 9]
    files = {"long.bin": 9_000, "short.bin": 3, "mark.bin": 400, "none.bin": 0}
    want = []
    for name, count in files.items():
        data = b""
        for i in range(count):
            key = "\ufeffx" if name == "mark.bin" and i == 0 else rng.choice(keys)
            value = rng.choice(values)
            want.append((name, len(data), key, value))
            data += key.encode() + b"\t" + value.to_bytes(8, "big", signed=True)
        (tmp_path / name).write_bytes(data)
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for size, sizes in (("137", [0]), ("5000", [0, 1_000]), ("128m", [0, 2**20])):
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            for whole in sizes:
                got = read_binary_records(spark, str(tmp_path), whole=whole).collect()
                assert sorted((r.file_path.rsplit("/", 1)[1], *tuple(r)[1:]) for r in got) == sorted(want)
        (tmp_path / "cut.bin").write_bytes(b"a\t1234567")
        for whole in (0, 2**20):
            with pytest.raises(Exception, match="ends within a record"):
                read_binary_records(spark, str(tmp_path), whole=whole).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)


def test_binary_records_in_one_file_for_each_route(spark, tmp_path):
    rows = [("x", 2, "f=1"), ("b", 1, "f=1"), ("a", 3, "f=2")]
    df = spark.createDataFrame(rows, "word string, n long, route string").repartition(3)
    write_binary_records(df, f"{tmp_path}/out", order_by=["n"], route="route")
    got = sorted((r.file_path.split("/")[-2], r.byte_offset, r.word, r.n) for r in read_binary_records(spark, f"{tmp_path}/out").collect())
    assert got == [("f=1", 0, "b", 1), ("f=1", 10, "x", 2), ("f=2", 0, "a", 3)]


def test_many_small_binary_files_are_read_in_one_pass(spark, tmp_path):
    df = spark.range(60).selectExpr("concat('w', id) AS word", "id AS n", "concat('f=', id % 40) AS route")
    write_binary_records(df, f"{tmp_path}/out", order_by=["n"], route="route", folders=False)
    assert len([f for f in os.listdir(f"{tmp_path}/out") if f.startswith("f=")]) == 40
    found = read_binary_records(spark, f"{tmp_path}/out")
    assert "Exchange" not in found._jdf.queryExecution().executedPlan().toString()
    got = sorted((r.n, r.word, r.byte_offset, r.file_path.split("/")[-1].split("-")[0]) for r in found.collect())
    assert got == [(i, f"w{i}", 0 if i < 40 else len(f"w{i - 40}") + 9, f"f={i % 40}") for i in range(60)]


def test_xml_replaces_characters_that_it_cannot_hold(spark, tmp_path):
    write_xml(spark.createDataFrame([("a\x01b\x0bc\td",)], "content string"), f"{tmp_path}/x")
    assert read_xml(spark, f"{tmp_path}/x", "content string").first().content == "a\ufffdb\ufffdc\td"


def test_look_up_in_a_sorted_output_reads_one_part(spark):
    out = fresh_dir(spark, "ordered")
    rows = spark.range(40_000).selectExpr("lpad(id, 6, '0') word", "id n").unionByName(spark.createDataFrame([(None, -1)], "word string, n bigint"))
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # rows this few would share one part
    try:
        write_ordered(rows, out, "word")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert len(spark.read.parquet(out).inputFiles()) >= 8
    found = read_between(spark, out, "word", "020000", "020000")
    assert len(found.inputFiles()) == 1
    assert [tuple(r) for r in found.collect()] == [("020000", 20_000)]
    assert read_between(spark, out, "word", "000000", "999999").count() == 40_000
    assert read_between(spark, out, "word", "x", "y").collect() == []
