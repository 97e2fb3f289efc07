"""Streaming jobs over arrival files written by the test: results after a
stop and restart from the checkpoint equal the batch answers."""

from __future__ import annotations

import datetime as dt

from linework.plans.tables import latest_version, path_exists, read_latest
from linework.session import fresh_dir
from linework.sources.landing import LANDING_SCHEMA
from linework.streaming import jobs


def _land(spark, folder, batch, rows):
    """Write one arrival file of landing rows (line_id, file_path, line_no, line, hour)."""
    data = [(i, f, n, l, dt.datetime(2026, 1, 1, h) if h is not None else None) for i, f, n, l, h in rows]
    spark.createDataFrame(data, LANDING_SCHEMA).coalesce(1).write.parquet(f"{folder}/arrival-{batch:04d}")


def _stream(spark, folder):
    return spark.readStream.schema(LANDING_SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{folder}/arrival-*")


def _wait(q):
    for x in q if isinstance(q, list) else [q]:
        x.awaitTermination()
        assert x.exception() is None


def test_word_count_stream_survives_restart(spark):
    src, out, ck = fresh_dir(spark, "s_src"), fresh_dir(spark, "s_out"), fresh_dir(spark, "s_ck")
    _land(spark, src, 0, [(1, "/j", 0, "a b a\r", 1), (2, "/j", 1, None, 1)])
    _land(spark, src, 1, [(3, "/j", 2, "b\tc", 2)])
    schema = "word string, n bigint"
    _wait(jobs.word_count_stream(_stream(spark, src), out, ck))
    assert sorted(tuple(r) for r in read_latest(spark, out, "data", schema).collect()) == [("a", 2), ("b", 2), ("c", 1)]
    _land(spark, src, 2, [(4, "/j", 3, "c a", None)])
    _wait(jobs.word_count_stream(_stream(spark, src), out, ck))
    assert sorted(tuple(r) for r in read_latest(spark, out, "data", schema).collect()) == [("a", 3), ("b", 2), ("c", 2)]
    assert latest_version(spark, out) == 3


def test_repeated_lines_emitted_once_when_second_copy_arrives(spark):
    src, out, ck = fresh_dir(spark, "r_src"), fresh_dir(spark, "r_out"), fresh_dir(spark, "r_ck")
    _land(spark, src, 0, [(1, "/A.txt", 0, "1\tx", 1), (2, "/B.txt", 0, "2\ty", 1)])
    _land(spark, src, 1, [(3, "/A.txt", 1, "1\tx\r", 2), (4, "/C.txt", 0, "3\tz", 2), (5, "/C.txt", 1, "3\tz", 2)])
    _wait(jobs.repeated_lines_stream(_stream(spark, src), out, ck))
    _land(spark, src, 2, [(6, "/A.txt", 2, "1\tx", 3), (7, "/B.txt", 1, "2\ty", 3)])
    _wait(jobs.repeated_lines_stream(_stream(spark, src), out, ck))
    assert sorted(r.line for r in spark.read.parquet(out).collect()) == ["1\tx", "2\ty", "3\tz"]


def test_minus_b_file_stream_withdraws_lines(spark):
    src, out, ck = fresh_dir(spark, "m_src"), fresh_dir(spark, "m_out"), fresh_dir(spark, "m_ck")
    _land(spark, src, 0, [(1, "/d/A.txt", 0, "1\tx", 1), (2, "/d/A.txt", 1, "2\ty", 1)])
    _wait(jobs.minus_b_file_stream(_stream(spark, src), out, ck))
    assert sorted(r.line for r in read_latest(spark, out, "data", "line string").collect()) == ["1\tx", "2\ty"]
    _land(spark, src, 1, [(3, "/d/B.txt", 0, "2\ty", 2), (4, "/d/b.txt", 0, "1\tx", 2)])
    _wait(jobs.minus_b_file_stream(_stream(spark, src), out, ck))
    assert sorted(r.line for r in read_latest(spark, out, "data", "line string").collect()) == ["1\tx"]


def test_distinct_lines_stream_appends_each_line_once(spark):
    src, out, ck = fresh_dir(spark, "d_src"), fresh_dir(spark, "d_out"), fresh_dir(spark, "d_ck")
    _land(spark, src, 0, [(1, "/A.txt", 0, "x", 1), (2, "/A.txt", 1, "x\r", 1), (3, "/A.txt", 2, "", 1)])
    _land(spark, src, 1, [(4, "/B.txt", 0, "x", 2), (5, "/B.txt", 1, "y", 2)])
    _wait(jobs.distinct_lines_stream(_stream(spark, src), out, ck))
    assert sorted(r.line for r in spark.read.parquet(out).collect()) == ["", "x", "y"]


def test_late_readings_beyond_the_watermark_are_dropped(spark):
    src, out, ck = fresh_dir(spark, "w_src"), fresh_dir(spark, "w_out"), fresh_dir(spark, "w_ck")
    # Readings (made up for the test) keyed by their own day, yyyyMMddTT.
    _land(spark, src, 0, [(1, "/st/2026.txt", 0, "2026010110", 1), (2, "/st/2026.txt", 1, "2026010512", 2)])
    _land(spark, src, 1, [(4, "/st/2026.txt", 3, "2026010920", 4), (6, "/st/2026.txt", 5, "2026134512", 4)])
    _land(spark, src, 2, [(3, "/st/2026.txt", 2, "2026010199", 5), (5, "/st/2026.txt", 4, "2026011530", 5)])
    _wait(jobs.late_reading_max_stream(_stream(spark, src), out, ck))
    got = {r.day.strftime("%Y%m%d"): (r.max_reading, r.n) for r in spark.read.parquet(out).collect()}
    # After the first batch the watermark is Jan 3 (latest day Jan 5 minus
    # 2 days): Jan 1 is closed and emitted, and the reading of 99 for Jan 1
    # that arrives later is dropped as late.
    assert got["20260101"] == (10, 1)
    assert got["20260105"] == (12, 1)


def test_record_xml_stream_places_later_lines_after_earlier_batches(spark):
    src, out, ck = fresh_dir(spark, "x_src"), fresh_dir(spark, "x_out"), fresh_dir(spark, "x_ck")
    # Comma-separated lines made up for the test; the file grows over two
    # batches, then is delivered again whole.
    _land(spark, src, 0, [(1, "/r/e.csv", 0, "a b,1", 1), (2, "/r/e.csv", 1, "nospace,2", 1)])
    _land(spark, src, 1, [(3, "/r/e.csv", 2, "c,d e\r", 2), (4, "/r/e.csv", 3, ", x", 2)])
    _land(spark, src, 2, [(5, "/r/e.csv", 0, "a b,1", 3), (6, "/r/e.csv", 1, "nospace,2", 3),
                          (7, "/r/e.csv", 2, "c,d e\r", 3), (8, "/r/e.csv", 3, ", x", 3)])
    _wait(jobs.record_xml_stream(_stream(spark, src), out, ck))
    got = sorted(tuple(r) for r in jobs.read_record_xml(spark, out).collect())
    # Offsets 0, 6, 16 (the CR counts) and 23, once per delivered copy.
    assert got == sorted([(0, "a b"), (16, "c"), (23, ""), (0, "a b"), (16, "c"), (23, "")])


def test_record_xml_stream_corrects_keys_that_later_rows_move(spark):
    src, out, ck = fresh_dir(spark, "k_src"), fresh_dir(spark, "k_out"), fresh_dir(spark, "k_ck")
    # Lines made up for the test.  The first line of /r/e.csv arrives last, and
    # an earlier copy of its second line is longer.
    _land(spark, src, 0, [(2, "/r/e.csv", 1, "b b,1", 1), (3, "/r/e.csv", 2, "c c,2", 1), (9, "/r/f.csv", 0, "f f", 1)])
    _wait(jobs.record_xml_stream(_stream(spark, src), out, ck))
    assert sorted(tuple(r) for r in jobs.read_record_xml(spark, out).collect()) == [(0, "b b"), (0, "f f"), (6, "c c")]
    _land(spark, src, 1, [(4, "/r/e.csv", 0, "x", 2)])
    _wait(jobs.record_xml_stream(_stream(spark, src), out, ck))
    assert sorted(tuple(r) for r in jobs.read_record_xml(spark, out).collect()) == [(0, "f f"), (2, "b b"), (8, "c c")]
    _land(spark, src, 2, [(1, "/r/e.csv", 1, "bbb b,1", None)])
    _wait(jobs.record_xml_stream(_stream(spark, src), out, ck))
    got = sorted(tuple(r) for r in jobs.read_record_xml(spark, out).collect())
    assert got == [(0, "f f"), (2, "b b"), (2, "bbb b"), (10, "c c")]


def test_daily_reading_max_drops_what_is_late_for_earlier_batches(spark):
    src, out, ck = fresh_dir(spark, "q_src"), fresh_dir(spark, "q_out"), fresh_dir(spark, "q_ck")
    # Readings made up for the test.  In the first batch nothing is late.
    _land(spark, src, 0, [(1, "/s", 0, "2026010110", 1), (2, "/s", 1, "2026010512\r", 1), (3, "/s", 2, "2026023199", 1)])
    _wait(jobs.daily_reading_max_stream(_stream(spark, src), out, ck))
    _land(spark, src, 1, [(4, "/s", 3, "2026010277", 2), (5, "/s", 4, "2026010320", 2), (6, "/s", 5, "2026020101", 2), (7, "/s", 6, "2026010511", 2)])
    _wait(jobs.daily_reading_max_stream(_stream(spark, src), out, ck))
    got = sorted(tuple(r) for r in read_latest(spark, out, "data", "day string, max_reading int, n bigint").collect())
    assert got == [("20260101", 10, 1), ("20260103", 20, 1), ("20260105", 12, 2), ("20260201", 1, 1)]


def test_hourly_counts_are_kept_in_the_result_alone(spark):
    src, out, ck = fresh_dir(spark, "h_src"), fresh_dir(spark, "h_out"), fresh_dir(spark, "h_ck")
    _land(spark, src, 0, [(1, "/j", 0, "a b", 1), (2, "/j", 1, "a", 3), (3, "/j", 2, "a", 5)])
    _land(spark, src, 1, [(4, "/j", 3, "a a c", 3), (5, "/j", 4, "a", None)])
    _wait(jobs.hourly_word_counts_stream(_stream(spark, src), out, ck))
    _land(spark, src, 2, [(6, "/j", 5, "late", 1), (7, "/j", 6, "b", 2)])
    _wait(jobs.hourly_word_counts_stream(_stream(spark, src), out, ck))
    found = read_latest(spark, out, "data", "window_start timestamp_ntz, word string, n bigint").collect()
    assert sorted((r.window_start.hour, r.word, r.n) for r in found) == [
        (1, "a", 1), (1, "b", 1), (1, "late", 1), (2, "b", 1), (3, "a", 3), (3, "c", 1), (5, "a", 1)
    ]
    assert not path_exists(spark, f"{ck}/state")
