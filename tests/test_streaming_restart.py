"""Running results that survive replayed batches and new checkpoints."""

from __future__ import annotations

import pytest

from linework.plans import tables
from linework.session import fresh_dir
from linework.streaming import jobs

SCHEMA = "line_id long, file_path string, line_no long, line string, landed_at timestamp_ntz"


def land(spark, folder, name, line):
    row = spark.createDataFrame([(1, "/f", 0, line)], "line_id long, file_path string, line_no long, line string")
    row.selectExpr("*", "timestamp_ntz'2026-01-01 00:00:00' AS landed_at").write.parquet(f"{folder}/{name}")


def counts(spark, out):
    return {r.word: r.n for r in tables.read_latest(spark, out, "data", "word string, n bigint").collect()}


def run(spark, folder, out, checkpoint):
    stream = spark.readStream.schema(SCHEMA).parquet(f"{folder}/*")
    jobs.word_count_stream(stream, out, checkpoint).awaitTermination()


def test_restart_failure_and_new_checkpoint(spark, monkeypatch):
    folder, out, checkpoint = (fresh_dir(spark, n) for n in ("arrivals", "counts", "ckpt"))
    land(spark, folder, "one", "a b")
    run(spark, folder, out, checkpoint)
    land(spark, folder, "two", "b c")
    with monkeypatch.context() as patch:
        patch.setattr(tables, "publish", lambda *_: (_ for _ in ()).throw(RuntimeError("lost")))
        with pytest.raises(Exception, match="lost"):
            run(spark, folder, out, checkpoint)
    assert counts(spark, out) == {"a": 1, "b": 1}
    run(spark, folder, out, checkpoint)
    assert counts(spark, out) == {"a": 1, "b": 2, "c": 1}
    land(spark, folder, "three", "d")
    run(spark, folder, out, fresh_dir(spark, "new-ckpt"))
    assert counts(spark, out) == {"a": 1, "b": 2, "c": 1, "d": 1}
