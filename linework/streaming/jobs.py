"""Streaming jobs over landing rows.

``trigger`` is passed to ``DataStreamWriter.trigger``, e.g.
``{"availableNow": True}`` to process what has landed and stop, or
``{"processingTime": "1 minute"}`` to run continuously.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linework.functions.text import base_name, line_text
from linework.operators.offsets import exclusive_running_sum
from linework.operators.parse import reading_fields, score_fields
from linework.operators.relational import count_by_key, sum_by_key
from linework.operators.text import PROVIDER_RULES
from linework.operators.tokens import explode_tokens, word_count
from linework.plans import tables
from linework.plans.exports import text_to_xml
from linework.session import materialize
from linework.sinks.xml import read_xml

DEFAULT_TRIGGER = {"availableNow": True}


def _query_id(spark: SparkSession, checkpoint: str) -> str:
    return json.loads(spark.read.text(f"{checkpoint}/metadata").first()[0])["id"]


def _batch_marks(checkpoint: str):
    """A function giving the name of the file that marks a result as that of one batch of this query."""
    query: list[str] = []

    def mark(spark: SparkSession, batch_id: int) -> str:
        if not query:  # the checkpoint is written when the query starts
            query.append(_query_id(spark, checkpoint))
        return f"_BATCH-{query[0]}-{batch_id}"

    return mark


def _snapshot_writer(path: str, checkpoint: str, partition_by: str | None = None, keep=None, merge=None):
    """foreachBatch function publishing the batch's complete result as a new
    committed version of the result table (see :mod:`linework.plans.tables`),
    so readers always see a whole result.

    Every attempt writes a version of its own, numbered after all others, and
    marks it with the query's and the batch's id.  A replayed batch whose
    version was published is skipped; one that failed midway leaves the last
    result in place.  A query that starts anew, from an empty checkpoint, has
    another id, and its results follow the old ones.  Versions that this run
    made are removed, except the last two, which readers may still be reading.

    ``keep(batch)`` gives the rows to publish.  For batches that don't hold the
    complete result, ``merge(batch, before)`` gives them from the result of
    the query's batch before, None for its first one.
    """
    made: list[int] = []
    mark_of = _batch_marks(checkpoint)

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        mark = mark_of(spark, batch_id)
        last = tables.latest_version(spark, path)
        if last is not None and tables.path_exists(spark, f"{tables.version_dir(path, last)}/{mark}"):
            return
        rows = batch if keep is None else keep(batch)
        if merge is not None:
            before = None
            if batch_id:
                _require_batch(spark, path, last, mark_of(spark, batch_id - 1))
                before = spark.read.parquet(f"{tables.version_dir(path, last)}/data")
            rows = merge(batch, before)
        version = tables.unused_version(spark, path)
        folder = tables.version_dir(path, version)
        w = rows.write
        if partition_by:
            # Few tasks hold each value, so each folder gets few files.
            w = rows.repartitionByRange(partition_by, *(c for c in rows.columns if c != partition_by)).write
            w = w.partitionBy(partition_by)
        w.parquet(f"{folder}/data")
        tables.touch(spark, f"{folder}/{mark}")
        tables.publish(spark, path, version)
        made.append(version)
        while len(made) > 2:
            tables.remove_version(spark, path, made.pop(0))

    return write


def _require_batch(spark: SparkSession, path: str, last: int | None, mark: str) -> None:
    """Fail unless ``last`` is the version of ``path`` that the batch before made."""
    if last is None or not tables.path_exists(spark, f"{tables.version_dir(path, last)}/{mark}"):
        raise RuntimeError(f"{path} doesn't hold the result of this query's batch before")


def _complete(df: DataFrame, result: str, checkpoint: str, trigger: dict | None, name: str,
              partition_by: str | None = None) -> StreamingQuery:
    return (
        df.writeStream.outputMode("complete")
        .foreachBatch(_snapshot_writer(result, checkpoint, partition_by))
        .option("checkpointLocation", checkpoint)
        .queryName(name)
        .trigger(**(trigger or DEFAULT_TRIGGER))
        .start()
    )


def _append(df: DataFrame, out: str, checkpoint: str, trigger: dict | None, name: str) -> StreamingQuery:
    return (
        df.writeStream.outputMode("append")
        .format("parquet")
        .option("path", out)
        .option("checkpointLocation", checkpoint)
        .queryName(name)
        .trigger(**(trigger or DEFAULT_TRIGGER))
        .start()
    )


def word_count_stream(stream: DataFrame, result: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Running ``(word, n)`` over free-text lines; after the last batch it
    equals the batch token count, whatever the batch boundaries."""
    return _complete(word_count(stream, "line"), result, checkpoint, trigger, "word_count_stream")


def token_first_seen(stream: DataFrame, result: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """``(word, first_seen)``: the earliest arrival of every token; null when
    every row holding it has an unknown arrival."""
    tokens = explode_tokens(stream, "line", keep=["landed_at"])
    agg = tokens.groupBy("word").agg(F.min("landed_at").alias("first_seen"))
    return _complete(agg, result, checkpoint, trigger, "token_first_seen")


def hourly_word_counts_stream(stream: DataFrame, result: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """``(window_start, word, n)`` per one-hour arrival window.  Rows of
    unknown arrival belong to no window; no row is dropped as late.

    The counts live in the result table alone, not in Spark's state as well.
    A batch is added to the windows that it can touch, from its first to its
    last one; the counts of all others are copied without a shuffle.
    """
    timed = stream.where(F.col("landed_at").isNotNull()).select("line", "landed_at")
    key = ["window_start", "word"]

    def merge(batch: DataFrame, before: DataFrame | None) -> DataFrame:
        timed = batch.select(F.window("landed_at", "1 hour")["start"].alias("window_start"), "line")
        new = count_by_key(explode_tokens(timed, "line", keep=["window_start"]), key)
        if before is None:
            return new
        first, last = timed.agg(F.min("window_start").cast("string"), F.max("window_start").cast("string")).first()
        if first is None:
            return before
        kind = before.schema["window_start"].dataType
        touched = F.col("window_start").between(F.lit(first).cast(kind), F.lit(last).cast(kind))
        return before.where(~touched).unionByName(sum_by_key(before.where(touched).unionByName(new), key, "n", out="n"))

    return (
        timed.writeStream.foreachBatch(_snapshot_writer(result, checkpoint, merge=merge))
        .option("checkpointLocation", checkpoint)
        .queryName("hourly_word_counts_stream")
        .trigger(**(trigger or DEFAULT_TRIGGER))
        .start()
    )


def address_counts_stream(
    stream: DataFrame, result: str, checkpoint: str, trigger: dict | None = None, rule: str = "first_dot"
) -> StreamingQuery:
    """Running ``(address, n, provider)`` of routed addresses, kept as a
    table partitioned by provider.  ``rule`` is ``'first_dot'`` or
    ``'after_at'`` (see :mod:`linework.functions.email`)."""
    a = stream.where(F.col("line").isNotNull()).select(line_text("line").alias("address"))
    routed = a.withColumn("provider", PROVIDER_RULES[rule]("address")).where(F.col("provider").isNotNull())
    agg = routed.groupBy("address", "provider").agg(F.count(F.lit(1)).alias("n")).select("address", "n", "provider")
    return _complete(agg, result, checkpoint, trigger, f"address_counts_stream_{rule}", partition_by="provider")


def _lines_reaching(
    stream: DataFrame, copies: int, out: str, checkpoint: str, trigger: dict | None, name: str
) -> StreamingQuery:
    """Append to ``out`` each line once, in the batch where it has come ``copies`` (1 or 2) times.

    Spark's state holds, per line, the number of its rows and the least, greatest
    and total time of their batches.  Those tell whether all rows, or all but one,
    came in the latest batch, so whether it is the one to report the line.  Repeats
    within a task are combined before the shuffle.  Batch times must not go back.

    Each batch is a folder of its own, ``batch=<query>-<number>``, which a
    replay writes again.
    """
    lines = stream.where(F.col("line").isNotNull()).select(
        line_text("line").alias("line"), F.unix_micros(F.current_timestamp()).cast("decimal(20,0)").alias("t")
    )
    seen = lines.groupBy("line").agg(
        F.count(F.lit(1)).alias("n"), F.min("t").alias("first"), F.max("t").alias("last"), F.sum("t").alias("total")
    )
    before = F.col("n") * F.col("last") - F.col("total")  # 0 if all rows are new
    reached = (F.col("n") >= copies) & (before == (F.col("last") - F.col("first") if copies == 2 else 0))
    query: list[str] = []

    def write(batch: DataFrame, batch_id: int) -> None:
        if not query:  # the checkpoint is written when the query starts
            query.append(_query_id(batch.sparkSession, checkpoint))
        batch.select("line").write.mode("overwrite").parquet(f"{out.rstrip('/')}/batch={query[0]}-{batch_id}")

    return (
        seen.where(reached).writeStream.outputMode("update")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .queryName(name)
        .trigger(**(trigger or DEFAULT_TRIGGER))
        .start()
    )


def distinct_lines_stream(stream: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append each distinct relation line once, in the batch where it first arrives."""
    return _lines_reaching(stream, 1, out, checkpoint, trigger, "distinct_lines_stream")


def repeated_lines_stream(stream: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append each relation line once, in the batch where its count reaches 2."""
    return _lines_reaching(stream, 2, out, checkpoint, trigger, "repeated_lines_stream")


def minus_b_file_stream(
    stream: DataFrame, result: str, checkpoint: str, trigger: dict | None = None, excluded: str = "B.txt"
) -> StreamingQuery:
    """The relation lines never seen in the file named ``excluded``, kept up
    to date; a line is withdrawn when it later arrives in that file."""
    rel = stream.where(F.col("line").isNotNull()).select(
        line_text("line").alias("line"), (base_name("file_path") == excluded).alias("in_b")
    )
    flags = rel.groupBy("line").agg(F.max("in_b").alias("in_b"))
    write = _snapshot_writer(result, checkpoint, keep=lambda b: b.where(~F.col("in_b")).select("line"))
    return (
        flags.writeStream.outputMode("complete")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .queryName("minus_b_file_stream")
        .trigger(**(trigger or DEFAULT_TRIGGER))
        .start()
    )


def score_totals_stream(
    stream: DataFrame, result: str, rejects: str, checkpoint: str, trigger: dict | None = None
) -> list[StreamingQuery]:
    """Running ``(name, n, total)`` of valid score lines, and an append-only
    folder of the malformed lines as they arrive (two queries, one source)."""
    parsed = score_fields(stream.where(F.col("line").isNotNull()))
    totals = parsed.where(F.col("reason").isNull()).groupBy("name").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("score").cast("bigint")).alias("total")
    )
    bad = parsed.where(F.col("reason").isNotNull()).select("line_id", "file_path", "line_no", "line", "reason")
    return [
        _complete(totals, result, checkpoint + "/totals", trigger, "score_totals_stream"),
        _append(bad, rejects, checkpoint + "/rejects", trigger, "score_rejects_stream"),
    ]


def yearly_max_reading_stream(
    stream: DataFrame, result: str, rejects: str, checkpoint: str, trigger: dict | None = None
) -> list[StreamingQuery]:
    """Running ``(yr, max_value)`` of whole reading lines (the yearly whole-line
    job), and an append-only folder of the invalid lines."""
    f = reading_fields(stream.where(F.col("line").isNotNull()))
    valid = (F.length("text") >= 4) & F.col("whole").isNotNull()
    agg = f.where(valid).groupBy("yr").agg(F.max("whole").alias("max_value"))
    bad = f.where(~valid).select("line_id", "file_path", "line_no", "line")
    return [
        _complete(agg, result, checkpoint + "/max", trigger, "yearly_max_reading_stream"),
        _append(bad, rejects, checkpoint + "/rejects", trigger, "yearly_reading_rejects_stream"),
    ]


def late_reading_max_stream(
    stream: DataFrame, out: str, checkpoint: str, trigger: dict | None = None, lateness: str = "2 days"
) -> StreamingQuery:
    """Daily maximum reading keyed by the reading's own date, with a
    watermark of ``lateness`` behind the latest day seen.

    ``(day, max_reading, n)`` is appended once the watermark passes the day;
    a reading that arrives after its day was emitted is dropped as late
    (Spark judges lateness against the watermark of the previous batch).
    Only exact ``yyyyMMddTT`` lines count.
    """
    f = reading_fields(stream.where(F.col("line").isNotNull())).where(F.col("exact"))
    # An impossible date such as 20261345 gives null instead of an error.
    day = F.try_to_timestamp(F.substring("text", 1, 8), F.lit("yyyyMMdd"))
    days = f.select(day.alias("day"), "reading").where(F.col("day").isNotNull())
    agg = (
        days.withWatermark("day", lateness)
        .groupBy("day")
        .agg(F.max("reading").alias("max_reading"), F.count(F.lit(1)).alias("n"))
    )
    return _append(agg, out, checkpoint, trigger, "late_reading_max_stream")


def daily_reading_max_stream(
    stream: DataFrame, result: str, checkpoint: str, trigger: dict | None = None, days: int = 2
) -> StreamingQuery:
    """Running ``(day, max_reading, n)`` by the readings' own date, ``yyyyMMdd``,
    without those that arrive late.

    A reading is late if its date is more than ``days`` days before the latest
    date of all earlier batches.  Unlike :func:`late_reading_max_stream`, whose
    watermark moves when Spark decides, this depends on the batches alone, and
    days that are still open are part of the result.  Only exact ``yyyyMMddTT``
    lines of a real date count.
    """
    f = reading_fields(stream.where(F.col("line").isNotNull())).where(F.col("exact"))
    day = F.substring("text", 1, 8)
    date = lambda c: F.to_date(F.try_to_timestamp(c, F.lit("yyyyMMdd")))
    readings = f.select(day.alias("day"), "reading").where(date(day).isNotNull())

    def merge(batch: DataFrame, before: DataFrame | None) -> DataFrame:
        # The latest date is never late, so the result before holds it.
        latest = None if before is None else before.agg(F.max("day")).first()[0]
        if latest is not None:
            batch = batch.where(date(F.col("day")) >= F.date_sub(date(F.lit(latest)), days))
        new = batch.groupBy("day").agg(F.max("reading").alias("max_reading"), F.count(F.lit(1)).alias("n"))
        if before is None:
            return new
        both = before.unionByName(new).groupBy("day")
        return both.agg(F.max("max_reading").alias("max_reading"), F.sum("n").alias("n"))

    return (
        readings.writeStream.foreachBatch(_snapshot_writer(result, checkpoint, merge=merge))
        .option("checkpointLocation", checkpoint)
        .queryName("daily_reading_max_stream")
        .trigger(**(trigger or DEFAULT_TRIGGER))
        .start()
    )


_POSITIONS_SCHEMA = "file_path string, line_no bigint, line_id bigint, size bigint"
_RECORDS_SCHEMA = "batch bigint, file_path string, line_no bigint, key bigint, line string"


def record_xml_stream(stream: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Export newly landed comma-separated files to XML, one output per
    micro-batch, with the records of the batch XML export in any order of arrival.

    A record's key is its byte offset, which needs every earlier line of its
    file.  So a late line, or an earlier copy of a line (smaller ``line_id``),
    moves records that were exported before: the outputs of their batches are
    written again with the right keys.

    ``out`` is a stored table (see :mod:`linework.plans.tables`).  The version
    of a batch holds its XML (``xml-<batch>``), that of the batches it
    corrects, the records behind them, and the sizes of its lines.
    :func:`read_record_xml` reads the newest output of every batch.  A replayed
    batch that was published is skipped.  Other files than the batch's are
    left alone, but their sizes and keys are scanned.
    """

    mark_of = _batch_marks(checkpoint)

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        mark = mark_of(spark, batch_id)
        last = tables.latest_version(spark, out)
        if last is not None and tables.path_exists(spark, f"{tables.version_dir(out, last)}/{mark}"):
            return
        if batch_id:
            _require_batch(spark, out, last, mark_of(spark, batch_id - 1))
        elif last is not None:
            raise FileExistsError(f"{out} holds the records of another query")
        version = tables.unused_version(spark, out)
        folder = tables.version_dir(out, version)

        size = F.octet_length(F.coalesce(F.col("line"), F.lit(""))) + 1
        first = F.min(F.struct("line_id", "size")).alias("p")
        place = ["file_path", "line_no"]
        lines = batch.select(*place, "line_id", size.cast("bigint").alias("size"))
        lines = lines.groupBy(*place).agg(first).select(*place, "p.*")
        known = tables.read_all_versions(spark, out, "positions", _POSITIONS_SCHEMA)
        lines.write.parquet(f"{folder}/positions")
        lines = spark.read.schema(_POSITIONS_SCHEMA).parquet(f"{folder}/positions")
        touched = known.join(lines.select("file_path").distinct(), "file_path", "left_semi")
        sizes = touched.unionByName(lines).groupBy(*place).agg(first).select(*place, "p.size")
        sizes = sizes.withColumn("_block", F.shiftright("line_no", 16))
        offsets = exclusive_running_sum(sizes, ["file_path"], "_block", ["line_no"], "size", "byte_offset")
        offsets = materialize(offsets.select(*place, "byte_offset"), "record-offsets")

        def export(records: DataFrame, number: int) -> None:
            records.write.parquet(f"{folder}/records-{number}")
            records = spark.read.schema(_RECORDS_SCHEMA).parquet(f"{folder}/records-{number}")
            text_to_xml(records, "key", "line", f"{folder}/xml-{number}")

        earlier = _newest_outputs(spark, out, "records")
        new = batch.where(F.contains("line", F.lit(" "))).join(offsets, place)
        export(new.select(F.lit(batch_id).cast("bigint").alias("batch"), *place, F.col("byte_offset").alias("key"), "line"), batch_id)
        if earlier:
            records = spark.read.schema(_RECORDS_SCHEMA).parquet(*earlier.values())
            moved = records.join(offsets, place).where("key <> byte_offset").select("batch").distinct()
            for (number,) in moved.collect():
                old = spark.read.schema(_RECORDS_SCHEMA).parquet(earlier[number]).join(offsets, place, "left")
                export(old.select("batch", *place, F.coalesce("byte_offset", "key").alias("key"), "line"), number)
        tables.touch(spark, f"{folder}/{mark}")
        tables.publish(spark, out, version)

    return (
        stream.writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .queryName("record_xml_stream")
        .trigger(**(trigger or DEFAULT_TRIGGER))
        .start()
    )


def _newest_outputs(spark: SparkSession, out: str, kind: str) -> dict[int, str]:
    """The newest committed folder ``<kind>-<batch>`` of every batch."""
    found = {}
    for version in tables.committed_versions(spark, out):
        folder = tables.version_dir(out, version)
        for name in tables.listing(spark, folder):
            if name.startswith(f"{kind}-"):
                found[int(name.removeprefix(f"{kind}-"))] = f"{folder}/{name}"
    return found


def read_record_xml(spark: SparkSession, out: str) -> DataFrame:
    """``(key, content)`` of all records that :func:`record_xml_stream` exported."""
    schema = "key bigint, content string"
    folders = list(_newest_outputs(spark, out, "xml").values())
    return read_xml(spark, folders, schema) if folders else spark.createDataFrame([], schema)
