"""Scans of raw text files: plain lines, lines tagged with their file, lines
keyed by byte offset, delimited and fixed-width fields.

These read files directly (``spark.read.text``); the landing-table readers
in :mod:`linework.sources.landing` cover lines that were already landed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linework.functions.text import line_text
from linework.operators.offsets import exclusive_running_sums
from linework.operators.parse import parse_delimited, parse_fixed_width
from linework.plans import tables
from linework.session import materialize

#: Bytes of small files for each task, about.  Spark itself gives a task 32 of them, however small.
TASK_BYTES = 32 * 2**20


def _paths(paths: str | Sequence[str]) -> list[str]:
    return [paths] if isinstance(paths, str) else list(paths)


def decoded_path(name: str) -> Column:
    """A file name of Spark's metadata, which is URL-encoded; a literal '+' stays."""
    return F.url_decode(F.replace(F.col(name), F.lit("+"), F.lit("%2B")))


def scan_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """One row ``line`` per line of a file, or of every file of a folder.

    LF, CRLF and a lone CR all end a line, blank lines are kept, and files
    whose names start with ``_`` or ``.`` are skipped.  Many small files are
    read by few tasks, unless ``paths`` holds a pattern.
    """
    paths = _paths(paths)
    lines = spark.read.text(paths).select(F.col("value").alias("line"))
    if not all(tables.path_exists(spark, path) for path in paths):
        return lines
    size = sum(tables.folder_bytes(spark, path) for path in paths)
    return lines.coalesce(max(8 * spark.sparkContext.defaultParallelism, size // TASK_BYTES))


def scan_lines_with_file(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Lines with the base name of their file, ``(line, file_name)``."""
    return spark.read.text(_paths(paths)).select(
        F.col("value").alias("line"), decoded_path("_metadata.file_name").alias("file_name")
    )


#: Longest stretch without a LF, in bytes, up to which a file is divided at its LFs.
LONGEST_STRETCH = 16 * 2**20


def _stretches(spark: SparkSession, paths: list[str], separator: str, longest: int | None = None) -> DataFrame:
    """Text between two separators, with its file and the byte range it was found in.

    Stretches beyond ``longest`` bytes are cut short without being held in memory."""
    reader = spark.read.option("lineSep", separator)
    if longest:
        reader = reader.option("mapreduce.input.linerecordreader.line.maxlength", longest)
    return reader.text(paths).select(
        F.col("value").alias("_raw"),
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_size").alias("_bytes"),
        F.col("_metadata.file_block_start").alias("_split"),
    )


def _survey(stretches: DataFrame, name: str) -> DataFrame:
    """One row a file: its longest stretch, whether it begins with a byte-order mark and whether with a LF."""
    size = F.octet_length("_raw")
    first = F.min(F.struct("_split", "_at", F.startswith("_raw", F.lit("\n")).alias("lf")))
    files = stretches.withColumn("_at", F.monotonically_increasing_id()).groupBy("_file").agg(
        F.max(size).alias("_longest"),
        # Spark drops the mark, so the stretches of such a file are shorter than the file.
        (F.sum(size + 1) < F.max("_bytes")).alias("_marked"),
        first["lf"].cast("int").alias("_blank"),
    )
    return materialize(files, name)


def scan_numbered_lines(
    spark: SparkSession, paths: str | Sequence[str], longest_stretch: int = LONGEST_STRETCH
) -> DataFrame:
    """Lines with their place, ``(file_path, line_no, byte_offset, line)``.

    The lines are those of :func:`scan_lines`, numbered from 0 in each file.
    Files are read by byte ranges, each of which finds its first line itself,
    and divided at LFs.  Files with more than half of ``longest_stretch`` bytes
    without a LF, such as those whose lines end in a lone CR, are divided at CRs
    instead; only where a file has such stretches without a CR as well must
    they fit into one row.

    Within each byte range, running sums over the scan order give the local
    number and offset; the totals of the file's earlier ranges are added to
    them.  A byte-order mark belongs to the first line, at offset 0, and moves
    all others by its three bytes.
    """
    paths = _paths(paths)
    short = F.col("_longest") <= longest_stretch // 2
    files = _survey(_stretches(spark, paths, "\n", longest_stretch), "text_files")
    # A name for every longest_stretch / 2 bytes of text at most.
    undivided = [r._file for r in files.where(~short).select("_file").collect()]
    by_cr = []
    if undivided:
        others = _stretches(spark, paths, "\r", longest_stretch).where(F.col("_file").isin(undivided))
        others = _survey(others, "text_files").where(short)
        by_cr = [r._file for r in others.select("_file").collect()]
        files = files.where(~F.col("_file").isin(by_cr)).withColumn("_blank", F.lit(0)).union(others)
    else:
        files = files.withColumn("_blank", F.lit(0))

    place = ["_file", "_bytes", "_split"]
    lines = _stretches(spark, paths, "\n").where(~F.col("_file").isin(by_cr))
    lines = lines.select(*place, F.explode(F.split("_raw", r"\r(?!\z)", -1)).alias("_line"), F.lit(1).alias("_count"))
    if by_cr:
        # A LF right after a CR belongs to the end of the line before.
        pieces = _stretches(spark, paths, "\r").where(F.col("_file").isin(by_cr))
        pieces = pieces.select(*place, F.startswith("_raw", F.lit("\n")).alias("_lf"), F.posexplode(F.split("_raw", "\n", -1)).alias("_i", "_line"))
        lines = lines.union(pieces.select(*place, "_line", F.when(F.col("_lf") & (F.col("_i") == 0), 0).otherwise(1)))
    sized = lines.withColumns({"_size": F.octet_length("_line") + 1, "_pos": F.monotonically_increasing_id()})
    sums = {"_size": "_start", "_count": "_number"}
    placed = exclusive_running_sums(sized, ["_file"], "_split", ["_pos"], sums).join(files, "_file")
    offset = F.when(F.col("_marked") & (F.col("_start") > 0), F.col("_start") + 3).otherwise(F.col("_start"))
    placed = placed.withColumn("byte_offset", offset)
    first = F.col("_start") == 0
    return placed.where(first | ((F.col("_count") == 1) & (F.col("byte_offset") < F.col("_bytes")))).select(
        decoded_path("_file").alias("file_path"),
        F.when(first, 0).otherwise(F.col("_number") + F.col("_blank")).cast("long").alias("line_no"),
        "byte_offset",
        line_text("_line").alias("line"),
    )


def scan_lines_with_offset(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Lines keyed by their zero-based byte offset, ``(byte_offset, line)``;
    see :func:`scan_numbered_lines`."""
    return scan_numbered_lines(spark, paths).select("byte_offset", "line")


def scan_delimited(
    spark: SparkSession,
    paths: str | Sequence[str],
    fields: Sequence[tuple[str, str]],
    sep: str = "\t",
    on_error: str = "fail",
) -> DataFrame:
    """Positional delimited fields of text lines; see
    :func:`linework.operators.parse.parse_delimited`."""
    lines = scan_lines(spark, paths)
    return parse_delimited(lines, "line", fields, sep=sep, on_error=on_error)


def scan_fixed_width(
    spark: SparkSession,
    paths: str | Sequence[str],
    fields: Sequence[tuple[str, int, int | None, str]],
    on_error: str = "fail",
) -> DataFrame:
    """Character-range fields of undelimited lines; see
    :func:`linework.operators.parse.parse_fixed_width`."""
    lines = scan_lines(spark, paths)
    return parse_fixed_width(lines, "line", fields, on_error=on_error)
