"""Jobs over ``relation_lines``: tuples ``id TAB value[ TAB extra]`` in one
folder of files (``A.txt``, ``B.txt``, ...).

A relation line is compared as a whole string, exactly: no trimming, case
folding or field parsing, except that one trailing CR is not part of the
text (a CRLF line equals its LF twin).  A file is named by the base name of
its path, compared exactly (``b.txt`` and ``B.txt.bak`` are not ``B.txt``).
Every set operation is one tagged aggregation (see
:mod:`linework.operators.sets`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linework.functions.numbers import strict_int
from linework.functions.text import base_name, nth_tab_field, tab_field_count_at_least
from linework.operators.relational import count_by_key, repeated_rows
from linework.operators.sets import minus_by_source, source_flags
from linework.plans.common import lines, non_null_lines, output_dir, require_absent, write_rejects
from linework.plans.stored_lines import StoredLines
from linework.session import fresh_dir
from linework.sinks.text import read_text_fields, write_text

TABLE = "relation_lines"


def relation_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-null relation rows with ``text`` (CR-stripped) and ``file_name``."""
    return non_null_lines(spark, tables_dir, TABLE).withColumn("file_name", base_name("file_path"))


def lines_with_file_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(line_id, line, file_name)``: each line tagged with its file's base name."""
    return relation_lines(spark, tables_dir).select("line_id", F.col("text").alias("line"), "file_name")


def _write_lines(spark: SparkSession, df: DataFrame, out: str) -> DataFrame:
    write_text(df, out, ["line"], order_by=["line"])
    return read_text_fields(spark, out, "line string")


def union_files_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Set union of every file of the folder: each distinct line once,
    written in byte order."""
    out = output_dir(spark, out_dir, "union_files")
    distinct = relation_lines(spark, tables_dir).select(F.col("text").alias("line")).distinct()
    return _write_lines(spark, distinct, out)


def new_lines_of_latest_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines that first came on the latest arrival date, compared with a stored set of all earlier ones.

    Rows of unknown arrival count as earlier.
    """
    rows = lines(spark, tables_dir, TABLE).withColumn("day", F.to_date("landed_at"))
    latest = rows.agg(F.max("day")).first()[0]
    path = fresh_dir(spark, "stored_lines")
    stored = StoredLines(spark, path.rpartition("/")[2].replace("-", "_"), path)
    stored.add(rows.where(~F.col("day").eqNullSafe(F.lit(latest))))
    return stored.missing(rows.where(F.col("day") == F.lit(latest)))


def repeated_lines_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Lines occurring in at least two rows anywhere in the folder, even
    twice in one file (a repeat count, not a per-file intersection)."""
    out = output_dir(spark, out_dir, "repeated_lines")
    rep = repeated_rows(relation_lines(spark, tables_dir).select(F.col("text").alias("line")), ["line"], 2)
    return _write_lines(spark, rep, out)


def minus_b_file_job(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, excluded: str = "B.txt"
) -> DataFrame:
    """Distinct lines of the folder that never occur in the file named
    exactly ``excluded``; without such a file, the union of all files."""
    out = output_dir(spark, out_dir, "minus_b_file")
    tagged = relation_lines(spark, tables_dir).select(F.col("text").alias("line"), "file_name")
    return _write_lines(spark, minus_by_source(tagged, ["line"], "file_name", excluded), out)


def _second_field(spark: SparkSession, tables_dir: str) -> DataFrame:
    rel = relation_lines(spark, tables_dir)
    ok = tab_field_count_at_least("text", 2)
    return rel.withColumn("_ok", ok).withColumn("field", F.when(F.col("_ok"), nth_tab_field("text", 2)))


def select_second_field_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Distinct values of the second TAB field of every line (a projection,
    no predicate).  Lines with fewer than two fields after dropping trailing
    empty ones are set aside in ``<out>_rejects``."""
    out = output_dir(spark, out_dir, "select_second_field")
    require_absent(spark, out, out + "_rejects")
    fields = _second_field(spark, tables_dir)
    distinct = fields.where("_ok").select("field").distinct()
    write_text(distinct, out, ["field"], order_by=["field"])
    write_rejects(fields.where(~F.col("_ok")).select("line_id", "line"), out + "_rejects", "second field")
    return read_text_fields(spark, out, "field string")


def second_field_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(field, n)``: rows per value of the second TAB field."""
    return count_by_key(_second_field(spark, tables_dir).where("_ok"), ["field"])


def line_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(line, files, n)``: the sorted distinct base names of the files
    holding each line, and its number of rows.

    The file list per line is bounded by the number of files, and the set is
    built with partial aggregation, so a hot line is combined per task.
    """
    rel = relation_lines(spark, tables_dir)
    return rel.groupBy(F.col("text").alias("line")).agg(
        F.array_sort(F.collect_set("file_name")).alias("files"), F.count(F.lit(1)).alias("n")
    )


def lines_in_many_files(spark: SparkSession, tables_dir: str, min_files: int = 2) -> DataFrame:
    """``(line, files)``: lines present in at least ``min_files`` distinct files."""
    pairs = relation_lines(spark, tables_dir).select(F.col("text").alias("line"), "file_path").distinct()
    return (
        pairs.groupBy("line")
        .agg(F.count(F.lit(1)).alias("files"))
        .where(F.col("files") >= min_files)
    )


def lines_in_every_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """N-way intersection: distinct lines present in every file of the table,
    counting files whose lines are all null or blank."""
    from linework.sources.landing import read_table

    n_files = read_table(spark, tables_dir, TABLE).select("file_path").distinct().count()
    pairs = relation_lines(spark, tables_dir).select(F.col("text").alias("line"), "file_path").distinct()
    return pairs.groupBy("line").agg(F.count(F.lit(1)).alias("_f")).where(F.col("_f") == n_files).select("line")


def _two_files(spark: SparkSession, tables_dir: str, left: str, right: str) -> DataFrame:
    rel = relation_lines(spark, tables_dir).where(F.col("file_name").isin(left, right))
    return source_flags(
        rel.select(F.col("text").alias("line"), "file_name"),
        ["line"],
        {"_l": F.col("file_name") == left, "_r": F.col("file_name") == right},
    )


def intersect_two_files(spark: SparkSession, tables_dir: str, left: str = "A.txt", right: str = "B.txt") -> DataFrame:
    """Distinct lines present in both named files."""
    return _two_files(spark, tables_dir, left, right).where(F.col("_l") & F.col("_r")).select("line")


def minus_two_files(spark: SparkSession, tables_dir: str, left: str = "A.txt", right: str = "B.txt") -> DataFrame:
    """Distinct lines of ``left`` absent from ``right`` (set difference)."""
    return _two_files(spark, tables_dir, left, right).where(F.col("_l") & ~F.col("_r")).select("line")


def symmetric_difference_two_files(
    spark: SparkSession, tables_dir: str, left: str = "A.txt", right: str = "B.txt"
) -> DataFrame:
    """``(line, file_name)``: distinct lines in exactly one of the two files,
    with the file holding them."""
    flags = _two_files(spark, tables_dir, left, right)
    return flags.where(F.col("_l") != F.col("_r")).select(
        "line", F.when(F.col("_l"), F.lit(left)).otherwise(F.lit(right)).alias("file_name")
    )


def second_field_where(spark: SparkSession, tables_dir: str, condition: Column) -> DataFrame:
    """``field``: distinct second TAB fields of the lines that meet ``condition``,
    which may use ``id``, the first field."""
    fields = _second_field(spark, tables_dir).where("_ok").withColumn("id", nth_tab_field("text", 1))
    return fields.where(condition).select("field").distinct()


def second_field_of_even_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``field``: distinct second fields of the lines whose first is an even integer."""
    return second_field_where(spark, tables_dir, strict_int("id") % 2 == 0)


def join_files_job(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, left: str = "A.txt", right: str = "B.txt"
) -> DataFrame:
    """``(id, a_value, b_value)``: natural join of two relation files on their first field.

    Repeated lines are removed before the join.  Lines with fewer than two
    fields are set aside in ``<out>_rejects``.  Writes ``id TAB a_value TAB
    b_value`` lines sorted by id.
    """
    out = output_dir(spark, out_dir, "join_files")
    require_absent(spark, out, out + "_rejects")
    rows = _second_field(spark, tables_dir).where(F.col("file_name").isin(left, right))
    pairs = rows.where("_ok").select(nth_tab_field("text", 1).alias("id"), F.col("field"), "file_name").distinct()
    of = lambda name, value: pairs.where(F.col("file_name") == name).select("id", F.col("field").alias(value))
    joined = of(left, "a_value").join(of(right, "b_value"), "id")
    write_text(joined, out, ["id", "a_value", "b_value"], order_by=["id", "a_value", "b_value"])
    write_rejects(rows.where(~F.col("_ok")).select("line_id", "line"), out + "_rejects", "join files")
    return read_text_fields(spark, out, "id string, a_value string, b_value string")


def file_overlap_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """``(files, lines)``: how many lines belong to exactly which files.

    ``files`` holds the base names joined by ``/``.  The lines themselves are
    written with their files, sorted by them, for :func:`common_lines`.
    """
    out = output_dir(spark, out_dir, "file_overlap")
    sets = line_sources(spark, tables_dir).select("line", F.array_join("files", "/").alias("files"))
    sets.repartitionByRange("files", "line").sortWithinPartitions("files", "line").write.parquet(out)
    return count_by_key(spark.read.schema(sets.schema).parquet(out), ["files"], "lines")


def common_lines(spark: SparkSession, overlap_dir: str, files: list[str]) -> DataFrame:
    """The lines that all of ``files`` hold, from what :func:`file_overlap_job` wrote.

    The sets to read are picked by name, so row groups without any are passed over."""
    stored = spark.read.schema("line string, files string").parquet(overlap_dir)
    sets = [r.files for r in stored.select("files").distinct().collect() if set(files) <= set(r.files.split("/"))]
    return stored.where(F.col("files").isin(sets)).select("line")
