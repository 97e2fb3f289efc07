"""Jobs over ``score_lines``: ``name TAB score`` lines.

A line is valid when, after splitting on TAB and dropping trailing empty
fields, at least two fields remain and the second is a strict 32-bit
integer (decimal digits of any script, optional sign, nothing else).  The
name is the first field unchanged: spaces, case, ``''`` and ``'TBD'`` are
ordinary names.  Further fields are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linework.operators.parse import score_fields, valid_scores
from linework.operators.relational import group_average
from linework.operators.stats import exact_median
from linework.plans import tables
from linework.plans.common import lines, output_dir, require_absent, write_rejects
from linework.session import materialize
from linework.sinks.text import read_text_fields, write_text

TABLE = "score_lines"
LATEST_DELIVERY_SCHEMA = "file_path string, line_no bigint, line string, landed_at timestamp_ntz"


def scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid line as ``(line_id, file_path, line_no, name, score, ...)``."""
    return valid_scores(lines(spark, tables_dir, TABLE))


def typed_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(line_id, name, score)`` for every valid line."""
    return scores(spark, tables_dir).select("line_id", "name", "score")


def score_line_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(line_id, file_path, line_no, reason)`` for every null or malformed
    line; reason is ``null_line``, ``missing_field`` or ``bad_integer``."""
    parsed = score_fields(lines(spark, tables_dir, TABLE))
    return parsed.where(F.col("reason").isNotNull()).select("line_id", "file_path", "line_no", "reason")


def parse_score_lines(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load score lines into a typed table: write ``(line_id, name, score)``
    of the valid lines as Parquet and the rejected lines with their reasons
    next to it in ``<out>_errors``; return the typed rows.  Together the two
    tables hold every line_id of the input once."""
    out = output_dir(spark, out_dir, "score_lines_typed")
    require_absent(spark, out, out + "_errors")
    typed_scores(spark, tables_dir).write.mode("error").parquet(out)
    write_rejects(score_line_errors(spark, tables_dir), out + "_errors", "score lines")
    return spark.read.parquet(out)


def score_average_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per name, the 64-bit sum of its scores as a 32-bit float divided by 3.

    The divisor is the constant 3 whatever the number of scores (85 and 85
    give 56.666668); :func:`score_mean` gives the true mean.  Malformed
    lines are set aside in ``<out>_rejects`` and counted instead of stopping
    the job.  Writes ``name TAB average`` lines sorted by name.
    """
    out = output_dir(spark, out_dir, "score_average")
    require_absent(spark, out, out + "_rejects")
    parsed = score_fields(lines(spark, tables_dir, TABLE))
    good = parsed.where(F.col("reason").isNull())
    averages = group_average(good, ["name"], "score", divisor=3)
    write_text(averages, out, ["name", "average"], order_by=["name"])
    rejects = parsed.where(F.col("reason").isNotNull() & F.col("line").isNotNull())
    write_rejects(rejects.select("line_id", "reason"), out + "_rejects", "score average")
    return read_text_fields(spark, out, "name string, average float")


def score_stats_by_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(name, n, total, min_score, max_score, mean)`` over valid lines."""
    s = scores(spark, tables_dir)
    return s.groupBy("name").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("score").cast("bigint")).alias("total"),
        F.min("score").alias("min_score"),
        F.max("score").alias("max_score"),
        (F.sum(F.col("score").cast("bigint")) / F.count(F.lit(1))).cast("double").alias("mean"),
    )


def score_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(name, mean, n)``: true mean of the valid scores per name."""
    s = scores(spark, tables_dir)
    return s.groupBy("name").agg(
        (F.sum(F.col("score").cast("bigint")) / F.count(F.lit(1))).cast("double").alias("mean"),
        F.count(F.lit(1)).alias("n"),
    )


def score_median_by_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(name, n, median)``: exact median of the valid scores per name."""
    return exact_median(scores(spark, tables_dir), ["name"], "score")


def latest_file_delivery(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Keep each score file's rows from its latest delivery only.

    A delivery is the set of a file's rows sharing one ``landed_at``; a null
    arrival is older than any timestamp.  One row per kept
    ``(file_path, line_no)``, the smallest ``line_id`` winning among copies.
    The resolved rows are published as the next committed version of the
    output table (see :mod:`linework.plans.tables`), replacing the previous
    version for readers at once.
    """
    out = output_dir(spark, out_dir, "latest_file_delivery")
    resolved = latest_delivery_rows(lines(spark, tables_dir, TABLE))
    tables.commit_version(spark, out, {"data": resolved.select("file_path", "line_no", "line", "landed_at")})
    return tables.read_latest(spark, out, "data", LATEST_DELIVERY_SCHEMA)


def latest_delivery_rows(df: DataFrame) -> DataFrame:
    """The rows of each file's latest delivery, one per ``(file_path, line_no)``.

    The latest arrival per file is a small aggregate (one row per file)
    joined back on ``file_path``.  It is written once, so Spark knows its size
    and chooses the join; a shuffle join splits the rows of a hot file.
    """
    latest = df.groupBy("file_path").agg(F.max("landed_at").alias("_latest"))
    kept = df.join(materialize(latest, "latest-deliveries"), "file_path").where(F.col("landed_at").eqNullSafe(F.col("_latest")))
    first = F.min(F.struct("line_id", "line", "landed_at"))
    return kept.groupBy("file_path", "line_no").agg(first.alias("_r")).select(
        "file_path", "line_no", F.col("_r.line_id").alias("line_id"), "_r.line", "_r.landed_at"
    )


def approx_score_quantiles(
    spark: SparkSession, tables_dir: str, qs: tuple[float, ...] = (0.01, 0.25, 0.5, 0.75, 0.99)
) -> DataFrame:
    """``(q, score)``: approximate quantiles of all valid scores with rank
    error well under 1% of the count (Greenwald-Khanna sketches merged
    across tasks)."""
    s = scores(spark, tables_dir)
    approx = s.agg(F.percentile_approx("score", list(qs), 10000).alias("_v"))
    zipped = approx.select(F.explode(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("_v").alias("score"))).alias("_z"))
    return zipped.select(F.col("_z.q").cast("double").alias("q"), F.col("_z.score").cast("int").alias("score"))


def score_errors_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(file_path, reason, n)``: null and malformed score lines per file
    and reason, to find bad deliveries."""
    errors = score_line_errors(spark, tables_dir)
    return errors.groupBy("file_path", "reason").agg(F.count(F.lit(1)).alias("n"))


def class_ranking_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """``(file_path, name, total, place)``: names of each class file by total score.

    A redelivered file counts once, in its latest delivery.  Equal totals share
    a place.  Writes the ranking as Parquet and malformed lines to
    ``<out>_rejects``.
    """
    out = output_dir(spark, out_dir, "class_ranking")
    require_absent(spark, out, out + "_rejects")
    parsed = score_fields(latest_delivery_rows(lines(spark, tables_dir, TABLE)).where(F.col("line").isNotNull()))
    totals = parsed.where(F.col("reason").isNull()).groupBy("file_path", "name").agg(
        F.sum(F.col("score").cast("bigint")).alias("total")
    )
    place = F.rank().over(Window.partitionBy("file_path").orderBy(F.col("total").desc()))
    totals.withColumn("place", place.cast("bigint")).write.mode("error").parquet(out)
    write_rejects(parsed.where(F.col("reason").isNotNull()).select("line_id", "reason"), out + "_rejects", "class ranking")
    return spark.read.parquet(out)
