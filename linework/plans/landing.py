"""Landing of raw text files as the line table that the other jobs read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linework.plans.common import output_dir, require_absent
from linework.sources.text import scan_numbered_lines


def land_text_folder(spark: SparkSession, text_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the lines of all text files of a folder as one table.

    ``(file_path, line_no, byte_offset, line)``: lines are numbered from 0 in
    each file, and end at LF, CR LF or a lone CR; a byte-order mark is no text
    but counts in the offsets.  Written as ``<name>.parquet`` into a folder of
    landing tables, it is read by the jobs of that table, for which these
    lines have no id and an unknown arrival.  Fails without writing if the
    output exists.
    """
    out = output_dir(spark, out_dir, "landed_lines")
    require_absent(spark, out)
    lines = scan_numbered_lines(spark, text_dir)
    lines.write.parquet(out)
    return spark.read.schema(lines.schema).parquet(out)
