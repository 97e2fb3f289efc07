"""Jobs over ``record_lines``: comma-separated export lines.

The byte offset of a line is its position in its file in bytes: the UTF-8
size of every earlier line (CR included, a null line as empty) plus one LF
each.  Each ``line_no`` counts once even when a file was delivered twice;
for differing copies the smallest ``line_id`` gives the line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linework.functions.text import line_text
from linework.operators.offsets import line_byte_offsets
from linework.plans.common import output_dir
from linework.plans.exports import text_to_xml
from linework.sinks.xml import read_xml
from linework.sources.landing import read_table

TABLE = "record_lines"


def line_offsets_of(df: DataFrame) -> DataFrame:
    """``(line_id, byte_offset, line)`` for landing rows of any text table."""
    return line_byte_offsets(df).select("line_id", "byte_offset", line_text("line").alias("line"))


def line_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record line with its zero-based byte offset in its file."""
    return line_offsets_of(read_table(spark, tables_dir, TABLE))


def xml_export(df: DataFrame, out: str, mode: str = "error") -> None:
    """Compute the byte offsets of landing rows and export the lines that
    contain a space as XML records."""
    text_to_xml(line_byte_offsets(df), "byte_offset", "line", out, mode=mode)


def text_to_xml_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export lines containing a space as XML records ``<data><key/>
    <content/></data>`` under root ``<xml>``, ascending by byte offset.

    Offsets repeat across files and redeliveries.  Text is XML-escaped.
    Refuses to write into an existing folder.
    """
    out = output_dir(spark, out_dir, "text_to_xml")
    # Every file has a line at offset 0: keys repeat once per file, so the
    # export sorts with a tie-break that spreads equal keys.
    xml_export(read_table(spark, tables_dir, TABLE), out)
    return read_xml(spark, out, "key bigint, content string", "data")
