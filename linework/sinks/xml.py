"""XML output: one document per part file, one row element per row.

Uses Spark's built-in XML data source, which escapes text, so content such
as ``p<q & é`` survives a round trip.  Each part file is a complete document
``<root><row><col>..</col>..</row>..</root>``.  An XML document cannot hold
control characters such as U+0001; each is written as U+FFFD, the
replacement character, so one such line doesn't stop an export.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


# Everything outside XML 1.0's characters.  Lone surrogates can't occur in UTF-8.
_NOT_XML = r"[\x00-\x08\x0B\x0C\x0E-\x1F\uFFFE\uFFFF]"


def write_xml(
    df: DataFrame,
    path: str,
    root_tag: str = "xml",
    row_tag: str = "data",
    mode: str = "error",
    order_by: Sequence[str] | None = None,
    ties: bool = False,
) -> None:
    """Write rows as XML elements named after their columns.

    With ``order_by`` the rows are globally sorted first, so documents read
    in part-file name order list the records in key order; ``ties=True``
    adds a unique tie-break so that rows sharing one key value are spread
    over several range partitions instead of one.
    """
    texts = {name: F.regexp_replace(name, _NOT_XML, "\ufffd") for name, kind in df.dtypes if kind == "string"}
    df = df.withColumns(texts)
    if order_by:
        df = df.orderBy(*order_by, *([F.monotonically_increasing_id()] if ties else []))
    (
        df.write.mode(mode)
        .format("xml")
        .option("rootTag", root_tag)
        .option("rowTag", row_tag)
        .save(path)
    )


def read_xml(spark: SparkSession, path: str | list[str], schema: StructType | str, row_tag: str = "data") -> DataFrame:
    """Read XML written by :func:`write_xml` with an explicit schema, keeping
    surrounding spaces of text values."""
    return (
        spark.read.format("xml")
        .option("rowTag", row_tag)
        .option("ignoreSurroundingSpaces", "false")
        .schema(schema)
        .load(path)
    )
