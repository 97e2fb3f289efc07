"""The export pipelines as functions of any DataFrame and a path.

The table jobs in this package call these; they work just as well on lines
read from raw files with :mod:`linework.sources.text`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linework.functions.text import line_text
from linework.operators.relational import count_by_key
from linework.operators.text import email_provider, filter_contains, first_field
from linework.operators.tokens import token_occurrences, word_count
from linework.sinks.binary import write_binary_records
from linework.sinks.text import write_routed
from linework.sinks.xml import write_xml


def emails_by_provider(
    df: DataFrame, col: str, path: str, rule: str = "after_at", mode: str = "overwrite"
) -> DataFrame:
    """Count each address of ``col`` and write ``address TAB n`` lines into
    one ``provider=<p>/`` folder per provider, sorted by address.

    Rows are counted per address first and the provider rule runs on the
    distinct addresses.  Returns the routed counts ``(address, n, provider)``
    that were written.
    """
    counts = df.select(F.col(col).alias("address")).where(F.col("address").isNotNull())
    routed = email_provider(count_by_key(counts, ["address"]), "address", rule).select("address", "n", "provider")
    write_routed(routed, path, "provider", ["address", "n"], mode=mode, order_by=["address"])
    return routed


def text_to_xml(df: DataFrame, offset_col: str, line_col: str, path: str, mode: str = "error") -> DataFrame:
    """Export the lines of ``line_col`` that contain a space as XML records
    ``<data><key>offset</key><content>first comma field</content></data>``
    under root ``<xml>``, ascending by offset.  Returns the records."""
    lines = df.select(F.col(offset_col).cast("bigint").alias("key"), line_text(line_col).alias("content"))
    records = first_field(filter_contains(lines, "content", " "), "content", ",")
    write_xml(records, path, "xml", "data", mode=mode, order_by=["key"], ties=True)
    return records


def tokens_to_binary(df: DataFrame, col: str, path: str, aggregate: bool = True, mode: str = "overwrite") -> DataFrame:
    """Tokenize ``col`` and export binary records sorted by token bytes.

    With ``aggregate=True`` each token is written once with its count; with
    ``aggregate=False`` every occurrence is written with the value 0 (the
    occurrence export).  Returns the exported ``(word, n)`` rows.
    """
    if aggregate:
        rows = word_count(df, col)
        write_binary_records(rows, path, mode=mode, order_by=["word"])
    else:
        rows = token_occurrences(df, col, 0)
        write_binary_records(rows, path, mode=mode, order_by=["word"], ties=True)
    return rows
