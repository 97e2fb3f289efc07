"""Landing tables: one row per line of a delivered text file.

Every landing table has the columns ``line_id`` (id given at landing),
``file_path`` (full path of the delivered file), ``line_no`` (position of
the line in its file), ``line`` (the bytes between two LFs, decoded, CR
kept; null when undecodable) and ``landed_at`` (arrival time, no zone).
The address table has no ``line_id``.

The readers use an explicit schema, so no file footer is needed to plan a
query and a drifted file fails loudly instead of changing types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

LANDING_SCHEMA = StructType(
    [
        StructField("line_id", LongType()),
        StructField("file_path", StringType()),
        StructField("line_no", LongType()),
        StructField("line", StringType()),
        StructField("landed_at", TimestampNTZType()),
    ]
)

ADDRESS_SCHEMA = StructType([f for f in LANDING_SCHEMA.fields if f.name != "line_id"])


def read_landing(spark: SparkSession, path: str, schema: StructType = LANDING_SCHEMA) -> DataFrame:
    """Read a landing table stored as Parquet with an explicit schema."""
    return spark.read.schema(schema).parquet(path)


def read_address_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the address landing table, which carries no ``line_id``."""
    return read_landing(spark, path, ADDRESS_SCHEMA)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read landing table ``name`` from a folder holding ``<name>.parquet``."""
    path = f"{tables_dir.rstrip('/')}/{name}.parquet"
    return read_address_lines(spark, path) if name == "address_lines" else read_landing(spark, path)
