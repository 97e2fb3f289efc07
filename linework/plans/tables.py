"""Stored tables that readers never see half-updated.

A stored table is a folder of numbered versions ``v=<n>/``.  Each version
holds complete Parquet parts (for example ``data/`` and ``batches/``) and
becomes visible only when its marker file ``_COMMITTED`` is written, after
every part is in place.  Readers take the highest committed version, so a
failed update leaves the previous version current.  One writer at a time.

Superseded versions stay in place (an update never removes what an
earlier run wrote); readers ignore them, and a retention rule of the
storage, keeping the newest versions, reclaims the space.

Where a table format such as Delta Lake or Iceberg is on the cluster's
classpath, its ``MERGE INTO`` gives the same guarantees and should be used
instead; this layout needs nothing but a file system.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

MARKER = "_COMMITTED"

#: Holds the number of a version that was the latest when it was published.
LATEST = "_latest"


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def committed_versions(spark: SparkSession, table: str) -> list[int]:
    """Numbers of all committed versions, ascending."""
    fs, root = _fs(spark, table)
    if not fs.exists(root):
        return []
    found = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v="):
            if fs.exists(spark._jvm.org.apache.hadoop.fs.Path(status.getPath(), MARKER)):
                found.append(int(name[2:]))
    return sorted(found)


def _newest(spark: SparkSession, table: str) -> tuple[int | None, int]:
    """Numbers of the highest committed version and of the highest at all (0 for a new table).

    A small file tells where to start looking, so that the work doesn't grow
    with the versions; without it the folder is listed."""
    start = f"{table.rstrip('/')}/{LATEST}"
    hint = read_text(spark, start) if path_exists(spark, start) else ""
    if not hint.isdigit():
        committed = committed_versions(spark, table)
        names = listing(spark, table) if path_exists(spark, table) else []
        return committed[-1] if committed else None, max((int(n[2:]) for n in names if n.startswith("v=")), default=0)
    latest = highest = int(hint)
    while path_exists(spark, version_dir(table, highest + 1)):
        highest += 1
        if path_exists(spark, f"{version_dir(table, highest)}/{MARKER}"):
            latest = highest
    return latest, highest


def latest_version(spark: SparkSession, table: str) -> int | None:
    """Number of the highest committed version, or None for a new table."""
    return _newest(spark, table)[0]


def version_dir(table: str, n: int) -> str:
    return f"{table.rstrip('/')}/v={n:08d}"


def read_part(spark: SparkSession, table: str, part: str, schema: StructType | str) -> DataFrame:
    """Part ``part`` of the current version; an empty frame for a new table."""
    n = latest_version(spark, table)
    if n is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{version_dir(table, n)}/{part}")


def read_all_versions(spark: SparkSession, table: str, part: str, schema: StructType | str) -> DataFrame:
    """Part ``part`` of every committed version together: for insert-only
    tables, whose versions each hold only the rows they added."""
    return read_versions(spark, table, part, schema, committed_versions(spark, table))


def read_versions(
    spark: SparkSession, table: str, part: str, schema: StructType | str, versions: list[int]
) -> DataFrame:
    """Part ``part`` of the given versions together."""
    if not versions:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{version_dir(table, n)}/{part}" for n in versions])


def commit_version(spark: SparkSession, table: str, parts: dict[str, DataFrame]) -> int:
    """Write every part as the next version, then publish it.  What a failed
    update left behind is neither read nor replaced."""
    n = unused_version(spark, table)
    for name, df in parts.items():
        df.write.parquet(f"{version_dir(table, n)}/{name}")
    publish(spark, table, n)
    return n


def listing(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in a folder."""
    fs, p = _fs(spark, path)
    return [status.getPath().getName() for status in fs.listStatus(p)]


def folder_bytes(spark: SparkSession, path: str) -> int:
    """Size of all files in a folder."""
    fs, p = _fs(spark, path)
    return fs.getContentSummary(p).getLength()


def folder_size(spark: SparkSession, path: str) -> tuple[int, int]:
    """Number and bytes of all files in a folder and those below it."""
    fs, p = _fs(spark, path)
    summary = fs.getContentSummary(p)
    return summary.getFileCount(), summary.getLength()


def unused_version(spark: SparkSession, table: str) -> int:
    """A number above those of all versions, committed or not."""
    return 1 + _newest(spark, table)[1]


def read_text(spark: SparkSession, path: str) -> str:
    """Content of a small text file, whatever its name."""
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        return spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file."""
    fs, p = _fs(spark, path)
    stream = fs.create(p, True)
    stream.write(bytearray(text.encode()))
    stream.close()


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file."""
    fs, p = _fs(spark, path)
    fs.create(p, True).close()


def publish(spark: SparkSession, table: str, n: int) -> None:
    """Make version ``n`` visible: write its marker after all its parts."""
    touch(spark, f"{version_dir(table, n)}/{MARKER}")
    write_text(spark, f"{table.rstrip('/')}/{LATEST}", str(n))


def remove_version(spark: SparkSession, table: str, n: int) -> None:
    """Remove version ``n``; only for versions the caller wrote itself."""
    fs, p = _fs(spark, version_dir(table, n))
    if fs.exists(p):
        fs.delete(p, True)


def read_latest(spark: SparkSession, table: str, part: str, schema: StructType | str) -> DataFrame:
    """Part ``part`` of the latest committed version (see :func:`read_part`)."""
    return read_part(spark, table, part, schema)
