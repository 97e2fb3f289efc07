"""Where jobs put their outputs and intermediate tables.

Jobs never invent a machine-local folder.  When the caller gives no output
folder, a fresh one is made under the session's checkpoint folder
(``spark.checkpoint.dir``), which on a cluster names shared storage that
every executor and the driver can reach.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; fails when none is configured."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: configure it to a shared folder "
            "or pass explicit output folders"
        )
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, not yet existing folder path under the checkpoint folder."""
    return f"{checkpoint_root(spark)}/linework/{name}-{uuid.uuid4().hex}"


def ship_code() -> None:
    """Make the library's Python code available to Python workers.

    Functions and classes that run in Python workers (Arrow batch
    functions, stateful stream functions, the binary-record writer) are
    serialized by value rather than by module name, so executors need no
    installed copy of this package.
    """
    from pyspark import cloudpickle

    import linework

    cloudpickle.register_pickle_by_value(linework)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as a Parquet table in a fresh folder under the
    checkpoint folder and return it read back.

    Cuts the lineage (later steps read the table instead of recomputing its
    plan, and a lost executor costs no recomputation of it) and stores the
    rows columnar and compressed.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
