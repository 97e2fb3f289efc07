"""Binary record export: ``key bytes, TAB, 8-byte big-endian value``.

Records have no terminator, so the text writer (which always appends a line
separator) cannot produce them.  The records are built as a binary column
with Spark expressions and written by a small Python data source: each task
streams the Arrow buffer of its records straight into a part file of the
output folder.  Once all are complete, the driver writes ``_SUCCESS``, which
names them.  That one small file publishes the output, on object stores too: until it
stands, readers see the output that was there before.

Part files are named by partition index, so reading them in name order
after a global sort yields the records in key order.
:mod:`linework.sources.binary` reads them back.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, WriterCommitMessage

from linework.session import ship_code

FORMAT_NAME = "linework_binary_records"
MANIFEST = "_SUCCESS"

#: Names of part files: number, the run that wrote them and the attempt.
PART = r"part-\d{5}-[0-9a-f]{32}-\d+\.bin"


def _fs(uri: str):
    """Arrow's file system for a path as Spark writes it, and the path in it."""
    import pyarrow.fs as pafs

    if uri.startswith("file:"):
        uri = "/" + uri[len("file:"):].lstrip("/")
    if uri.startswith("/"):
        return pafs.LocalFileSystem(), uri
    scheme, rest = uri.split("://", 1)
    return pafs.FileSystem.from_uri(f"{'s3' if scheme == 's3a' else scheme}://{rest}")


@dataclass
class _Written(WriterCommitMessage):
    """Part files of one task, relative to the output folder."""

    files: list[str]


class _RecordWriter(DataSourceArrowWriter):
    def __init__(self, options: dict):
        self.path = options["path"]
        self.run = options["run"]
        self.new = options["new"] == "true"
        self.folders = options.get("folders", "true") == "true"

    def write(self, iterator):
        import pyarrow.compute as pc
        from pyspark import TaskContext

        ctx = TaskContext.get()
        name = f"part-{ctx.partitionId():05d}-{self.run}-{ctx.taskAttemptId()}.bin"
        fs, base = _fs(self.path)
        files: list[str] = []
        out, route = None, None
        try:
            for batch in iterator:
                records, routes = batch.column(0), batch.column(1)
                if records.null_count:
                    raise ValueError("binary records cannot hold NULL")
                start = 0
                for run in pc.run_end_encode(routes).run_ends.to_pylist() if batch.num_rows else []:
                    if out is None or routes[start].as_py() != route:
                        if out is not None:
                            out.close()
                        route = routes[start].as_py()
                        files.append(f"{route}{'/' if self.folders else '-'}{name}" if route else name)
                        if self.folders:
                            fs.create_dir(f"{base}/{route}".rstrip("/"))
                        out = fs.open_output_stream(f"{base}/{files[-1]}")
                    out.write(_content(records.slice(start, run - start)))
                    start = run
        finally:
            if out is not None:
                out.close()
        return _Written(files)

    def commit(self, messages):
        fs, base = _fs(self.path)
        files = sorted(f for m in messages if m is not None for f in m.files)
        # Attempts that failed or were superseded (speculation, lost executors)
        # left files of this run behind; the rest of the folder isn't touched.
        self._remove_parts(keep=set(files))
        with fs.open_output_stream(f"{base}/{MANIFEST}-{self.run}") as out:
            out.write("".join(f + "\n" for f in files).encode())
        fs.move(f"{base}/{MANIFEST}-{self.run}", f"{base}/{MANIFEST}")

    def abort(self, messages):
        self._remove_parts(keep=set())
        fs, base = _fs(self.path)
        if self.new and fs.get_file_info(base).type != 0:
            fs.delete_dir(base)

    def _remove_parts(self, keep: set[str]) -> None:
        import pyarrow.fs as pafs

        fs, base = _fs(self.path)
        for info in fs.get_file_info(pafs.FileSelector(base, recursive=True, allow_not_found=True)):
            if f"-{self.run}-" in info.base_name and info.path[len(base) :].lstrip("/") not in keep:
                fs.delete_file(info.path)


def _content(records) -> memoryview:
    """All bytes of a binary array, one record after another."""
    import numpy as np
    import pyarrow as pa

    width = np.int64 if pa.types.is_large_binary(records.type) else np.int32
    ends = np.frombuffer(records.buffers()[1], dtype=width)
    return records.buffers()[2][int(ends[records.offset]) : int(ends[records.offset + len(records)])]


class BinaryRecordsDataSource(DataSource):
    """Python data source writing binary ``record`` values into files by ``route``."""

    @classmethod
    def name(cls) -> str:
        return FORMAT_NAME

    def schema(self) -> str:
        return "record binary, route string"

    def writer(self, schema, overwrite: bool) -> _RecordWriter:
        return _RecordWriter(self.options)


def record_bytes(key: Column, value: Column) -> Column:
    """``UTF-8 key, 0x09, value as 8-byte big-endian two's complement``."""
    value_hex = F.lpad(F.hex(value.cast("bigint")), 16, "0")
    return F.concat(F.encode(key, "UTF-8"), F.unhex(F.lit("09")), F.unhex(value_hex))


def write_binary_records(
    df: DataFrame,
    path: str,
    key: str = "word",
    value: str = "n",
    mode: str = "error",
    order_by: list[str] | None = None,
    ties: bool = False,
    route: str | None = None,
    folders: bool = True,
) -> None:
    """Write ``(key, value)`` rows as binary records under folder ``path``.

    With ``order_by`` the records are globally sorted; ``ties=True`` adds a
    unique tie-break so that rows sharing a hot key are spread over several
    range partitions instead of one.  With ``route`` the records of each of
    its values become one file, sorted by ``order_by``, in a subfolder of that name;
    with ``folders=False`` in ``path`` itself, its name beginning with the value, which is
    faster to read where there are many.

    ``mode='error'`` refuses an existing folder; ``'overwrite'`` replaces its
    output once the new records are complete.  The files of the output
    before stay in the folder, and readers of ``_SUCCESS`` pass over them.  A NULL key or
    value, or a key containing TAB (which would make the records undecodable),
    fails the write.
    """
    k, v = F.col(key), F.col(value)
    ok = k.isNotNull() & v.isNotNull() & (F.instr(k, "\t") == 0)
    checked = df.where(F.when(ok, F.lit(True)).otherwise(F.raise_error(F.lit("binary record key must be non-null without TAB, value non-null"))))
    write_bytes(checked, path, record_bytes(k, v), mode, order_by, ties, route, folders)


def write_bytes(
    df: DataFrame,
    path: str,
    content: Column,
    mode: str = "error",
    order_by: list[str] | None = None,
    ties: bool = False,
    route: str | None = None,
    folders: bool = True,
) -> None:
    """Write the bytes of ``content``, one row's after another's; the rest is as in :func:`write_binary_records`."""
    if mode not in ("error", "overwrite"):
        raise ValueError("mode must be 'error' or 'overwrite'")
    fs, target = _fs(path)
    new = fs.get_file_info(target).type == 0
    if mode == "error" and not new:
        raise FileExistsError(f"output folder already exists: {path}")
    fs.create_dir(target)
    ship_code()
    df.sparkSession.dataSource.register(BinaryRecordsDataSource)
    if route:
        df = df.repartition(route).sortWithinPartitions(route, *(order_by or []))
    elif order_by:
        df = df.orderBy(*order_by, *([F.monotonically_increasing_id()] if ties else []))
    records = df.select(content.alias("record"), (F.col(route) if route else F.lit("")).alias("route"))
    run = {"run": uuid.uuid4().hex, "new": str(new).lower(), "folders": str(folders).lower()}
    records.write.format(FORMAT_NAME).mode("append").options(**run).save(path)
