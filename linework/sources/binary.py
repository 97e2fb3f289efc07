"""Reading binary records, ``key bytes, TAB, 8-byte big-endian value``, by byte ranges.

Records have no terminator, and a value may hold any byte, TAB included, so a
byte range doesn't show where its first record starts.  Dividing it at every TAB
does: after a stretch of 8 bytes or more the next value starts, whatever came
before.  A first pass notes for each range how many bytes of a value it would leave
to the next one for each number left to it.  Put together along each file, that
says where every range starts, and a second pass reads the records.

Small files are read whole, in one pass.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import groupby
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linework.plans import tables
from linework.session import ship_code
from linework.sinks.binary import MANIFEST, PART
from linework.sources.text import TASK_BYTES, decoded_path

VALUE = 8
MARK = b"\xef\xbb\xbf"

#: Files of up to this many bytes are read whole.  A task reads few of them at a time.
WHOLE = 2**20

#: Files that Spark lists without a job of its own, at most.
FEW_FILES = 32


def record_files(spark: SparkSession, path: str) -> list[str]:
    """Files of an output folder: those that its ``_SUCCESS`` names, or all if it names none."""
    if tables.path_exists(spark, f"{path}/{MANIFEST}"):
        names = tables.read_text(spark, f"{path}/{MANIFEST}").splitlines()
        return [f"{path}/{name}" for name in names] or [path]
    if any(re.fullmatch(PART, name) for name in tables.listing(spark, path)):
        raise FileNotFoundError(f"{path} holds an output that was never completed")
    return [path]


_RANGE = "file string, split long, bytes long, length long, head binary, left array<int>"
_START = "file string, split long, start long, lead binary, open int, following binary"
_RECORD = "file string, byte_offset long, word string, n long"


def _by_range(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """The rows of each byte range, ``(file, split)``, in one or more pieces."""
    for batch in batches:
        if batch.num_rows:
            ends = {end for c in ("file", "split") for end in pc.run_end_encode(batch[c]).run_ends.to_pylist()}
            start = 0
            for end in sorted(ends):
                yield (batch["file"][start].as_py(), batch["split"][start].as_py()), batch.slice(start, end - start)
                start = end


def _ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Length, first bytes and what it leaves of a value, for each byte range."""
    for (file, split), pieces in groupby(_by_range(batches), key=lambda r: r[0]):
        length, head, left, size = 0, b"", list(range(VALUE + 1)), 0
        for _, piece in pieces:
            size = piece["bytes"][0].as_py()
            sizes = pc.binary_length(piece["text"]).to_numpy()
            length += int(sizes.sum()) + len(sizes)
            if len(head) < VALUE:
                head = (head + b"".join(t + b"\t" for t in piece["text"][:VALUE].to_pylist()))[:VALUE]
            # After a stretch of 8 bytes or more, those before it no longer matter.
            long = np.flatnonzero(sizes >= VALUE)
            if len(long):
                left, sizes = [VALUE] * (VALUE + 1), sizes[long[-1] + 1 :]
            for n in sizes.tolist():
                left = [VALUE if open_ <= n else open_ - n - 1 for open_ in left]
        row = {"file": [file], "split": [split], "bytes": [size], "length": [length], "head": [head]}
        yield pa.RecordBatch.from_pydict(row | {"left": pa.array([left], pa.list_(pa.int32()))})


def _starts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Where each byte range of a file starts: offset, a byte-order mark, bytes of a value still open, and the bytes after it."""
    rows = (row for b in batches for row in zip(*(c.to_pylist() for c in b.columns)))
    for file, group in groupby(rows, key=lambda r: r[0]):
        ranges = list(group)
        # Spark drops a leading byte-order mark, which is part of the first key here.
        read, size = sum(r[3] for r in ranges), ranges[0][2]
        marked = read < size
        followings = [b""]
        for *_, length, head, _ in reversed(ranges[1:]):
            if len(followings) == 1 and read + 3 * marked > size:
                head = head[: length - 1]  # no TAB ends the file
            followings.append((head + followings[-1])[:VALUE])
        start, open_, found = 0, 0, []
        for (_, split, _, length, _, left), following in zip(ranges, reversed(followings)):
            lead = MARK if marked and start == 0 else b""
            found.append((file, split, start, lead, open_, following))
            start += length + len(lead)
            open_ = left[open_]
        columns = dict(zip(("file", "split", "start", "lead", "open", "following"), zip(*found)))
        yield pa.RecordBatch.from_pydict(columns | {"open": pa.array(columns["open"], pa.int32())})


def _take(data: bytes, at: int, found: list[tuple[int, bytes, bytes]], start: int = 0) -> int:
    """Add the whole records of ``data``, which lies at offset ``at`` of its file; returns where the rest begins."""
    last = len(data) - VALUE
    while 0 <= (tab := data.find(b"\t", start)) < last:
        found.append((at + start, data[start:tab], data[tab + 1 : tab + 1 + VALUE]))
        start = tab + 1 + VALUE
    return start


def _batch(file: pa.Array, found: list[tuple[int, bytes, bytes]]) -> pa.RecordBatch:
    offsets, keys, values = zip(*found)
    numbers = np.frombuffer(b"".join(values), ">i8").astype(np.int64)
    words = pa.array([key.decode(errors="replace") for key in keys], pa.string())
    return pa.RecordBatch.from_pydict({"file": file, "byte_offset": pa.array(offsets, pa.int64()), "word": words, "n": pa.array(numbers)})


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The records whose key ends in each byte range."""
    for (file, _), pieces in groupby(_by_range(batches), key=lambda r: r[0]):
        rest, at, skip, following = b"", None, 0, b""
        for _, piece in pieces:
            data = b"\t".join(piece["text"].to_pylist()) + b"\t"
            if at is None:
                at, skip, following = (piece[c][0].as_py() for c in ("start", "open", "following"))
                data = piece["lead"][0].as_py() + data
            if at + len(rest) + len(data) > piece["bytes"][0].as_py():
                data = data[:-1]  # no TAB ends the file
            skipped = min(skip, len(data))
            skip, at, data = skip - skipped, at + skipped, rest + data[skipped:]
            found: list[tuple[int, bytes, bytes]] = []
            taken = _take(data, at, found)
            rest, at = data[taken:], at + taken
            if found:
                yield _batch(pa.repeat(unquote(file), len(found)), found)
        if rest:
            found = []
            tab = rest.find(b"\t")
            _take((rest + following)[: tab + 1 + VALUE], at, found)
            if tab < 0 or not found:
                raise ValueError(f"{file} ends within a record")
            yield _batch(pa.repeat(unquote(file), 1), found)


def _key_ends(data: np.ndarray) -> np.ndarray:
    """Places of the TABs that end a key, in whole records; other TABs are bytes of a value."""
    tabs = np.flatnonzero(data == 9)
    ends = np.ones(len(tabs), bool)
    # A TAB more than 8 bytes after the one before ends a key in any case.
    last, before = 0, None
    for i in (np.flatnonzero(np.diff(tabs) <= VALUE) + 1).tolist():
        if i - 1 != before:
            last = tabs[i - 1]
        if tabs[i] - last > VALUE:
            last = tabs[i]
        else:
            ends[i] = False
        before = i
    return tabs[ends]


def _whole_file(name: str, data: np.ndarray) -> pa.RecordBatch:
    """The records of a file that isn't empty."""
    ends = _key_ends(data)
    if not len(ends) or ends[-1] + 1 + VALUE != len(data):
        raise ValueError(f"{name} ends within a record")
    starts = np.concatenate(([0], ends[:-1] + 1 + VALUE))
    rest = ends[:, None] + np.arange(1 + VALUE)  # the TAB and the value
    in_key = np.ones(len(data), bool)
    in_key[rest] = False
    offsets = np.concatenate(([0], np.cumsum(ends - starts))).astype(np.int32)
    words = pa.StringArray.from_buffers(len(ends), pa.py_buffer(offsets), pa.py_buffer(data[in_key]))
    try:
        words.validate(full=True)
    except pa.ArrowInvalid:
        words = pa.array([key.decode(errors="replace") for key in words.cast(pa.binary()).to_pylist()], pa.string())
    numbers = np.ascontiguousarray(data[rest[:, 1:]]).view(">i8").ravel().astype(np.int64)
    return pa.RecordBatch.from_pydict({"file": pa.repeat(name, len(ends)), "byte_offset": pa.array(starts, pa.int64()), "word": words, "n": pa.array(numbers)})


def _whole_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The records of small files."""
    found: list[pa.RecordBatch] = []
    rows = 0
    for batch in batches:
        for file, content in zip(batch["file"].to_pylist(), batch["content"]):
            if len(content.as_buffer()):
                found.append(_whole_file(unquote(file), np.frombuffer(content.as_buffer(), np.uint8)))
                rows += found[-1].num_rows
            if rows >= 50_000:
                yield from pa.Table.from_batches(found).combine_chunks().to_batches()
                found, rows = [], 0
    if found:
        yield from pa.Table.from_batches(found).combine_chunks().to_batches()


def read_binary_records(spark: SparkSession, path: str, key: str = "word", value: str = "n", whole: int = WHOLE) -> DataFrame:
    """Binary records of a folder: ``file_path``, ``byte_offset`` (of the record in its file), key and value.

    Reads the output of :func:`linework.sinks.binary.write_binary_records`, or
    any folder of such files.  A file of more than ``whole`` bytes is read by several tasks.  A
    file that ends within a record fails the read.
    """
    ship_code()
    files = record_files(spark, path)
    count, total = tables.folder_size(spark, path)
    if len(files) > FEW_FILES and count == len(files) + 1:
        files = [path]  # it holds nothing else but the list of them
    found = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(files)
    size, name = F.col("_metadata.file_size"), F.col("_metadata.file_path").alias("file")
    tasks = max(8 * spark.sparkContext.defaultParallelism, total // TASK_BYTES)
    small = found.where(size <= whole).select(name, "content").coalesce(tasks).mapInArrow(_whole_files, _RECORD)
    # A name for every `whole` bytes of records at most.
    large = [r.file for r in found.where(size > whole).select(decoded_path("_metadata.file_path").alias("file")).collect()]
    records = small.union(_divided_files(spark, large)) if large else small
    return records.select(F.col("file").alias("file_path"), "byte_offset", F.col("word").alias(key), F.col("n").alias(value))


def _divided_files(spark: SparkSession, files: list[str]) -> DataFrame:
    """The records of large files, found by byte ranges."""
    stretches = spark.read.option("lineSep", "\t").text(files).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split"),
        F.col("_metadata.file_size").alias("bytes"), F.col("value").cast("binary").alias("text"),
    )
    ranges = stretches.mapInArrow(_ranges, _RANGE)
    starts = ranges.repartition("file").sortWithinPartitions("file", "split").mapInArrow(_starts, _START)
    # One row a byte range, so that the records themselves stay where they are read.
    return stretches.join(F.broadcast(starts), ["file", "split"]).mapInArrow(_records, _RECORD)
