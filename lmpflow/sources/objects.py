"""Reading whole objects in Spark tasks from a table of keys.

The list of keys is a DataFrame (usually a filtered manifest), so choosing
files happens before anything is opened, and each task opens only its own
share of the chosen files. Unlike Spark's file listing, keys whose names start
with `_` or `.` and zero-length objects are read like any other.

Objects are opened through `pyarrow.fs`, which resolves local paths and
object-store URIs alike, so the same code runs on a laptop and on a cluster.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T


def join_key(root: str, key: str) -> str:
    return root.rstrip("/") + "/" + key.lstrip("/")


def filesystem(root: str):
    """A pyarrow filesystem for `root` and the root's path inside it."""
    from pyarrow import fs as pafs

    if root.startswith("file:"):
        root = "/" + root[len("file:"):].lstrip("/")
    if "://" in root:
        # Spark's names for the object store that pyarrow calls s3.
        root = re.sub(r"^s3[an]://", "s3://", root)
        return pafs.FileSystem.from_uri(root)
    return pafs.LocalFileSystem(), root


def path_exists(path: str) -> bool:
    """Whether a file or folder exists at `path` (local path or URI)."""
    from pyarrow import fs as pafs

    fs, p = filesystem(path)
    return fs.get_file_info(p).type != pafs.FileType.NotFound


def read_object(fs, path: str) -> bytes | None:
    """Whole content of an object, or None when it does not exist."""
    from pyarrow import fs as pafs

    info = fs.get_file_info(path)
    if info.type != pafs.FileType.File:
        return None
    with fs.open_input_stream(path, compression=None) as f:
        return f.read()


def spread(keys: DataFrame, partitions: int | None = None) -> DataFrame:
    """Spread a key table over tasks by key hash.

    The number of partitions is explicit so that adaptive execution does not
    coalesce a few kilobytes of key names into one task that would then read
    every object.
    """
    n = partitions or max(2, keys.sparkSession.sparkContext.defaultParallelism * 2)
    return keys.repartition(n, "file_key")


BINARY_SCHEMA = T.StructType(
    [
        T.StructField("file_key", T.StringType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)


def scan_binary(keys: DataFrame, root: str, partitions: int | None = None) -> DataFrame:
    """Raw bytes of every listed key that exists under `root`:
    file_key, length, content."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base = filesystem(root)
        for batch in batches:
            for key in batch.column("file_key").to_pylist():
                data = read_object(fs, join_key(base, key))
                if data is not None:
                    # One object at a time, so that a task never holds a whole batch of them.
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([key], pa.string()), pa.array([len(data)], pa.int64()), pa.array([data], pa.binary())],
                        names=["file_key", "length", "content"],
                    )

    return spread(keys.select("file_key").distinct(), partitions).mapInArrow(read, BINARY_SCHEMA)


def map_objects(
    keys: DataFrame,
    root: str,
    decode: Callable[[str, bytes], Iterator[pa.RecordBatch]],
    schema: T.StructType,
    partitions: int | None = None,
) -> DataFrame:
    """Apply `decode(key, content)` to every listed object in Spark tasks.

    `decode` yields record batches matching `schema`; missing objects are
    skipped. Objects are decoded one at a time, so a task holds at most one
    object and its batches in memory.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base = filesystem(root)
        for batch in batches:
            for key in batch.column("file_key").to_pylist():
                data = read_object(fs, join_key(base, key))
                if data is None:
                    continue
                yield from decode(key, data)

    return spread(keys.select("file_key").distinct(), partitions).mapInArrow(run, schema)


def keys_frame(spark, keys: list[str]) -> DataFrame:
    """A one-column key table from a list of keys (empty list: empty table)."""
    return spark.createDataFrame([(k,) for k in keys], "file_key string")
