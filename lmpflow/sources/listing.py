"""Listing report objects under a root folder or bucket prefix.

The batch listing lists the first levels of the tree on the Spark driver (a
handful of feed, year and month folders) and lists each such folder
recursively in a Spark task, so a bucket with millions of objects is listed
in parallel. Every object is kept, including zero-length ones and names that
start with `_` or `.`, with its key relative to the root.

The streaming listing is Spark's file stream over the root: each micro-batch
holds the objects that appeared since the last one, and the checkpoint
remembers which were seen. Spark's file source skips `_`/`.` names and
reads no content here, only names, sizes and times.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lmpflow.schemas import LISTING
from lmpflow.sources.objects import filesystem


def _relative(base: str, path: str) -> str:
    return path[len(base):].lstrip("/") if path.startswith(base) else path


def _info_rows(base: str, infos) -> tuple[list, list, list]:
    from pyarrow import fs as pafs

    keys, sizes, times = [], [], []
    for info in infos:
        if info.type == pafs.FileType.File:
            keys.append(_relative(base, info.path))
            sizes.append(info.size)
            times.append(info.mtime)
    return keys, sizes, times


def _batch(keys, sizes, times) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(keys, pa.string()), pa.array(sizes, pa.int64()), pa.array(times, pa.timestamp("us", tz="UTC"))],
        names=["file_key", "size_bytes", "modified_at"],
    )


def list_objects(spark: SparkSession, root: str, fan_out_depth: int = 2, partitions: int | None = None) -> DataFrame:
    """Every object under `root`: file_key (relative, `/`-separated),
    size_bytes, modified_at.

    Folders `fan_out_depth` levels down are listed recursively in parallel;
    objects above that depth are listed by the Spark driver.
    """
    from pyarrow import fs as pafs

    fs, base = filesystem(root)
    base = base.rstrip("/")
    folders, top_keys, top_sizes, top_times = [base], [], [], []
    for _ in range(fan_out_depth):
        next_level = []
        for folder in folders:
            infos = fs.get_file_info(pafs.FileSelector(folder, recursive=False))
            k, s, t = _info_rows(base, infos)
            top_keys += k
            top_sizes += s
            top_times += t
            next_level += [i.path for i in infos if i.type == pafs.FileType.Directory]
        folders = next_level

    def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task_fs, task_base = filesystem(root)
        task_base = task_base.rstrip("/")
        for batch in batches:
            for folder in batch.column("folder").to_pylist():
                infos = task_fs.get_file_info(pafs.FileSelector(folder, recursive=True))
                yield _batch(*_info_rows(task_base, infos))

    top = spark.createDataFrame(
        list(zip(top_keys, top_sizes, top_times)), "file_key string, size_bytes long, modified_at timestamp"
    )
    if not folders:
        return top
    n = partitions or max(1, min(len(folders), spark.sparkContext.defaultParallelism * 2))
    deep = (
        spark.createDataFrame([(f,) for f in folders], "folder string")
        .repartition(n)
        .mapInArrow(list_folders, LISTING)
    )
    return top.unionByName(deep)


def listing_stream(spark: SparkSession, root: str, files_per_batch: int | None = None) -> DataFrame:
    """New objects under `root` as a stream of listing rows."""
    schema = "path string, modificationTime timestamp, length long, content binary"
    reader = spark.readStream.format("binaryFile").schema(schema).option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    prefix = root.rstrip("/") + "/"
    stream = reader.load(root)
    path = F.regexp_replace(F.col("path"), r"^file:(//)?", "")
    key = F.when(path.startswith(prefix), F.substr(path, F.lit(len(prefix) + 1))).otherwise(path)
    return stream.select(
        key.alias("file_key"), F.col("length").alias("size_bytes"), F.col("modificationTime").alias("modified_at")
    )
