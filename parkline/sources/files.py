"""Reading a folder tree of text files as a ``(path, mtime, text)`` table.

This is the on-disk form of the ``corpus_files`` table.  Content that is not
valid UTF-8 is repaired rather than failing the job.  :func:`read_text_files`
uses Spark's binary file source, which skips names starting with ``_`` or
``.``; :func:`read_tree` lists and reads the files itself and keeps them all.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_text_files(spark: SparkSession, root: str, glob: str | None = None,
                    recursive: bool = True) -> DataFrame:
    """``(path, mtime, text)`` of every file under ``root``."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", str(recursive).lower())
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    raw = reader.load(root)
    return raw.select("path", F.col("modificationTime").alias("mtime"),
                      F.make_valid_utf8(F.col("content").cast("string")).alias("text"))


def list_files(spark: SparkSession, root: str, glob: str | None = None) -> DataFrame:
    """``(path, mtime, size)`` of every file under ``root``, without reading content."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(root).select("path", F.col("modificationTime").alias("mtime"),
                                    F.col("length").alias("size"))


LISTED = pa.schema([("path", pa.string()), ("mtime", pa.timestamp("us", "UTC")), ("size", pa.int64())])
READ_BYTES = 1 << 24


def _file_system(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri if "://" in uri else uri.removeprefix("file:"))


def list_tree(spark: SparkSession, root: str) -> DataFrame:
    """``(path, mtime, size)`` of every file at any depth below ``root``, hidden and empty ones included.

    Paths are relative to ``root``.  The folders right below it are listed side by side by the executors,
    which must reach ``root`` as the driver does; only those folders' names pass through the driver.
    """
    system, top = _file_system(root)
    top = top.rstrip("/")
    parts = [(entry.path, False) for entry in system.get_file_info(fs.FileSelector(top)) if entry.type == fs.FileType.Directory]

    def list_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        here, _ = _file_system(root)
        for batch in batches:
            for part, flat in zip(batch.column("part").to_pylist(), batch.column("flat").to_pylist()):
                found = [e for e in here.get_file_info(fs.FileSelector(part, recursive=not flat)) if e.type == fs.FileType.File]
                yield pa.record_batch([pa.array([e.path[len(top) + 1:] for e in found], pa.string()),
                                       pa.array([e.mtime for e in found], LISTED.field("mtime").type),
                                       pa.array([e.size for e in found], pa.int64())], schema=LISTED)

    folders = spark.createDataFrame([(top, True), *parts], "part string, flat boolean")
    return folders.repartition(min(len(parts) + 1, 1000), "part").mapInArrow(list_part, "path string, mtime timestamp, size long")


def read_tree(spark: SparkSession, root: str) -> DataFrame:
    """``(path, mtime, text)`` of every file that :func:`list_tree` finds; ``text`` is null if it cannot be read."""
    top = _file_system(root)[1].rstrip("/")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        here, _ = _file_system(root)

        def content(path: str) -> bytes | None:
            try:
                with here.open_input_stream(f"{top}/{path}") as file:
                    return file.read()
            except OSError:
                return None

        for batch in batches:
            first, held, contents = 0, 0, []
            for row, path in enumerate(batch.column("path").to_pylist()):
                contents.append(content(path))
                held += len(contents[-1] or b"")
                if held > READ_BYTES or row == batch.num_rows - 1:
                    yield pa.record_batch([batch.column("path")[first:row + 1], batch.column("mtime")[first:row + 1],
                                           pa.array(contents, pa.binary())], ["path", "mtime", "content"])
                    first, held, contents = row + 1, 0, []

    listed = list_tree(spark, root)
    dealt = listed.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "path")
    found = dealt.select("path", "mtime").mapInArrow(read, "path string, mtime timestamp, content binary")
    return found.select("path", "mtime", F.make_valid_utf8(F.col("content").cast("string")).alias("text"))
