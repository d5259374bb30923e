"""Files that tasks write themselves, in a folder that all executors share.

Each attempt of a task writes under a name of its own, and only files that a
finished attempt reports are ever read. A lost executor's half-written file is
therefore never seen. The report is a table of one row per file, written by
Spark, so the files are made once however often their rows are read.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator
from itertools import chain

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame

from kiln.sources.workspace import freeze, scratch_path

REPORT = "path string, part int, bytes long, units long"


def located(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path as Spark writes it, and the path within it. Such paths
    are not encoded, and name stores by Hadoop's schemes."""
    scheme, _, rest = uri.partition(":") if ":/" in uri else ("file", "", os.path.abspath(uri))
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    store, _, path = rest.lstrip("/").partition("/")
    if scheme in ("s3", "s3a", "s3n"):
        return fs.S3FileSystem(), f"{store}/{path}"
    system, top = fs.FileSystem.from_uri(f"{scheme}://{store}/")
    return system, f"{top.rstrip('/')}/{path}"


def open_for_reading(uri: str) -> pa.NativeFile:
    system, path = located(uri)
    return system.open_input_file(path)


def save_file(folder: str, part: int, suffix: str, write: Callable[[pa.NativeFile], int]) -> pa.RecordBatch:
    """Write one file in ``folder`` with ``write``, which returns how many units
    (records, ids) it wrote; the file's row of the report."""
    uri = f"{folder}/{part:06d}-{uuid.uuid4().hex}{suffix}"
    system, path = located(uri)
    system.create_dir(path.rsplit("/", 1)[0], recursive=True)
    with system.open_output_stream(path, compression=None) as out:
        units = write(out)
        size = out.tell()
    return pa.RecordBatch.from_pydict({"path": [uri], "part": pa.array([part], pa.int32()), "bytes": [size], "units": [units]})


def write_files(rows: DataFrame, write: Callable[[pa.NativeFile, Iterator[pa.RecordBatch]], int], label: str, suffix: str) -> DataFrame:
    """Write each partition of ``rows`` to one file; the report of all files.
    A partition without rows has no file."""
    folder = scratch_path(rows.sparkSession, label)

    def save(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next((b for b in batches if b.num_rows), None)
        if first is not None:
            yield save_file(folder, TaskContext.get().partitionId(), suffix, lambda out: write(out, chain([first], batches)))

    return freeze(rows.mapInArrow(save, REPORT), f"{label}-report")


def rewrite_files(report: DataFrame, write: Callable[[pa.NativeFile, str], int], label: str, suffix: str) -> DataFrame:
    """Write a new file from each reported one; the report of the new files."""
    folder = scratch_path(report.sparkSession, label)
    made = read_files(report, lambda row: iter([save_file(folder, row["part"], suffix, lambda out: write(out, row["path"]))]), REPORT)
    return freeze(made, f"{label}-report")


def read_files(report: DataFrame, read: Callable[[dict], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """The rows that ``read`` gives for each row of a report, spread over tasks."""

    def load(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                yield from read(row)

    return report.repartition(max(1, report.count())).mapInArrow(load, schema)
