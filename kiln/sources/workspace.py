"""Where jobs keep intermediate tables.

Intermediate results that must be frozen (to cut lineage or to make a
two-pass algorithm see one version of its input) are written under the
shared folder the cluster names in ``spark.checkpoint.dir``. A machine-local
temporary folder would be lost with its executor, so none is used.

A job that has written its own result no longer needs them: what is made within
``temporary`` is removed at its end.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession


_temporary: ContextVar[list[str] | None] = ContextVar("temporary", default=None)


def remove(spark: SparkSession, folder: str) -> None:
    """Remove a folder that this run has made."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


@contextmanager
def temporary(spark: SparkSession) -> Iterator[None]:
    """Intermediate tables made inside go when the block ends, well or not. Whatever
    reads them must have been written by then."""
    made: list[str] = []
    token = _temporary.set(made)
    try:
        yield
    finally:
        _temporary.reset(token)
        for folder in made:
            remove(spark, folder)


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; raises when none is set."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: kiln writes intermediate tables to "
            "that shared folder; set it when building the session."
        )
    return root.rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the checkpoint root for one intermediate table."""
    folder = f"{checkpoint_root(spark)}/kiln-{uuid.uuid4().hex}"
    made = _temporary.get()
    if made is not None:
        made.append(folder)
    return f"{folder}/{label}"


def freeze(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once under the checkpoint root and read it back.

    The copy cuts lineage (a lost executor recomputes from it, not from the
    upstream joins), and scanning it is deterministic: the same rows come in
    the same order on every attempt.
    """
    spark = df.sparkSession
    path = scratch_path(spark, label)
    df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)
