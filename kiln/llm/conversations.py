"""Reading conversations in order, one row of text at a time.

A digest of a whole conversation can only be taken from front to back. Rows are
therefore sorted by conversation on the JVM side, which spills to disk, and stream
through a task that holds one batch of them and a small state, however long a
conversation is.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Protocol

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


class Fold(Protocol):
    """What is gathered from the rows of one conversation."""

    def add(self, row: dict) -> None: ...

    def result(self) -> dict: ...


def in_order(rows: DataFrame, conversation: str, *order: str) -> DataFrame:
    """``rows`` with each conversation whole in one partition, its rows one after
    another by ``order`` (NULL first)."""
    by = [F.col(c).asc_nulls_first() for c in (conversation, *order)]
    return rows.repartition(F.col(conversation)).sortWithinPartitions(*by)


def fold_conversations(rows: DataFrame, conversation: str, start: Callable[[], Fold], results: str) -> DataFrame:
    """One row per conversation: its id and the fields ``results`` that a fold over
    its rows gives. ``rows`` must be ``in_order``."""
    schema = StructType([rows.schema[conversation], *StructType.fromDDL(results).fields])
    arrow = to_arrow_schema(schema)

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, state = None, None
        for batch in batches:
            ended = []
            for row in batch.to_pylist():
                if state is None or row[conversation] != own:
                    if state is not None:
                        ended.append({conversation: own, **state.result()})
                    own, state = row[conversation], start()
                state.add(row)
            if ended:
                yield pa.RecordBatch.from_pylist(ended, schema=arrow)
        if state is not None:
            yield pa.RecordBatch.from_pylist([{conversation: own, **state.result()}], schema=arrow)

    return rows.mapInArrow(fold, schema)
