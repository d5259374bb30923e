"""Sharing out the rows of a large table before tasks have to keep them.

A task that reads a table gets a piece of a file of a certain size. Well packed files
hold many millions of rows in such a piece, and where hardly any two of them fall
together, counting or grouping while reading keeps all of them in memory.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows that a task is given on average, however large the table is.
ROWS_PER_TASK = 1_000_000


def deal_out(df: DataFrame, by: Sequence[str], rows: int, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """``df``, which has about ``rows`` rows, in as many parts as its size asks for. Rows
    equal in ``by`` share a part. A table that one task can keep stays as it is."""
    if rows <= rows_per_task:
        return df
    parts = max(-(-rows // rows_per_task), df.sparkSession.sparkContext.defaultParallelism)
    return df.repartition(parts, *by)


#: A table of a few narrow columns is copied to every executor up to so many rows, which
#: take a few hundred MB there.
COPIED_ROWS = 3_000_000


def is_copied(df: DataFrame) -> bool:
    """Whether ``df`` is short enough to be copied to every executor. A session that
    switches broadcast joins off is heeded."""
    allowed = not df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-")
    return allowed and df.count() <= COPIED_ROWS


def copied_if_short(df: DataFrame) -> DataFrame:
    """``df`` for joining a much larger table, which then stays dealt out as it is."""
    return F.broadcast(df) if is_copied(df) else df


def never_copied_if_long(df: DataFrame, rows: int = ROWS_PER_TASK) -> DataFrame:
    """``df`` for a join with a table of its own size. Spark copies a table whose files are
    small to every task's executor, but well packed files can hold many millions of rows;
    above ``rows`` rows both sides are sorted and merged instead."""
    return df.hint("merge") if df.count() > rows else df
