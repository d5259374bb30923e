"""Gap-free surrogate keys without a single-task sort.

``row_number()`` over an unpartitioned window moves every row into one task.
Instead, rows are range-partitioned on the full sort order, sorted within
each range, and numbered by position; the ranges are frozen by writing them
once, the rows per range are counted, and a prefix sum over that small count
table gives each range its offset. The result equals a global
``row_number()`` over the same order, whatever the partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kiln.operators.spread import ROWS_PER_TASK
from kiln.sources.workspace import freeze, scratch_path

_BUCKET = "_kiln_bucket"
_POS = "_kiln_pos"
_OFFSET = "_kiln_offset"
_ROW = "_kiln_row"


def assign_surrogate_keys(
    df: DataFrame,
    order_by: Sequence[str],
    name: str,
    tie_break: Sequence[str] | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Number rows 1..N, without gaps or repeats, in ``order_by`` order.

    All sort columns are ascending with NULLs first. Rows equal in
    ``order_by`` are ordered by ``tie_break`` (default: every other column in
    schema order), so the numbering is reproducible; rows equal in every
    column are interchangeable. ``buckets`` (default: the session's shuffle
    partitions, and more for a table too large for them) is the number of ranges;
    the offset table has that many rows.

    The input is first frozen (written once under the checkpoint folder), so
    upstream joins run once and a lost executor recomputes from that copy.
    Scanning the copy is deterministic, so each row's position in it is a
    stable last tie-break: even a group of identical rows holding a large
    share of the data is split across ranges instead of landing in one task.
    """
    spark = df.sparkSession
    cols = df.columns
    if tie_break is None:
        tie_break = [c for c in cols if c not in order_by]
    base = freeze(df, f"keys-input-{name}").withColumn(_ROW, F.monotonically_increasing_id())
    sort_exprs = [F.col(c).asc_nulls_first() for c in [*order_by, *tie_break, _ROW]]
    if buckets is None:
        buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-base.count() // ROWS_PER_TASK))
    pid = F.spark_partition_id().cast("long")
    ranged = (
        base.repartitionByRange(buckets, *sort_exprs)
        .sortWithinPartitions(*sort_exprs)
        .withColumns(
            {
                _BUCKET: F.spark_partition_id(),
                # monotonically_increasing_id is (partition << 33) + position.
                _POS: F.monotonically_increasing_id() - F.shiftleft(pid, 33),
            }
        )
    )
    path = scratch_path(spark, f"keys-{name}")
    ranged.write.parquet(path)
    frozen = spark.read.schema(ranged.schema).parquet(path)
    before = Window.orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        frozen.groupBy(_BUCKET)
        .count()
        .select(_BUCKET, F.coalesce(F.sum("count").over(before), F.lit(0)).alias(_OFFSET))
    )
    # The offset table has one row per range: at most ``buckets`` rows.
    return frozen.join(F.broadcast(offsets), on=_BUCKET).select(
        (F.col(_OFFSET) + F.col(_POS) + F.lit(1)).cast("long").alias(name), *cols
    )
