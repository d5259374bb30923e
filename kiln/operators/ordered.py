"""Order-dependent aggregates computed without a single-task sort.

``prefix_sums`` gives every row the sum of a weight over all rows before it
in a total order, plus the grand total. Like the surrogate keys, it range-
partitions on the order, freezes the ranges by writing them once, sums
within each range, and adds a per-range offset from a small table.

Both operators first freeze their input (one write under the checkpoint
folder) and number its rows as scanned. That number is the last tie-break of
the order, so rows equal in the order, even exact copies holding a large
share of the data, are split across ranges instead of landing in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kiln.sources.workspace import freeze, scratch_path

_BUCKET = "_kiln_bucket"
_ROW = "_kiln_row"
_LOCAL = "_kiln_local"
_OFFSET = "_kiln_offset"
_SUM = "_kiln_sum"


def prefix_sums(
    df: DataFrame,
    order_by: Sequence[Column],
    weight: str,
    name: str,
    total_name: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Add ``name``: the sum of ``weight`` over rows strictly earlier in
    ``order_by`` (rows equal in the order are counted in an arbitrary but
    fixed sequence), and optionally ``total_name``: the sum over all rows.

    ``order_by`` holds sort expressions (for example ``F.col("x").desc()``).
    The per-range table that carries offsets has at most ``buckets`` rows.
    """
    spark = df.sparkSession
    cols = df.columns
    if buckets is None:
        buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    base = freeze(df, f"prefix-input-{name}").withColumn(_ROW, F.monotonically_increasing_id())
    order_by = [*order_by, F.col(_ROW).asc()]
    ranged = base.repartitionByRange(buckets, *order_by).withColumn(_BUCKET, F.spark_partition_id())
    path = scratch_path(spark, f"prefix-{name}")
    ranged.write.parquet(path)
    frozen = spark.read.schema(ranged.schema).parquet(path)
    local = Window.partitionBy(_BUCKET).orderBy(*order_by).rowsBetween(Window.unboundedPreceding, -1)
    before = Window.orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(0))
    per_bucket = frozen.groupBy(_BUCKET).agg(F.sum(weight).alias(_SUM))
    offsets = per_bucket.select(
        _BUCKET,
        F.coalesce(F.sum(_SUM).over(before), F.lit(0)).alias(_OFFSET),
        F.coalesce(F.sum(_SUM).over(everything), F.lit(0)).alias("_kiln_total"),
    )
    with_local = frozen.withColumn(_LOCAL, F.coalesce(F.sum(weight).over(local), F.lit(0)))
    # One offset row per range: at most ``buckets`` rows.
    out = with_local.join(F.broadcast(offsets), on=_BUCKET).withColumn(
        name, F.col(_OFFSET) + F.col(_LOCAL)
    )
    keep = [*cols, name]
    if total_name:
        out = out.withColumn(total_name, F.col("_kiln_total"))
        keep.append(total_name)
    return out.select(*keep)


def grouped_running_totals(
    df: DataFrame,
    group: str | Column,
    order_by: Sequence[str],
    sums: dict[str, str],
    seq_name: str,
    previous: dict[str, str],
    buckets: int | None = None,
    following: dict[str, str] | None = None,
) -> DataFrame:
    """Per-group running aggregates in ``order_by`` order, split across tasks.

    Adds ``seq_name`` (1-based position within the group), one running sum
    per ``sums`` entry (output name -> column, NULL counted as 0) and, per
    ``previous`` / ``following`` entry, the value of a column on the group's
    previous / next row. ``group`` may be a column name or expression.
    ``order_by`` should order the rows of a group completely; rows equal in
    it are taken in an arbitrary but fixed sequence (their position in the
    frozen input).

    A plain window puts a whole group in one task, so a customer holding a
    large share of the rows would be one huge task. Here rows are
    range-partitioned on (group, order), frozen by one write, scanned per
    (group, range) in parallel. A group that goes on in another range receives
    a carry (rows, sums and last values of its earlier ranges); at most two
    groups of a range do, so the carries are few and are broadcast.
    """
    spark = df.sparkSession
    following = following or {}
    cols = df.columns
    if not isinstance(group, str):
        df = df.withColumn("_kiln_group", group)
        group = "_kiln_group"
    if buckets is None:
        buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    base = freeze(df, f"scan-input-{seq_name}").withColumn(_ROW, F.monotonically_increasing_id())
    order = [F.col(c).asc_nulls_first() for c in [*order_by, _ROW]]
    ranged = base.repartitionByRange(buckets, F.col(group).asc_nulls_first(), *order).withColumn(
        _BUCKET, F.spark_partition_id()
    )
    path = scratch_path(spark, f"scan-{seq_name}")
    ranged.write.parquet(path)
    frozen = spark.read.schema(ranged.schema).parquet(path)

    local_w = Window.partitionBy(group, _BUCKET).orderBy(*order)
    running = local_w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = frozen.select(
        *cols,
        *([] if group in cols else [group]),
        _BUCKET,
        F.row_number().over(local_w).alias("_kiln_lseq"),
        *[F.sum(F.coalesce(F.col(c), F.lit(0))).over(running).alias(f"_kiln_ls_{o}") for o, c in sums.items()],
        *[F.lag(c).over(local_w).alias(f"_kiln_lp_{o}") for o, c in previous.items()],
        *[F.lead(c).over(local_w).alias(f"_kiln_lf_{o}") for o, c in following.items()],
    )
    last_in_range = F.struct(*[F.col(c) for c in [*order_by, _ROW]])
    per_range = frozen.groupBy(group, _BUCKET).agg(
        F.count(F.lit(1)).alias("_kiln_n"),
        *[F.sum(F.coalesce(F.col(c), F.lit(0))).alias(f"_kiln_s_{o}") for o, c in sums.items()],
        *[F.max_by(F.col(c), last_in_range).alias(f"_kiln_last_{o}") for o, c in previous.items()],
        *[F.min_by(F.col(c), last_in_range).alias(f"_kiln_first_{o}") for o, c in following.items()],
    )
    earlier = Window.partitionBy(group).orderBy(_BUCKET)
    before = earlier.rowsBetween(Window.unboundedPreceding, -1)
    carry = per_range.select(
        group,
        _BUCKET,
        F.coalesce(F.sum("_kiln_n").over(before), F.lit(0)).alias("_kiln_cn"),
        *[F.coalesce(F.sum(f"_kiln_s_{o}").over(before), F.lit(0)).alias(f"_kiln_cs_{o}") for o in sums],
        *[F.lag(f"_kiln_last_{o}").over(earlier).alias(f"_kiln_cp_{o}") for o in previous],
        *[F.lead(f"_kiln_first_{o}").over(earlier).alias(f"_kiln_cf_{o}") for o in following],
        F.col("_kiln_n"),
        F.count(F.lit(1)).over(Window.partitionBy(group)).alias("_kiln_ranges"),
    ).where(F.col("_kiln_ranges") > 1)
    # NULL is a group of its own, so the carry joins null-safely.
    carry = carry.withColumnRenamed(group, "_kiln_cgroup").withColumnRenamed(_BUCKET, "_kiln_cbucket")
    # Groups lie side by side in the ranges: at most two rows for each of ``buckets`` ranges.
    joined = local.join(
        F.broadcast(carry),
        local[group].eqNullSafe(carry["_kiln_cgroup"]) & (local[_BUCKET] == carry["_kiln_cbucket"]),
        "left",
    )
    carried = lambda c: F.coalesce(F.col(c), F.lit(0))
    return joined.select(
        *cols,
        (F.col("_kiln_lseq") + carried("_kiln_cn")).alias(seq_name),
        *[(F.col(f"_kiln_ls_{o}") + carried(f"_kiln_cs_{o}")).alias(o) for o in sums],
        *[
            F.when(F.col("_kiln_lseq") == 1, F.col(f"_kiln_cp_{o}")).otherwise(F.col(f"_kiln_lp_{o}")).alias(o)
            for o in previous
        ],
        *[
            F.when(F.col("_kiln_lseq") == F.col("_kiln_n"), F.col(f"_kiln_cf_{o}"))
            .otherwise(F.col(f"_kiln_lf_{o}"))
            .alias(o)
            for o in following
        ],
    )
