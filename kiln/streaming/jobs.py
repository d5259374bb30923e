"""Continuous loads with Structured Streaming.

Sources are folders of Parquet files read as append-only streams. Append
outputs go to Spark's file sink, which commits each micro-batch exactly once
through its own log, so a stop and restart from the checkpoint neither loses
nor repeats rows. Results that change as data arrives (running totals, the
current customer table) are rewritten per micro-batch into a new warehouse
version (for the customer table, only the hash buckets a batch touches),
which is idempotent when a batch is replayed.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kiln import functions as kf
from kiln import rules
from kiln.operators import quality as q
from kiln.plans import silver
from kiln.plans.upsert import CUSTOMER_BUCKET, customer_bucket, merge_latest_customers
from kiln.schemas import BRONZE, SILVER, schema
from kiln.sources import extract
from kiln.sources.warehouse import Warehouse


@dataclass(frozen=True)
class StreamSource:
    """A Parquet table read as files arrive: a folder, or a path pattern that
    matches one file or one folder of part files."""

    folder: str
    schema: StructType
    max_files_per_trigger: int | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        reader = spark.readStream.schema(self.schema)
        if self.max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(self.max_files_per_trigger))
        return reader.parquet(self.folder)


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Queries started inside keep their state on the executors' disks instead of in
    their memory, unless the session names a state store itself. A query that goes on
    from a checkpoint stays with the store it began with."""
    unset = spark.conf.get(STATE_STORE, None) is None
    if unset:
        spark.conf.set(STATE_STORE, ON_DISK)
    try:
        yield
    finally:
        if unset:
            spark.conf.unset(STATE_STORE)


def _run_append(df: DataFrame, sink: str, checkpoint: str, available_now: bool = True):
    writer = df.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(sink)


def _finish(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def cleanse_sales_stream(raw: DataFrame, as_of: dt.datetime = rules.DEFAULT_AS_OF) -> DataFrame:
    """The silver sales cleansing applied to a stream (narrow, stateless)."""
    return silver.silver_crm_sales_details(raw, as_of)


def stream_silver_sales(
    spark: SparkSession,
    source: StreamSource,
    sink: str,
    checkpoint: str,
    as_of: dt.datetime = rules.DEFAULT_AS_OF,
) -> DataFrame:
    """Cleanse raw sales lines as they arrive into an append-only silver table."""
    _finish(_run_append(cleanse_sales_stream(source.read(spark), as_of), sink, checkpoint))
    return spark.read.schema(SILVER["crm_sales_details"]).parquet(sink)


def stream_extract_lines_load(
    spark: SparkSession,
    source: StreamSource,
    sink: str,
    quarantine: str,
    checkpoint: str,
) -> tuple[DataFrame, DataFrame]:
    """Load raw extract lines as they arrive: good lines to the bronze sales
    table, bad lines to the quarantine table. Returns both tables."""
    judged = extract.judge_lines(source.read(spark))
    good = _run_append(extract.good_lines(judged), sink, f"{checkpoint}/loaded")
    bad = _run_append(extract.rejected_lines(judged), quarantine, f"{checkpoint}/rejected")
    _finish(good)
    _finish(bad)
    loaded_schema = schema(
        "file_name string, line_no bigint, "
        + ", ".join(f"{n} {t}" for n, t in extract.SALES_FIELDS)
    )
    rejected_schema = schema("file_name string, line_no bigint, line string, reason string")
    return (
        spark.read.schema(loaded_schema).parquet(sink),
        spark.read.schema(rejected_schema).parquet(quarantine),
    )


def stream_sales_dedup(spark: SparkSession, source: StreamSource, sink: str, checkpoint: str) -> DataFrame:
    """Keep each distinct raw sales line once, however far apart copies arrive.

    The state store remembers every distinct line seen (keyed on all nine
    columns, NULL equal to NULL); it is partitioned across the cluster like
    a shuffle, kept on disk and checkpointed with the query.
    """
    raw = source.read(spark)
    with state_on_disk(spark):
        _finish(_run_append(raw.dropDuplicates(raw.columns), sink, checkpoint))
    return spark.read.schema(BRONZE["crm_sales_details"]).parquet(sink)


def _replace_each_batch(warehouse: Warehouse, layer: str, name: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        warehouse.replace(layer, name, batch)

    return write


def _run_complete(df: DataFrame, warehouse: Warehouse, layer: str, name: str, checkpoint: str) -> None:
    query = (
        df.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_replace_each_batch(warehouse, layer, name))
        .trigger(availableNow=True)
        .start()
    )
    _finish(query)


def stream_monthly_sales(
    spark: SparkSession,
    source: StreamSource,
    warehouse: Warehouse,
    checkpoint: str,
    as_of: dt.datetime = rules.DEFAULT_AS_OF,
) -> DataFrame:
    """Monthly lines, sales and quantity kept current as sales lines arrive;
    late lines for old months update those months (one state row per month)."""
    clean = cleanse_sales_stream(source.read(spark), as_of)
    monthly = (
        clean.where(F.col("sls_order_dt").isNotNull())
        .groupBy(kf.month_start("sls_order_dt").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum(F.col("sls_sales").cast("long")).alias("total_sales"),
            F.sum(F.col("sls_quantity").cast("long")).alias("total_quantity"),
        )
    )
    _run_complete(monthly, warehouse, "gold", "stream_monthly_sales", checkpoint)
    return warehouse.table("gold", "stream_monthly_sales")


STREAM_CHECKS = ("check_bronze_due_date", "check_sales_date_order", "check_sales_amount_consistency")


def stream_quality_counts(
    spark: SparkSession,
    source: StreamSource,
    warehouse: Warehouse,
    checkpoint: str,
    as_of: dt.datetime = rules.DEFAULT_AS_OF,
) -> DataFrame:
    """Running violation counts of the row-level sales checks.

    Each arriving raw line is tested raw for its due date and, once
    cleansed, for date order and amount consistency (counted per line).
    """
    raw = source.read(spark)
    order, ship, due = (kf.int_to_date(c) for c in ("sls_order_dt", "sls_ship_dt", "sls_due_dt"))
    with_clean = raw.select(
        F.coalesce(q.int_date_invalid("sls_due_dt", rules.INT_DATE_MIN, rules.INT_DATE_MAX), F.lit(False))
        .alias("_due_bad"),
        F.coalesce((order > ship) | (order > due), F.lit(False)).alias("_order_bad"),
        kf.repaired_amount("sls_sales", "sls_quantity", "sls_price").alias("s"),
        F.col("sls_quantity").alias("qty"),
        kf.derived_unit_price("sls_sales", "sls_quantity", "sls_price").alias("p"),
    )
    counts = with_clean.agg(
        F.count(F.lit(1)).alias("rows_checked"),
        F.count_if(F.col("_due_bad")).alias("v0"),
        F.count_if(F.col("_order_bad")).alias("v1"),
        F.count_if(q.amount_inconsistent("s", "qty", "p")).alias("v2"),
    )
    _run_complete(counts, warehouse, "gold", "stream_quality_counts_totals", checkpoint)
    totals = warehouse.table("gold", "stream_quality_counts_totals")
    return totals.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(name).alias("check_name"), F.col("rows_checked"), F.col(f"v{i}").alias("violations"))
                    for i, name in enumerate(STREAM_CHECKS)
                ]
            )
        ).alias("c")
    ).select("c.check_name", "c.rows_checked", "c.violations")


def stream_customer_latest(
    spark: SparkSession,
    source: StreamSource,
    warehouse: Warehouse,
    checkpoint: str,
    as_of: dt.datetime = rules.DEFAULT_AS_OF,
    buckets: int = 64,
) -> DataFrame:
    """Keep the silver customer table current as customer records arrive.

    The stored table is partitioned into ``buckets`` hash buckets of
    ``cst_id``. Each micro-batch reads only the buckets its ids fall in,
    merges into them (newest record per id wins; a stored NULL date loses to
    any date, not to another NULL) and republishes those buckets alone, so a small batch costs a
    few buckets, not the whole table. The merge is idempotent, so a batch
    replayed after a failure converges to the same table. Size ``buckets``
    so that one bucket of the table fits one task comfortably.
    """
    table = "crm_cust_info"

    def merge(batch: DataFrame, batch_id: int) -> None:
        keyed = batch.where(F.col("cst_id").isNotNull())
        # At most ``buckets`` distinct values reach the driver.
        touched = [r[0] for r in keyed.select(customer_bucket(F.col("cst_id"), buckets)).distinct().collect()]
        if not touched:
            return
        current = None
        if warehouse.exists("silver", table):
            stored = warehouse.table("silver", table)
            if CUSTOMER_BUCKET not in stored.columns:  # a batch load has stored it whole
                bucketed = stored.withColumn(CUSTOMER_BUCKET, customer_bucket(F.col("cst_id"), buckets))
                warehouse.replace_partitions("silver", table, bucketed, CUSTOMER_BUCKET)
                stored = warehouse.table("silver", table)
            current = stored.where(F.col(CUSTOMER_BUCKET).isin(touched)).drop(CUSTOMER_BUCKET)
        merged = merge_latest_customers(current, keyed, as_of, undated_replaces=False)
        warehouse.replace_partitions(
            "silver", table, merged.withColumn(CUSTOMER_BUCKET, customer_bucket(F.col("cst_id"), buckets)),
            CUSTOMER_BUCKET,
        )

    query = (
        source.read(spark)
        .writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(merge)
        .trigger(availableNow=True)
        .start()
    )
    _finish(query)
    if not warehouse.exists("silver", table):
        return spark.createDataFrame([], SILVER[table])
    return warehouse.table("silver", table).drop(CUSTOMER_BUCKET)
