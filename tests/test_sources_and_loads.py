"""CSV and extract-line parsing, safe table refresh, loads and streams."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from kiln.plans import loads, silver
from kiln.plans.upsert import merge_latest_customers
from kiln.schemas import BRONZE, SILVER, schema
from kiln.sources import extract
from kiln.sources.tables import read_all_raw, read_raw
from kiln.sources.warehouse import Warehouse
from kiln.streaming import jobs as streams

AS_OF = dt.datetime(2026, 1, 1)
D = dt.date


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="kiln-test-")


def test_extract_lines_are_loaded_or_rejected_exactly_once(spark):
    # Extract lines are made up for the test, including broken ones.
    lines = [
        ("f1", 1, "sls_ord_num,sls_prd_key,sls_cust_id,sls_order_dt,sls_ship_dt,sls_due_dt,sls_sales,sls_quantity,sls_price"),
        ("f1", 2, "SO1,AB-1,100,20230101,20230105,20230110,10,1,10\r"),
        ("f1", 3, 'SO1,"AB-2", 100 ,20230101,,20230110,-5,1,5'),
        ("f1", 4, "SO2,AB-1,100,20230101,20230105,20230110,1,234,1,10"),
        ("f1", 5, "SO3,AB-1,100,20230101,20230105,20230110,10,two,10"),
        ("f1", 6, ""),
        ("f1", 7, "\r"),
        ("f1", 8, "SO4,AB-1,100,20230101"),
        ("f1", 9, "SO5,AB-1,100,20230101,20230105,20230110,10,1,10,"),
        ("f1", 10, "SO6,AB-1,99999999999,20230101,20230105,20230110,99999999999,1,10"),
        ("f2", 1, "header"),
        ("f2", 2, ",,,,,,,,"),
    ]
    df = spark.createDataFrame(lines, "file_name string, line_no bigint, line string")
    loaded, rejected = extract.load_sales_extract(df, max_errors=None)
    good = {(r.file_name, r.line_no): r for r in loaded.collect()}
    bad = {(r.file_name, r.line_no): r.reason for r in rejected.collect()}
    assert set(good) == {("f1", 2), ("f1", 3), ("f2", 2)}
    assert good[("f1", 3)].sls_prd_key == '"AB-2"' and good[("f1", 3)].sls_cust_id == 100
    assert good[("f1", 3)].sls_ship_dt is None and good[("f1", 3)].sls_sales == -5
    assert good[("f2", 2)].sls_ord_num is None
    assert bad == {
        ("f1", 4): "field_count",
        ("f1", 5): "type",
        ("f1", 8): "field_count",
        ("f1", 9): "field_count",
        ("f1", 10): "type",
    }
    limited, rejected_limited = extract.load_sales_extract(df, max_errors=2)
    assert {r.file_name for r in limited.collect()} == {"f2"}
    assert rejected_limited.where(F.col("reason") == "file_rejected").count() == 2


def test_failed_write_keeps_previous_version_and_rerun_replaces(spark):
    wh = Warehouse(spark, _scratch(), prefix="t_safe_")
    first = spark.createDataFrame([(1,), (2,)], "x int")
    wh.replace("silver", "t", first)
    broken = first.withColumn("x", F.raise_error(F.lit("boom")).cast("int"))
    with pytest.raises(Exception):
        wh.replace("silver", "t", broken)
    assert sorted(r.x for r in wh.table("silver", "t").collect()) == [1, 2]
    wh.replace("silver", "t", spark.createDataFrame([(3,)], "x int"))
    wh.replace("silver", "t", spark.createDataFrame([(3,)], "x int"))
    assert [r.x for r in wh.table("silver", "t").collect()] == [3]


def test_silver_load_restart_equals_one_run(spark, small_dir):
    raw = read_all_raw(spark, small_dir)
    wh = Warehouse(spark, _scratch(), prefix="t_resume_")
    broken = dict(raw)
    broken["crm_sales_details"] = raw["crm_sales_details"].withColumn(
        "sls_sales", F.raise_error(F.lit("stopped")).cast("int")
    )
    with pytest.raises(loads.LoadFailed) as failure:
        loads.load_silver(spark, broken, wh, AS_OF)
    audit = failure.value.audit
    assert [r[4] for r in audit.rows] == ["ok", "ok", "failed"]
    assert not wh.exists("silver", "crm_sales_details")
    resumed = loads.resume_silver(spark, raw, wh, audit, AS_OF)
    assert sorted(r[1] for r in resumed.rows) == sorted(silver.BUILDERS)
    for name, build in silver.BUILDERS.items():
        expected = build(raw[name], AS_OF)
        assert wh.table("silver", name).exceptAll(expected).count() == 0
        assert expected.exceptAll(wh.table("silver", name)).count() == 0


def test_upsert_equals_full_build_and_is_idempotent(spark, odd_dir):
    raw = read_raw(spark, odd_dir, "crm_cust_info")
    cut = F.lit(dt.date(2023, 1, 1))
    a = raw.where(F.col("cst_create_date").isNull() | (F.col("cst_create_date") < cut))
    b = raw.where(F.col("cst_create_date") >= cut)
    once = merge_latest_customers(silver.silver_crm_cust_info(a, AS_OF), b, AS_OF).cache()
    twice = merge_latest_customers(once, b, AS_OF)
    full = silver.silver_crm_cust_info(raw, AS_OF)
    assert once.exceptAll(full).count() == 0 and full.exceptAll(once).count() == 0
    assert twice.exceptAll(once).count() == 0 and once.exceptAll(twice).count() == 0


def test_sales_stream_restart_neither_loses_nor_repeats(spark, small_dir):
    raw = read_raw(spark, small_dir, "crm_sales_details")
    src = _scratch()
    raw.repartition(6).write.mode("overwrite").parquet(f"{src}/sales")
    out, ck = _scratch(), _scratch()
    source = streams.StreamSource(f"{src}/sales", BRONZE["crm_sales_details"], max_files_per_trigger=2)
    # First run stops after one micro-batch, the second resumes from the checkpoint.
    q = streams._run_append(streams.cleanse_sales_stream(source.read(spark), AS_OF), out, ck, available_now=False)
    q.processAllAvailable()
    q.stop()
    result = streams.stream_silver_sales(spark, source, out, ck, AS_OF)
    expected = silver.silver_crm_sales_details(raw, AS_OF)
    assert result.count() == expected.count()
    assert result.exceptAll(expected).count() == 0 and expected.exceptAll(result).count() == 0


def test_customer_stream_in_batches_equals_batch_build(spark, odd_dir):
    raw = read_raw(spark, odd_dir, "crm_cust_info")
    src = _scratch()
    raw.repartition(5).write.parquet(f"{src}/cust")
    wh = Warehouse(spark, _scratch(), prefix="t_stream_cust_")
    source = streams.StreamSource(f"{src}/cust", BRONZE["crm_cust_info"], max_files_per_trigger=1)
    got = streams.stream_customer_latest(spark, source, wh, f"{wh.root}/ck", AS_OF)
    full = silver.silver_crm_cust_info(raw, AS_OF)
    key = ["cst_id", "cst_create_date"]
    assert got.count() == full.count()
    assert got.select(key).exceptAll(full.select(key)).count() == 0


def test_customer_stream_rewrites_only_touched_buckets(spark):
    cols = BRONZE["crm_cust_info"]
    first = [(i, f"AW{i:05d}", " Ann ", "Lee", "S", "F", D(2020, 1, 1)) for i in range(1, 201)]
    src = _scratch()
    spark.createDataFrame(first, cols).write.parquet(f"{src}/cust/part=1")
    wh = Warehouse(spark, _scratch(), prefix="t_bucket_cust_")
    source = streams.StreamSource(f"{src}/cust", cols)
    streams.stream_customer_latest(spark, source, wh, f"{wh.root}/ck", AS_OF, buckets=16)

    # A later record for id 7 and an older one for id 8 (which must lose).
    later = [(7, "AW00007", "Bo", "Lee", "M", "M", D(2021, 1, 1)), (8, "AW00008", "X", "Y", "M", "M", D(2019, 1, 1))]
    spark.createDataFrame(later, cols).write.parquet(f"{src}/cust/part=2")
    got = streams.stream_customer_latest(spark, source, wh, f"{wh.root}/ck", AS_OF, buckets=16)

    rows = {r.cst_id: r for r in got.collect()}
    assert len(rows) == 200 and got.columns == SILVER["crm_cust_info"].fieldNames()
    assert rows[7].cst_firstname == "Bo" and rows[7].cst_create_date == D(2021, 1, 1)
    assert rows[8].cst_firstname == "Ann"
    stored = wh.table("silver", "crm_cust_info").select(
        "cst_id", "cst_bucket", F.regexp_extract(F.input_file_name(), r"/(v-[^/]+)/", 1).alias("version")
    )
    versions = stored.groupBy("version").agg(F.collect_set("cst_bucket").alias("b")).collect()
    assert len(versions) == 2
    newest = [set(v.b) for v in versions if 7 in {r.cst_id for r in stored.where(F.col("version") == v.version).collect()}]
    touched = {r.cst_bucket for r in stored.where("cst_id IN (7, 8)").collect()}
    assert newest == [touched]


def test_typed_write_enforces_text_limit_without_publishing(spark):
    from kiln.sources.warehouse import TextTooLong

    wh = Warehouse(spark, _scratch(), prefix="t_limit_")
    ok = spark.createDataFrame([("a" * 50, 1)], "s string, n int")
    wh.replace("bronze", "t", ok, schema=schema("s string, n bigint"), text_limit=50)
    assert wh.table("bronze", "t").schema["n"].dataType.simpleString() == "bigint"
    with pytest.raises(TextTooLong):
        wh.replace("bronze", "t", spark.createDataFrame([("é" * 51, 2)], "s string, n int"), text_limit=50)
    assert [r.s for r in wh.table("bronze", "t").collect()] == ["a" * 50]
