"""Loads that must not lose rows: streams, restarts, bad input, changed columns."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from kiln import runs
from kiln.plans import loads
from kiln.plans.upsert import merge_latest_customers
from kiln.schemas import BRONZE
from kiln.sources.tables import table_path
from kiln.sources.warehouse import Warehouse
from kiln.streaming import jobs
from tests.compare import same

STREAMS = ["stream_silver_sales", "stream_extract_lines_load", "stream_sales_dedup", "stream_monthly_sales", "stream_customer_latest", "stream_quality_counts"]


@pytest.fixture(scope="module")
def in_parts(spark, small_dir, tmp_path_factory):
    """The streamed tables, each stored as a folder of part files."""
    folder = str(tmp_path_factory.mktemp("parts"))
    for name in ("crm_sales_details", "crm_cust_info", "extract_lines"):
        spark.read.parquet(table_path(small_dir, name)).repartition(3).write.parquet(table_path(folder, name))
    return folder


@pytest.mark.parametrize("job", STREAMS)
def test_a_stream_reads_a_file_and_a_folder_alike(spark, small_dir, in_parts, job):
    run = getattr(runs, job)
    whole, parts = ([tuple(r) for r in run(spark, d).collect()] for d in (small_dir, in_parts))
    assert whole and same(whole, parts)


def customers(spark, ids, day):
    return spark.createDataFrame([(i, f"CS{i:012d}", "A", "B", "S", "F", day) for i in ids], BRONZE["crm_cust_info"])


def test_the_customer_stream_goes_on_in_a_catalog_that_knows_nothing(spark, tmp_path):
    source, root = jobs.StreamSource(f"{tmp_path}/in", BRONZE["crm_cust_info"]), f"{tmp_path}/warehouse"
    customers(spark, range(100), dt.date(2024, 1, 1)).write.parquet(f"{tmp_path}/in")
    first = jobs.stream_customer_latest(spark, source, Warehouse(spark, root, "before_"), f"{tmp_path}/progress")
    assert first.count() == 100
    customers(spark, range(95, 110), dt.date(2024, 2, 1)).write.mode("append").parquet(f"{tmp_path}/in")
    second = jobs.stream_customer_latest(spark, source, Warehouse(spark, root, "after_"), f"{tmp_path}/progress")
    assert second.count() == 110 and second.where(F.col("cst_create_date") == dt.date(2024, 2, 1)).count() == 15


def test_an_undated_record_replaces_an_undated_one_only_if_asked(spark):
    old = merge_latest_customers(None, customers(spark, [1], None))
    new = customers(spark, [1], None).withColumn("cst_firstname", F.lit("New"))
    assert merge_latest_customers(old, new, undated_replaces=False).first().cst_firstname == "A"
    assert merge_latest_customers(old, new).first().cst_firstname == "New"


def test_readers_see_columns_added_by_a_reload(spark, tmp_path):
    wh = Warehouse(spark, f"{tmp_path}/wh", "columns_")
    wh.replace("silver", "t", spark.range(2))
    wh.replace("silver", "t", spark.range(3).withColumn("more", F.lit("x")))
    for known in (wh, Warehouse(spark, f"{tmp_path}/wh", "columns_again_")):
        assert known.table("silver", "t").columns == ["id", "more"] and known.table("silver", "t").count() == 3


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_lifetime_sales_count_every_line_once(spark, request, folder):
    source = request.getfixturevalue(folder)
    total = runs.customer_lifetime_value(spark, source).agg(F.sum("sales_amount"), F.sum("lines")).first()
    sales = runs.silver_crm_sales_details(spark, source).where("sls_cust_id IS NOT NULL")
    assert tuple(total) == tuple(sales.agg(F.sum("sls_sales"), F.count("*")).first())
