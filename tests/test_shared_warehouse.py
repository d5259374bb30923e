"""One warehouse folder used by several sessions, by batch loads and by streams."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from kiln.plans import loads
from kiln.schemas import BRONZE
from kiln.sources.tables import read_all_raw
from kiln.sources.warehouse import Warehouse
from kiln.streaming import jobs
from tests.test_lasting_loads import customers


def test_a_second_reader_sees_what_is_published_later(spark, tmp_path):
    writer, reader = (Warehouse(spark, f"{tmp_path}/shared", prefix) for prefix in ("writer_", "reader_"))
    rows = lambda n, *columns: spark.range(n).select(*[F.col("id").alias(c) for c in columns])
    for n, columns in ((2, "a"), (7, "a"), (3, "ab")):
        writer.replace("gold", "numbers", rows(n, *columns))
        assert reader.table("gold", "numbers").count() == n
        assert reader.table("gold", "numbers").columns == list(columns)
    for n in (4, 6):
        writer.replace_partitions("gold", "numbers", rows(n, "a", "part").withColumn("part", F.col("part") % 3), "part")
        assert reader.table("gold", "numbers").count() == writer.table("gold", "numbers").count() == n
    writer.replace("gold", "numbers", rows(5, "a"))
    assert reader.table("gold", "numbers").count() == 5


def test_only_own_old_versions_are_removed(spark, tmp_path):
    wh = Warehouse(spark, f"{tmp_path}/wh", "versions_")
    for n in (1, 2, 3):
        wh.replace("gold", "numbers", spark.range(n))
    foreign = f"{tmp_path}/wh/gold/numbers/v-older"
    os.mkdir(foreign)
    assert wh.drop_old_versions("gold", "numbers") == [foreign]
    assert len([f for f in os.listdir(f"{tmp_path}/wh/gold/numbers") if f.startswith("v-")]) == 2
    assert wh.table("gold", "numbers").count() == 3


def test_the_customer_stream_goes_on_with_a_table_loaded_as_a_whole(spark, tmp_path):
    wh = Warehouse(spark, f"{tmp_path}/wh", "mixed_")
    loads.load_silver(spark, {"crm_cust_info": customers(spark, range(50), dt.date(2024, 1, 1))}, wh, tables=["crm_cust_info"])
    customers(spark, range(45, 60), dt.date(2024, 2, 1)).write.parquet(f"{tmp_path}/in")
    source = jobs.StreamSource(f"{tmp_path}/in", BRONZE["crm_cust_info"])
    got = jobs.stream_customer_latest(spark, source, wh, f"{tmp_path}/progress", buckets=4)
    assert got.count() == 60 and got.where(F.col("cst_create_date") == dt.date(2024, 2, 1)).count() == 15
    loads.load_silver(spark, {"crm_cust_info": customers(spark, range(9), dt.date(2024, 1, 1))}, wh, tables=["crm_cust_info"])
    assert wh.table("silver", "crm_cust_info").count() == 9


def test_loads_leave_no_intermediate_tables(spark, small_dir, tmp_path):
    folder = spark.conf.get("spark.checkpoint.dir")
    before = set(os.listdir(folder.removeprefix("file://")))
    wh = Warehouse(spark, f"{tmp_path}/wh", "tidy_")
    audit = loads.load_silver(spark, read_all_raw(spark, small_dir), wh)
    loads.build_gold(spark, loads.silver_tables(wh), wh, audit)
    assert set(os.listdir(folder.removeprefix("file://"))) == before
    assert wh.table("gold", "fact_sales").count() > 0
